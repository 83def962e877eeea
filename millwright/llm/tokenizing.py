"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once.

A byte-level BPE tokenizer never merges across the start of a word, and most words in a corpus are
repeats. Texts are therefore split at these boundaries, and only pieces missing from the worker's
cache go through the tokenizer. The resulting ids are the same as for tokenizing the whole text.
"""

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Per-worker cache limits: entries and bytes per piece. Uncached pieces are re-encoded per chunk.
_MAX_CACHED_PIECES = 1_300_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 512

_BYTES = np.arange(256)
_IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_ALPHANUMERIC
# Lead bytes that cannot start whitespace. Multi-byte UTF-8 whitespace starts with C2 or E1 to E3.
_IS_NON_SPACE_LEAD_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class BulkEncoder:
    """Encodes whole texts to token ids packed as ``id_type``, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        config = json.loads(tokenizer_json)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._works_by_word = _is_plain_byte_level(config)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed ids of each UTF-8 text. Texts with an added token are not split."""
        encode_whole = [
            not self._works_by_word or any(token in text for token in self._added)
            for text in texts
        ]
        piecewise_ids = self._by_piece(
            [b"" if skip else text for text, skip in zip(texts, encode_whole)]
        )
        return [
            self._ids([text.decode(errors="replace")]).tobytes() if is_whole else ids
            for text, is_whole, ids in zip(
                texts, encode_whole, piecewise_ids, strict=True
            )
        ]

    def _by_piece(self, texts: list[bytes]) -> list[bytes]:
        pieces, first_piece_indices = _pretokenize(texts)
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, distinct_pieces))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        for batch_start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _PIECES_PER_CALL]
            new_pieces = [distinct_pieces[idx] for idx in indices]
            for idx, piece, ids in zip(
                indices, new_pieces, self._encode_pieces(new_pieces), strict=True
            ):
                packed[idx] = ids
                if (
                    len(self._known) < _MAX_CACHED_PIECES
                    and len(piece) <= _MAX_CACHED_PIECE_LENGTH
                ):
                    self._known[piece] = ids
        _, offsets, data = (
            pa.array(packed, pa.large_binary()).take(dict_array.indices).buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[first_piece_indices].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(text_offsets)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in one call, then split the ids per piece using token byte lengths."""
        words = [piece.decode(errors="replace") for piece in pieces]
        ids = self._ids(words)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, "right"
        )
        packed = ids.tobytes()
        offsets = [0, *(token_ends * self.id_type.itemsize).tolist()]
        return [packed[start:end] for start, end in pairwise(offsets)]

    def _ids(self, pieces: list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> BulkEncoder:
    """Return this Python worker's encoder, whose piece cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BulkEncoder(tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a word's leading space and after an ASCII word.

    Returns the pieces and the index of each text's first piece.
    """
    joined = b"".join(texts)
    byte_values = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[
        byte_values[1:]
    ]
    is_boundary[1:-1] |= (
        _IS_ALPHANUMERIC[byte_values[:-1]] & _IS_OTHER_ASCII[byte_values[1:]]
    )
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, text_offsets)
