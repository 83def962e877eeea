"""Static range asymmetric numeral system (rANS) codec for token ids (Duda, 2013; Giesen, 2014).

Ids are assigned round-robin to interleaved coders (lanes), which run in lockstep and share one
word stream. Decoding a block requires only the frequency table. All fields are little-endian:

    header       "rANS", the table's CRC-32, the number of ids (64 bits), the number of lanes
    checkpoints  for each segment of 512 steps: its first word offset, the CRC-32 of its ids, and
                 the 64-bit state of every lane, so that it can be decoded independently
    words        32 bits each
    trailer      the CRC-32 of all of the above
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQI")
_MAX_LANES = 1024
_SEGMENT_STEPS = 512
# Renormalization keeps each coder state in [_MIN_STATE, 2**63).
_MIN_STATE = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block fails a checksum or was encoded with a different frequency table."""


class FrequencyTable:
    """Token id frequencies, quantized to 2**PRECISION slots. Ids with no slot cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = checksum_of_ids(np.trim_zeros(self.frequencies, "b"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Reserve one slot per observed id and allocate the rest in proportion to the counts."""
        free_slots = 2**PRECISION - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"A table holds at most {2**PRECISION} different ids.")
        cumulative_slots = np.round(
            np.cumsum(counts) / max(counts.sum(), 1) * free_slots
        )
        return cls(np.diff(cumulative_slots, prepend=0) + (counts > 0))

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(len(self.frequencies), dtype=np.uint32)
        return np.repeat(ids, self.frequencies.astype(np.int64))


def checksum_of_ids(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids, serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ids into a block, processing them in reverse so that decoding runs forwards."""
    if len(ids) and (
        ids.max() >= len(table.frequencies) or not (table.frequencies > 0)[ids].all()
    ):
        raise ValueError("The frequency table lacks some of the ids.")
    n_lanes = min(_MAX_LANES, len(ids) // _SEGMENT_STEPS + 1)
    segment_len = n_lanes * _SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(ids) // segment_len), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _MIN_STATE, np.uint64)
    words = []
    for pos in reversed(range(0, len(ids), n_lanes)):
        symbols = ids[pos : pos + n_lanes].astype(np.intp)
        state = states[: len(symbols)]
        frequency = table.frequencies.take(symbols)
        renorm_lanes = np.flatnonzero(state >> 63 - PRECISION >= frequency)
        words.append(state[renorm_lanes].astype("<u4"))
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION) + remainder + table.first_slots.take(symbols)
        if pos % segment_len == 0:
            checkpoints[pos // segment_len] = (
                0,
                checksum_of_ids(ids[pos : pos + segment_len]),
                states,
            )
    words.reverse()
    checkpoints["first_word"] = np.cumsum([0, *map(len, words)])[:-1:_SEGMENT_STEPS]
    body = b"".join(
        [_HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes), checkpoints, *words]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the segments that hold them."""
    body = memoryview(block)[:-4]
    if len(body) < _HEADER.size or struct.pack("<I", zlib.crc32(body)) != block[-4:]:
        raise CorruptBlockError("The block does not match its checksum.")
    magic, table_checksum, n_ids, n_lanes = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("The block was not encoded with this frequency table.")
    segment_len, stop = n_lanes * _SEGMENT_STEPS, (
        n_ids if stop is None else min(stop, n_ids)
    )
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), -(-n_ids // segment_len), _HEADER.size
    )
    words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")
    offset = start - start % segment_len
    segments = [
        _decode_segment(
            checkpoints[pos // segment_len], min(segment_len, n_ids - pos), words, table
        )
        for pos in range(offset, stop, segment_len)
    ]
    return np.concatenate([np.empty(0, np.uint32), *segments])[
        start - offset : stop - offset
    ]


def _decode_segment(
    checkpoint: np.void, n_ids: int, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.uint64)
    word_pos = int(checkpoint["first_word"])
    ids = np.empty(n_ids, np.uint32)
    for pos in range(0, n_ids, len(states)):
        state = states[: n_ids - pos]
        slots = state & 2**PRECISION - 1
        symbols = table.id_of_slot.take(slots.view(np.int64)).astype(np.intp)
        state >>= PRECISION
        state *= table.frequencies.take(symbols)
        state += slots - table.first_slots.take(symbols)
        renorm_lanes = np.flatnonzero(state < _MIN_STATE)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | words[word_pos : word_pos + len(renorm_lanes)]
        )
        word_pos += len(renorm_lanes)
        ids[pos : pos + len(state)] = symbols
    if checksum_of_ids(ids) != checkpoint["checksum"]:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
