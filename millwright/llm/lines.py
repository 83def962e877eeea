"""Line-level text normalization, fingerprinting and edit similarity.

Lines are split on line feeds. A normalized line consists of its words (runs of letters and digits),
lowercased and joined by single spaces.
"""

from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.llm.columns import (
    make_arrow_udf,
    to_list_array,
    matrix_to_list_array,
    records,
    make_text_udf,
)
from millwright.llm.simhash import compute_heavy_tailed_simhash
from millwright.llm.text import HASH_MULTIPLIER, WORD, Characters, folding, mix64

# Number of bucket keys per sketch. Each key hashes the top-weighted n-grams of three SimHash bits.
KEYS_PER_SKETCH = 256 // 3
# Number of characters processed at a time when comparing long lines.
_STRIP_SIZE = 512
# Up to this length, Spark's built-in Levenshtein is faster than the bit-parallel Python version.
_SHORT_LINE_LENGTH = 128
# Unrelated lines rarely share a substring of this length at about the same position.
_SUBSTRING_LENGTH = 3


def line_fingerprints(text: Column | str, min_similarity: float) -> Column:
    """Return ``line_no``, ``digest``, ``length`` and ``sketches`` per non-empty normalized line.

    A sketch holds the 256 ``bits`` of a character n-gram SimHash and its lookup ``keys``. Longer
    lines use longer n-grams, since they share short ones by chance. Each line gets a sketch for its
    own n-gram size and for that of any shorter line that could reach ``min_similarity`` with it.
    """
    sketch_type = "struct<bits: array<long>, keys: binary>"
    return_type = f"array<struct<line_no: long, digest: long, length: long, sketches: array<{sketch_type}>>>"
    return make_text_udf(
        lambda texts: _fingerprint_lines(texts, min_similarity), return_type
    )(text)


def normalized_lines(text: Column | str, line_numbers: Column | str) -> Column:
    """Return the ``line_no`` and normalized ``line`` for each of ``line_numbers`` in a text."""
    return_type = "array<struct<line_no: long, line: string>>"
    return make_arrow_udf(_normalize_lines, return_type)(text, line_numbers)


def filter_lines(text: Column | str, line_numbers: Column | str) -> Column:
    """Keep only the given lines and lines with no words.

    Returns a struct of the filtered ``text``, ``n_lines`` and ``n_removed``.
    """
    return_type = "text string, n_lines long, n_removed long"
    return make_arrow_udf(_keep_lines, return_type)(text, line_numbers)


def are_similar(
    left: Column | str, right: Column | str, min_similarity: float
) -> Column:
    """Check whether ``1 - edit distance / longer length`` is at least ``min_similarity``."""

    def compare_batch(
        left_lines: pa.Array, right_lines: pa.Array, limits: pa.Array
    ) -> pa.Array:
        pairs = zip(
            left_lines.to_pylist(),
            right_lines.to_pylist(),
            limits.to_pylist(),
            strict=True,
        )
        return pa.array(
            [None not in pair and is_within_edit_distance(*pair) for pair in pairs],
            pa.bool_(),
        )

    left, right = (
        F.col(line) if isinstance(line, str) else line for line in (left, right)
    )
    max_length = F.greatest(F.char_length(left), F.char_length(right))
    max_edits = allowed_edits(max_length, min_similarity)
    is_long = max_length > _SHORT_LINE_LENGTH
    udf_result = make_arrow_udf(compare_batch, "boolean")(
        F.when(is_long, left), F.when(is_long, right), max_edits
    )
    return F.when(is_long, udf_result).otherwise(
        F.levenshtein(left, right) <= max_edits
    )


def allowed_edits(max_length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return F.floor((1 - min_similarity) * max_length + 1e-9)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``.

    Tighter limits are tried first, so long lines with few edits are accepted in linear time.
    """
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= max_edits or _word_level_edit_bound(left, right) <= max_edits:
        return True
    limit = len(longer) - len(shorter) + _STRIP_SIZE
    while limit < max_edits:
        if within_band(shorter, longer, limit):
            return True
        limit *= 4
    return _count_unmatched_substrings(
        shorter, longer, max_edits
    ) <= max_edits and within_band(shorter, longer, max_edits)


def within_band(
    shorter: str, longer: str, max_edits: int, strip_size: int = _STRIP_SIZE
) -> bool:
    """Check whether the edit distance is at most ``max_edits``, using bit vectors (Myers, 1999).

    The DP matrix has one row per character of ``shorter``. Only the band of columns from ``low`` to
    ``high`` that is reachable within ``max_edits`` is stored (Ukkonen, 1985), as ``base_distance``
    at its left edge plus bit vectors of +1 and -1 deltas. The band moves every ``strip_size`` rows.
    """
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return False
    band_margin = (max_edits - length_diff) // 2
    char_masks: dict[str, int] = {}
    low = high = base_distance = pos_deltas = neg_deltas = 0
    for row_start in range(0, len(shorter), strip_size):
        row_end = min(row_start + strip_size, len(shorter))
        while high < min(len(longer), row_end + length_diff + band_margin):
            chunk = longer[high : high + strip_size]
            for character, bits in _build_position_masks(chunk).items():
                char_masks[character] = char_masks.get(character, 0) | bits << (
                    high - low
                )
            pos_deltas |= ((1 << len(chunk)) - 1) << (high - low)
            high += len(chunk)
        band_mask = (1 << (high - low)) - 1
        for character in shorter[row_start:row_end]:
            matches = char_masks.get(character, 0) | neg_deltas
            diag_zero = (
                (matches & pos_deltas) + pos_deltas ^ pos_deltas | matches
            ) & band_mask
            vert_pos = (neg_deltas | band_mask ^ (diag_zero | pos_deltas)) << 1 | 1
            vert_neg = (pos_deltas & diag_zero) << 1
            pos_deltas = (vert_neg | ~(diag_zero | vert_pos)) & band_mask
            neg_deltas = vert_pos & diag_zero
        base_distance += row_end - row_start
        # Exit early: distances never decrease along the diagonal that ends in the final cell.
        if (
            base_distance
            + _sum_deltas(pos_deltas, neg_deltas, row_end + length_diff - low)
            > max_edits
        ):
            return False
        if (shift := row_end - band_margin - low) > 0 and row_end < len(shorter):
            base_distance += _sum_deltas(pos_deltas, neg_deltas, shift)
            char_masks = {
                character: bits >> shift for character, bits in char_masks.items()
            }
            low = low + shift
            pos_deltas = pos_deltas >> shift
            neg_deltas = neg_deltas >> shift
    return True


def _count_unmatched_substrings(shorter: str, longer: str, max_edits: int) -> int:
    """Count disjoint substrings of ``longer`` with no match in ``shorter`` within the edit band.

    Each needs its own edit, so this lower bound rejects most unrelated lines without a DP matrix.
    """
    length_diff = len(longer) - len(shorter)
    band_margin = (max_edits - length_diff) // 2
    return sum(
        shorter.find(
            longer[i : i + _SUBSTRING_LENGTH],
            max(0, i - length_diff - band_margin),
            i + band_margin + _SUBSTRING_LENGTH,
        )
        < 0
        for i in range(0, len(longer), _SUBSTRING_LENGTH)
    )


def _build_position_masks(text: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for position, character in enumerate(text):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def _sum_deltas(pos_deltas: int, neg_deltas: int, n_columns: int) -> int:
    prefix_mask = (1 << n_columns) - 1
    return (pos_deltas & prefix_mask).bit_count() - (
        neg_deltas & prefix_mask
    ).bit_count()


def _word_level_edit_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance, which is tight if words were only substituted."""
    pairs = zip_longest(left.split(" "), right.split(" "), fillvalue="")
    substitution_cost = sum(max(len(a), len(b)) for a, b in pairs if a != b)
    return substitution_cost + abs(left.count(" ") - right.count(" "))


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _fingerprint_lines(texts: list[bytes], min_similarity: float) -> pa.Array:
    line_iter = iter(_split_and_normalize(b"\n".join(texts)))
    lines_by_text = (islice(line_iter, text.count(b"\n") + 1) for text in texts)
    numbered_lines = [
        [pair for pair in enumerate(lines) if pair[1]] for lines in lines_by_text
    ]
    normalized = [line for lines in numbered_lines for _, line in lines]
    lengths = np.array([len(line) for line in normalized], np.int64)
    digests = np.array(
        [xxhash.xxh3_64_intdigest(line.encode()) for line in normalized], np.uint64
    )
    min_n = _ngram_size(np.floor(lengths * min_similarity))
    max_n = _ngram_size(lengths)
    counts = max_n - min_n + 1
    bits = np.empty((counts.sum(), 4), np.int64)
    keys = np.empty((counts.sum(), KEYS_PER_SKETCH), np.uint32)
    for n in range(2, max_n.max(initial=0) + 1):
        if len(line_idx := np.flatnonzero((min_n <= n) & (n <= max_n))):
            rows = (np.cumsum(counts) - 1 - max_n + n)[line_idx]
            bits[rows], keys[rows] = _compute_sketches(
                [normalized[i] for i in line_idx], n
            )
    packed_keys = pa.array([row.tobytes() for row in keys], pa.binary())
    fingerprints = records(
        line_no=np.array(
            [line_no for lines in numbered_lines for line_no, _ in lines], np.int64
        ),
        digest=digests.view(np.int64),
        length=lengths,
        sketches=to_list_array(
            records(bits=matrix_to_list_array(bits), keys=packed_keys), counts
        ),
    )
    return to_list_array(
        fingerprints, np.array([len(lines) for lines in numbered_lines])
    )


def _ngram_size(lengths: np.ndarray) -> np.ndarray:
    """Return the n-gram size: 2 for up to 4 characters, 3 for up to 16, 4 for up to 64, etc."""
    return 2 + np.searchsorted(4 ** np.arange(1, 17), lengths)


def _compute_sketches(
    lines: list[str], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the SimHash bits and bucket keys of each normalized line.

    The fewer n-grams a line has, the more bits each n-gram contributes to.
    """
    padded = (" " * (ngram_size - 1)).join(["", *lines, ""])
    ngram_hashes = codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + codes[offset:]
    counts = np.array([len(line) + ngram_size - 1 for line in lines])
    bits, top_ngrams = compute_heavy_tailed_simhash(
        mix64(ngram_hashes), counts, ballots=4 ** max(0, 6 - ngram_size)
    )
    first, second, third = np.hsplit(top_ngrams[:, : 3 * KEYS_PER_SKETCH], 3)
    return (
        bits,
        mix64((first * HASH_MULTIPLIER + second) * HASH_MULTIPLIER + third) >> 32,
    )


def _split_and_normalize(text: bytes) -> list[str]:
    codes = Characters.of([text]).codes[:-1]
    folded = folding(WORD).take(codes)
    folded[codes == ord("\n")] = ord("\n")
    lines = folded.tobytes().decode("utf-32-le").replace("\0", " ").split("\n")
    return [" ".join(line.split()) for line in lines]


def _normalize_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    normalized = []
    for text, line_nos in zip(
        texts.cast(pa.large_binary()), line_numbers.to_pylist(), strict=True
    ):
        lines = text.as_py().split(b"\n")
        normalized += [_split_and_normalize(lines[line_no])[0] for line_no in line_nos]
    line_records = records(
        line_no=line_numbers.flatten(), line=pa.array(normalized, pa.string())
    )
    return to_list_array(line_records, line_numbers.value_lengths().to_numpy())


def _keep_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    word_char_table = folding(WORD)
    results = []
    counts = []
    for text, line_nos in zip(
        texts.cast(pa.large_binary()), line_numbers.to_pylist(), strict=True
    ):
        content, line_nos_to_keep = text.as_py(), set(line_nos or ())
        lines = content.decode(errors="replace").split("\n") if content else []
        kept_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no in line_nos_to_keep
            or not any(word_char_table[ord(character)] for character in line)
        ]
        results.append(None if content is None else "\n".join(kept_lines))
        counts.append((len(lines), len(lines) - len(kept_lines)))
    n_lines, n_removed = np.array(counts, np.int64).T
    return records(
        text=pa.array(results, pa.string()), n_lines=n_lines, n_removed=n_removed
    )
