"""SimHash (Charikar, 2002): 64-bit fingerprints from a per-bit majority vote over term hashes.

Fingerprints are stored as signed 64-bit integers, since Spark has no unsigned type.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.llm.text import mix64

BITS = 64

# Maps each byte value to a +1 or -1 vote per bit, least significant bit first.
_BYTE_TO_VOTES = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def compute_simhash(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each text's fingerprint as the weighted bitwise majority of its term hashes.

    Ties give a 0 bit. Integer weights are summed exactly. A text with no terms hashes to zero.
    """
    fingerprints = np.empty((n_texts, 8), np.uint8)
    offsets = text_indices * 256
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(offsets + byte_values, weights, n_texts * 256).reshape(
            n_texts, 256
        )
        fingerprints[:, byte_index] = np.packbits(
            histogram @ _BYTE_TO_VOTES > 0, bitorder="little"
        )
    return fingerprints.view(np.int64).ravel()


def compute_heavy_tailed_simhash(
    hashes: np.ndarray, term_counts: np.ndarray, ballots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return four 64-bit fingerprints per text, and the rank of each bit's highest-weight vote.

    ``term_counts`` gives the number of consecutive hashes for each text, and must be at least 1.
    Each term votes on ``ballots`` of the 256 bits. Its hash determines the sign of each vote and a
    weight from a Pareto distribution of index 1/3 (Li, Samorodnitsky and Hopcroft, 2013), so near
    ties are rare. A bit with no votes is filled from the next bit that has any.
    """
    vote_hashes = (mix64(~np.arange(ballots, dtype=np.uint64)) | 1)[:, None] * hashes
    n_bins = 256 * len(term_counts)
    sentinel = np.iinfo(np.uint32).max
    bins = (
        (vote_hashes >> 56).view(np.int64)
        + np.repeat(np.arange(0, n_bins, 256), term_counts)
    ).ravel()
    ranks = (vote_hashes >> 24).astype(np.int32).ravel() | 1
    inv_ranks = 1 / ranks
    vote_sums = np.bincount(bins, inv_ranks * inv_ranks * inv_ranks, n_bins)
    min_ranks = np.full(n_bins, sentinel, np.uint32)
    np.minimum.at(min_ranks, bins, np.abs(ranks).view(np.uint32))
    empty_bins = np.flatnonzero(min_ranks == sentinel)
    while len(empty_bins):
        next_bins = empty_bins & ~255 | empty_bins + 1 & 255
        vote_sums[empty_bins], min_ranks[empty_bins] = (
            vote_sums[next_bins],
            min_ranks[next_bins],
        )
        empty_bins = empty_bins[min_ranks[empty_bins] == sentinel]
    return np.packbits(vote_sums > 0).view(np.int64).reshape(-1, 4), min_ranks.reshape(
        -1, 256
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
