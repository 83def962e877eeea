"""Exact self-join of 64-bit fingerprints on Hamming distance.

Fingerprints that differ in at most r bits agree on at least one of any r + 1 disjoint blocks. Each
block gets a table whose bits are permuted to put that block first, and only fingerprints that share
a prefix within a table are compared (Manku, Jain and Das Sarma, 2007).

Oversized buckets are split recursively rather than truncated or compared pairwise. Their members
differ only in the bits after the prefix, so those bits are split into blocks again until the bucket
is small. This handles both skew from near-duplicates and corpora too large for 16-bit prefixes.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import Batches, map_batches
from millwright.llm.components import EDGE_SCHEMA, label_components
from millwright.llm.simhash import BITS
from millwright.operators.skew import lookup_join
from millwright.settings import IntSetting
from millwright.sources.scratch import materialize

# Buckets larger than this are split on further blocks. The value does not affect results.
MAX_BUCKET_ROWS = IntSetting("spark.millwright.llm.maxBucketRows", 1024)
# A table ID encodes the block chosen at each level as an octal digit from 1 to 7.
MAX_RADIUS = 6

# Takes a batch of complete buckets and the left and right row indices of its close pairs.
PairSummarizer = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


def summarize_close_pairs(
    fingerprints: DataFrame, radius: int, summarize: PairSummarizer, schema: str
) -> DataFrame:
    """Pass each pair of rows within ``radius`` bits to ``summarize`` once and return its output.

    ``fingerprints`` must have distinct, non-null ``fingerprint`` values and is read more than once.
    Pairs are summarized in the task that finds them, so a dense cluster's pairs are never written.
    """

    def summarize_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_bucket(batches):
            yield pa.record_batch(summarize(batch, *_find_close_pairs(batch, radius)))

    tables = build_block_tables(fingerprints, radius)
    sorted_df = tables.repartition("table", "prefix").sortWithinPartitions(
        "prefix", "table"
    )
    return map_batches(sorted_df, summarize_partition, schema)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, node_col: str
) -> DataFrame:
    """Return edges between ``node_col`` values with the same connectivity as all close pairs.

    Every edge is itself a close pair, and there are fewer edges than rows in the block tables.
    """

    def build_spanning_forest(
        batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> dict:
        nodes = batch[node_col].to_numpy()
        forest_edges = label_components(len(batch), left, right)[1]
        return {
            "source": nodes[left[forest_edges]],
            "target": nodes[right[forest_edges]],
        }

    return summarize_close_pairs(
        fingerprints, radius, build_spanning_forest, EDGE_SCHEMA
    )


def build_block_tables(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Replicate rows into small (``table``, ``prefix``) buckets so each close pair shares one."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS} bits.")
    max_rows = MAX_BUCKET_ROWS.of(fingerprints.sparkSession)
    bucket_keys = ["table", "prefix"]
    pending_df = fingerprints.withColumns(
        {"table": F.lit(0).cast("long"), "permuted": F.col("fingerprint")}
    )
    completed_dfs, suffix_bits = [], BITS
    while True:
        bucketed_df = _split_on_blocks(pending_df, suffix_bits, radius + 1)
        suffix_bits -= suffix_bits // (radius + 1)
        if 2**suffix_bits <= max_rows or suffix_bits <= radius:
            break
        bucket_sizes = bucketed_df.groupBy(*bucket_keys).agg(
            F.count("*").alias("crowd")
        )
        oversized_buckets = materialize(bucket_sizes.filter(F.col("crowd") > max_rows))
        if oversized_buckets.count() == 0:
            break
        flagged_df = lookup_join(bucketed_df, oversized_buckets, bucket_keys)
        completed_dfs.append(flagged_df.filter(F.col("crowd").isNull()).drop("crowd"))
        pending_df = materialize(
            flagged_df.filter(F.col("crowd").isNotNull()).drop("crowd")
        )
    return reduce(DataFrame.unionByName, completed_dfs, bucketed_df).drop("permuted")


def _split_on_blocks(df: DataFrame, suffix_bits: int, num_blocks: int) -> DataFrame:
    """Emit one row per block of the low ``suffix_bits`` bits, appending the block to the prefix."""
    width = suffix_bits // num_blocks
    permutations = [
        _swap_block_to_front(F.col("permuted"), block, suffix_bits, width)
        for block in range(num_blocks)
    ]
    exploded_df = df.select(
        "*", F.posexplode(F.array(*permutations)).alias("block", "moved")
    )
    return exploded_df.withColumns(
        {
            "table": F.col("table") * 8 + F.col("block") + 1,
            "permuted": F.col("moved"),
            "prefix": F.shiftrightunsigned("moved", suffix_bits - width),
        }
    ).drop("block", "moved")


def _swap_block_to_front(
    bits: Column, block: int, suffix_bits: int, width: int
) -> Column:
    """Swap the given block with the first block of the low ``suffix_bits`` bits."""
    if block == 0:
        return bits
    front_shift = suffix_bits - width
    block_shift = suffix_bits - width * (block + 1)
    delta = F.shiftrightunsigned(bits, front_shift).bitwiseXOR(
        F.shiftrightunsigned(bits, block_shift)
    )
    delta = delta.bitwiseAND(2**width - 1)
    return bits.bitwiseXOR(F.shiftleft(delta, front_shift)).bitwiseXOR(
        F.shiftleft(delta, block_shift)
    )


def _assign_bucket_ids(batch: pa.RecordBatch) -> np.ndarray:
    tables = batch["table"].to_numpy()
    prefixes = batch["prefix"].to_numpy()
    return np.append(
        0, np.cumsum((tables[1:] != tables[:-1]) | (prefixes[1:] != prefixes[:-1]))
    )


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket spans two batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        bucket_ids = _assign_bucket_ids(combined)
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        carryover = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from carryover


def _find_close_pairs(
    batch: pa.RecordBatch, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of close pairs, comparing rows in each bucket at offset 1, 2 and so on."""
    bits = batch["fingerprint"].to_numpy().view(np.uint64)
    bucket_ids = _assign_bucket_ids(batch)
    num_following = (
        np.searchsorted(bucket_ids, bucket_ids, "right") - np.arange(len(batch)) - 1
    )
    # Sort by the number of later rows in the bucket, so the rows left to compare form a suffix.
    order = np.argsort(num_following, kind="stable")
    ordered_bits = bits[order]
    suffix_starts = np.cumsum(np.bincount(num_following))
    left_chunks = [order[:0]]
    right_chunks = [order[:0]]
    for offset, suffix_start in enumerate(suffix_starts[:-1], start=1):
        left = order[suffix_start:]
        matched = left[
            np.bitwise_count(ordered_bits[suffix_start:] ^ bits[offset:].take(left))
            <= radius
        ]
        left_chunks.append(matched)
        right_chunks.append(matched + offset)
    left = np.concatenate(left_chunks)
    right = np.concatenate(right_chunks)
    is_first = _is_first_matching_table(
        bits[left] ^ bits[right], batch["table"].to_numpy()[left], radius + 1
    )
    return left[is_first], right[is_first]


def _is_first_matching_table(
    diff_bits: np.ndarray, tables: np.ndarray, num_blocks: int
) -> np.ndarray:
    """Return whether each pair's table is the one given by its first equal block at every level."""
    is_first = np.zeros(len(tables), bool)
    first_table = np.zeros_like(tables)
    suffix_bits = BITS
    while (first_table * 8 < tables).any():
        width = suffix_bits // num_blocks
        shifts, mask = (suffix_bits - width * np.arange(1, num_blocks + 1)).astype(
            np.uint64
        ), 2**width - 1
        block = np.argmax([diff_bits >> shift & mask == 0 for shift in shifts], axis=0)
        first_table = first_table * 8 + block + 1
        is_first |= first_table == tables
        diff_bits = diff_bits | (diff_bits >> shifts[0] & mask) << shifts[block]
        suffix_bits -= width
    return is_first
