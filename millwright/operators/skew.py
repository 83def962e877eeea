"""Hot key detection and skew-aware joins.

Adaptive query execution splits a skewed join only if nothing downstream relies on its partitioning,
and it never splits a window. Operators therefore detect hot keys first. Detection is a partially
aggregated count, and data without skew then uses the plain, single-shuffle plan.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from millwright.settings import (
    MAX_BROADCAST_BYTES,
    MAX_SORT_ROWS,
    MIN_SPLIT_ROWS,
    STREAM_SALTS,
    get_shuffle_partitions,
)


@dataclass(frozen=True)
class HotKeys:
    """The keys whose row count exceeds half of an average shuffle partition.

    By definition, there are fewer hot keys than twice the number of partitions, regardless of data
    size. Keys are identified by hash; a collision only causes a small group to be treated as hot.
    ``HotKeys(keys)`` declares that no key is hot. ``total`` is the row count across all keys, if
    it was measured.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    pieces: int = 0
    total: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting rows per key, or summing ``weight_col`` if pre-aggregated."""
        spark = df.sparkSession
        size = (F.sum(weight_col) if weight_col else F.count("*")).alias("size")
        sizes_df = df.groupBy(F.xxhash64(*keys).alias("key")).agg(size)
        candidate = F.when(
            F.col("size") > MIN_SPLIT_ROWS.of(spark), F.struct("size", "key")
        )
        sorted_candidates = F.sort_array(F.collect_list(candidate), asc=False)
        summary_df = sizes_df.agg(
            F.sum("size"),
            F.slice(sorted_candidates, 1, 2 * get_shuffle_partitions(spark)),
        )
        total_rows, largest_groups = summary_df.first()
        return cls.among(
            spark, keys, {key: count for count, key in largest_groups}, total_rows or 0
        )

    @classmethod
    def among(
        cls,
        spark: SparkSession,
        keys: Sequence[str],
        group_sizes: Mapping[int, int],
        total_rows: int,
    ) -> "HotKeys":
        """Select hot keys from precomputed group sizes, indexed by the ``xxhash64`` of their keys."""
        threshold = _target_rows_per_task(spark, total_rows)
        hot_sizes = {
            key_hash: size for key_hash, size in group_sizes.items() if size > threshold
        }
        return cls(
            keys,
            tuple(hot_sizes),
            compute_split_count(spark, sum(hot_sizes.values()), total_rows),
            total_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        is_hot = F.xxhash64(*self.keys).isin(*self.hashes)
        return df.filter(~is_hot), df.filter(is_hot)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition a large table by key, scaling partitions to its size. No-op for a small one."""
        spark = df.sparkSession
        num_tasks = math.ceil(self.total / MAX_SORT_ROWS.of(spark))
        parallelism = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        if num_tasks <= parallelism:
            return df
        return df.repartition(
            parallelism * math.ceil(num_tasks / parallelism), *self.keys
        )


def compute_split_count(spark: SparkSession, num_rows: int, total_rows: int) -> int:
    """Return how many splits ``num_rows`` out of ``total_rows`` need so that no split is hot."""
    rows_per_split = min(
        _target_rows_per_task(spark, total_rows) / 2, MAX_SORT_ROWS.of(spark)
    )
    return max(2, math.ceil(num_rows / rows_per_split))


def _target_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    half_partition = math.ceil(total_rows / (2 * get_shuffle_partitions(spark)))
    return max(MIN_SPLIT_ROWS.of(spark), half_partition, 1)


def make_salt(columns: Sequence[str], num_salts: int) -> Column:
    """Return a per-row salt in ``[0, num_salts)`` that is deterministic across task retries."""
    return F.pmod(F.hash(F.spark_partition_id(), *columns), F.lit(num_salts))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a lookup table that has at most one row per join key.

    A small lookup table is broadcast. Otherwise non-hot keys use a sort-merge join and only the few
    lookup rows for hot keys are broadcast. Hot keys cannot be detected on a stream, so all of its
    keys are salted instead. ``lookup_df`` is scanned more than once and should be cheap to read.
    """
    keys = list(keys)
    if compute_size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), keys, how)
    if df.isStreaming:
        return _salted_join(df, lookup_df, keys, how)
    return shuffle_lookup_join(df, lookup_df, keys, how)


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for a table that grows with ``df``: only hot key rows are broadcast."""
    keys = list(keys)
    hot_keys = HotKeys.measure(df, keys)
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), keys, how)
    non_hot_df, hot_df = hot_keys.separate(df)
    non_hot_lookup_df, hot_lookup_df = hot_keys.separate(lookup_df)
    return non_hot_df.join(non_hot_lookup_df.hint("merge"), keys, how).unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), keys, how)
    )


def compute_size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of a table of numbers, timestamps, strings and numeric arrays."""
    row_size = sum(map(_variable_field_size, df.schema), F.lit(16 * len(df.schema)))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _variable_field_size(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(8 * F.array_size(field.name), F.lit(0))
    return F.lit(0)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    num_salts = STREAM_SALTS.of(df.sparkSession)
    salted_df = df.withColumn("_salt", make_salt(df.columns, num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
