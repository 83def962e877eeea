"""Size-bounded sharding by extendible hashing, using only DataFrame expressions.

A shard holds the documents whose hashed ids share a bit prefix. All documents start in one bucket,
and a bucket splits on its next bit only if it exceeds the byte limit. As the corpus grows, shards
that remain within the limit therefore keep their ids and their documents.

The directory is indexed by a fixed number of leading bits, and several of its cells can point to
the same shard. An oversized cell points to a next-level page instead, so that one huge document
cannot repeatedly double the whole directory.
"""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import unique_column_name, expand_struct
from millwright.operators.skew import lookup_join
from millwright.sources.folders import StrPath, read_parquet
from millwright.sources.scratch import materialize

MAX_SHARD_BYTES = 16 * 2**20
_HASH_BITS = 62
# Extra prefix bits resolved by the first page, beyond what evenly filled shards would need.
_SPARE_BITS = 2
_PAGE_BITS = 10


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard_id``, ``shard_depth`` and ``shard_bytes``.

    In binary, ``shard_id`` is a 1 followed by the shard's ``shard_depth`` prefix bits. No rows are
    dropped. Rows with the same id, including null, share a shard unless their total size exceeds
    ``max_bytes``, in which case they are salted and distributed like distinct documents. A shard
    exceeds ``max_bytes`` only if it consists of a single oversized text.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    hash_col, cell_col, entry_col, shard_col = (
        unique_column_name(documents, name)
        for name in ("hash", "cell", "entry", "shard")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    df = documents.withColumns({"n_bytes": n_bytes, hash_col: _shard_hash("doc_id")})
    df, sizes_df = _rehash_skewed_ids(df, hash_col, max_bytes)
    df = df.withColumn(shard_col, F.lit(None))
    for depth, page_df in _build_directory(sizes_df, max_bytes):
        df = df.withColumn(cell_col, F.shiftright(hash_col, _HASH_BITS - depth))
        df = lookup_join(df, page_df.toDF(cell_col, entry_col), [cell_col])
        df = df.withColumn(shard_col, F.coalesce(shard_col, entry_col)).drop(
            cell_col, entry_col
        )
    return expand_struct(df, F.col(shard_col)).drop(hash_col, shard_col)


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition the output of ``assign_shards`` by shard, sorting each shard by ``doc_id``."""
    return sharded_df.repartition("shard_id").sortWithinPartitions("shard_id", "doc_id")


def write_shards(sharded_df: DataFrame, path: StrPath) -> DataFrame:
    """Write one Parquet file per shard to a new directory, and read the result back."""
    repartition_by_shard(sharded_df).write.partitionBy("shard_id").parquet(
        os.fspath(path)
    )
    return read_parquet(sharded_df.sparkSession, sharded_df.schema, path)


def _shard_hash(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS)


def _rehash_skewed_ids(
    df: DataFrame, hash_col: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate ids whose rows exceed ``max_bytes``. Return all rows and bytes per hash."""
    by_hash = df.groupBy(F.col(hash_col).alias("hash"))
    sizes_df = materialize(
        by_hash.agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
    )
    is_skewed = (F.col("bytes") > max_bytes) & (F.col("rows") > 1)
    unskewed_sizes_df = sizes_df.filter(~is_skewed).drop("rows")
    if sizes_df.filter(is_skewed).count() == 0:
        return df, unskewed_sizes_df
    count_col = unique_column_name(df, "copies")
    skewed_keys_df = (
        sizes_df.filter(is_skewed).select("hash", "rows").toDF(hash_col, count_col)
    )
    flagged_df = lookup_join(df, skewed_keys_df, [hash_col])
    # Duplicates differ only by row position, which is nondeterministic, so materialize the hashes.
    salted_hash = _shard_hash(hash_col, F.monotonically_increasing_id())
    salted_df = materialize(
        flagged_df.filter(F.col(count_col).isNotNull()).withColumn(
            hash_col, salted_hash
        )
    )
    df = flagged_df.filter(F.col(count_col).isNull()).union(salted_df).drop(count_col)
    return df, unskewed_sizes_df.union(salted_df.select(hash_col, "n_bytes"))


def _build_directory(
    sizes_df: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return the prefix depth and the cell-to-shard mapping for each directory level."""
    total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = min(_HASH_BITS, (total_bytes // max_bytes).bit_length() + _SPARE_BITS)
    pages = []
    while True:
        sizes_df = sizes_df.withColumn(
            "cell", F.shiftright("hash", _HASH_BITS - max_depth)
        )
        cells_df = materialize(
            _resolve_cells(sizes_df, min_depth, max_depth, max_bytes)
        )
        pages.append((max_depth, cells_df.filter(F.col("shard").isNotNull())))
        oversized_df = cells_df.filter(F.col("shard").isNull()).select("cell")
        if oversized_df.count() == 0:
            return pages
        sizes_df = materialize(lookup_join(sizes_df, oversized_df, ["cell"], "inner"))
        min_depth = max_depth + 1
        max_depth = min(_HASH_BITS, max_depth + _PAGE_BITS)


def _resolve_cells(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each cell to its shortest prefix in the depth range that needs no further split."""
    cells_df = sizes_df.groupBy("cell").agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    depths = F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    prefixes_df = (
        materialize(cells_df)
        .withColumn("shard_depth", depths)
        .withColumn(
            "shard_id",
            F.expr(f"shiftright(cell + {2**max_depth}, {max_depth} - shard_depth)"),
        )
    )
    has_single_hash = F.min("low") == F.max("high")
    valid_shards_df = (
        prefixes_df.groupBy("shard_id")
        .agg(F.sum("bytes").alias("shard_bytes"), has_single_hash.alias("indivisible"))
        .filter((F.col("shard_bytes") <= max_bytes) | F.col("indivisible"))
    )
    shard = F.struct("shard_id", "shard_depth", "shard_bytes")
    return (
        lookup_join(prefixes_df, valid_shards_df, ["shard_id"])
        .groupBy("cell")
        .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), shard)).alias("shard"))
    )
