"""Helpers for running NumPy code over text columns in bounded chunks and naming temporary columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.shipping import ship_package

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 2**17
# Added to each text's size so that the row count per chunk is bounded even for very short texts.
_ROW_OVERHEAD_BYTES = 128
_MAX_DOC_ID = 2**63 - 1
# Each Arrow batch sent to Python has several off-heap copies. Spark's default limit is 64 MiB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

Batches = Iterator[pa.RecordBatch]


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in chunks of about ``chunk_bytes``, treating nulls as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
    for offset, count in zip(offsets, counts, strict=True):
        yield encoded.slice(offset, count).to_pylist()


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which returns one value for each text in a chunk."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return make_arrow_udf(apply_in_chunks, return_type)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function over Arrow arrays."""
    _configure_session(SparkSession.active())
    return F.arrow_udf(func, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to each partition's Arrow batches."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix. Every list must have ``width`` elements."""
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def document_key() -> Column:
    """Build a key that distinguishes documents even if their ids are null or duplicated.

    The key sorts by id, nulls last. Its type matches that of a stored key, so joining the two needs
    no cast or extra shuffle.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64("doc_id", "text").alias("digest"),
    ).cast("struct<id: long, digest: long>")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
