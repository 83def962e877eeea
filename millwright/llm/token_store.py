"""Store a corpus as a single token id stream, compressed in blocks that are decoded in parallel.

A store is a directory of three Parquet tables, so Spark's commit protocol handles executor loss
and any file system is supported:

    blocks       ``rans``-encoded blocks of whole documents, with their document ids and lengths
    parts        the stream offset at which each partition of blocks starts
    frequencies  the corpus-wide frequency table shared by all blocks, written last
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.columns import (
    Batches,
    document_key,
    to_list_array,
    map_batches,
    make_text_udf,
)
from millwright.llm.rans import (
    FrequencyTable,
    checksum_of_ids,
    decode_block,
    encode_block,
)
from millwright.llm.tokenizing import BulkEncoder, worker_encoder
from millwright.operators.skew import lookup_join
from millwright.settings import get_shuffle_partitions
from millwright.sources.folders import Folder, StrPath, read_parquet
from millwright.sources.scratch import create_scratch_folder, scratch_scope

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BLOCK_TOKENS = 2**21

_TOKENS_PER_PARTITION = 2**26
# Larger than the usual chunk size, since each distinct word is looked up once per chunk.
_TOKENIZING_CHUNK_BYTES = 2**21
_BLOCK_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"
)
_PARTS_SCHEMA = "part int, part_start long"
_FREQUENCIES_SCHEMA = "token_id long, frequency long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenStore:
    """Reads and writes a tokenized corpus in a directory."""

    def __init__(self, spark: SparkSession, path: StrPath):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: StrPath | None = None,
        end_id: int = 0,
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        """Tokenize the documents into a new store in ``doc_id`` order, ending each with ``end_id``.

        The tokenizer defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. Null or empty text
        produces only ``end_id``. Duplicate rows are kept, null ids sort last, and ties on id are
        broken by a hash of the text. A block ends after the document that brings it to
        ``block_tokens``, so documents never span blocks.
        """
        tokenizer_path = tokenizer_file or Path(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = BulkEncoder(tokenizer_json)
        if not 0 <= end_id < encoder.vocabulary_size:
            raise ValueError(f"The tokenizer has no id {end_id}.")
        with scratch_scope():
            encoded_df = _tokenize(
                documents, tokenizer_json, np.array(end_id, encoder.id_type).tobytes()
            )
            counts = _count_ids(encoded_df, encoder.id_type, encoder.vocabulary_size)
            freq_table = FrequencyTable.from_counts(counts)
            parallelism = min(
                get_shuffle_partitions(self._spark), counts.sum() // block_tokens
            )
            num_partitions = int(
                max(1, parallelism, counts.sum() // _TOKENS_PER_PARTITION)
            )
            sorted_df = encoded_df.repartitionByRange(
                num_partitions, "key", "row"
            ).sortWithinPartitions("key")
            blocks_df = _compress(sorted_df, encoder.id_type, freq_table, block_tokens)
            blocks_df.write.parquet(self._folder / "blocks", compression="none")
        part_sizes_df = (
            self._stored_blocks().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
            self._folder / "parts"
        )
        columns = {
            "token_id": np.arange(len(counts)),
            "frequency": freq_table.frequencies.view("i8"),
        }
        frequencies_df = self._spark.createDataFrame(pa.table(columns)).coalesce(1)
        frequencies_df.write.parquet(self._folder / "frequencies")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode all blocks into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

        ``start`` is the document's offset in the token stream. A corrupt block fails the job.
        """
        broadcast_table = self._spark.sparkContext.broadcast(self.frequency_table())

        def decode(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                ids, lengths = (
                    decode_block(block["data"], broadcast_table.value),
                    block["lengths"],
                )
                offsets = np.cumsum([0, *lengths])
                columns = {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": [
                        checksum_of_ids(ids[start:end])
                        for start, end in pairwise(offsets)
                    ],
                }
                if with_ids:
                    columns["ids"] = to_list_array(ids.view(np.int32), lengths)
                yield pa.record_batch(columns)

        return map_batches(
            self._blocks(), decode, _DOCUMENTS_SCHEMA + ", ids array<int>" * with_ids
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per block."""
        broadcast_table = self._spark.sparkContext.broadcast(self.frequency_table())

        def decode(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                slice_start = max(start, block["start"])
                block_start = block["start"]
                ids = decode_block(
                    block["data"],
                    broadcast_table.value,
                    slice_start - block_start,
                    stop - block_start,
                )
                yield pa.record_batch(
                    {"start": [slice_start], "ids": [ids.view(np.int32)]}
                )

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        blocks_df = self._blocks().filter(overlaps).select("start", "data")
        return map_batches(blocks_df, decode, "start long, ids array<int>")

    def frequency_table(self) -> FrequencyTable:
        """Load the frequency table shared by all blocks, with one entry per token id."""
        arrow_table = read_parquet(
            self._spark, _FREQUENCIES_SCHEMA, self._folder / "frequencies"
        ).toArrow()
        return FrequencyTable(arrow_table.sort_by("token_id")["frequency"].to_numpy())

    def _stored_blocks(self) -> DataFrame:
        return read_parquet(
            self._spark, f"{_BLOCK_SCHEMA}, part int", self._folder / "blocks"
        )

    def _blocks(self) -> DataFrame:
        parts_df = read_parquet(self._spark, _PARTS_SCHEMA, self._folder / "parts")
        joined_df = lookup_join(self._stored_blocks(), parts_df, ["part"], "inner")
        return joined_df.withColumn("start", F.col("part_start") + F.col("offset"))


def _tokenize(
    documents: DataFrame, tokenizer_json: str, end_id_bytes: bytes
) -> DataFrame:
    """Materialize packed token ids. ``row`` lets range partitioning split duplicate documents."""
    spark = documents.sparkSession
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)

    def encode(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                ids + end_id_bytes
                for ids in worker_encoder(broadcast_json.value).encode(texts)
            ]
        )

    encoded_df = documents.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        make_text_udf(encode, "binary", _TOKENIZING_CHUNK_BYTES)("text").alias("ids"),
    ).withColumn("row", F.monotonically_increasing_id())
    path = create_scratch_folder(spark) / "ids"
    encoded_df.write.parquet(path, compression="zstd")
    return read_parquet(spark, encoded_df.schema, path)


def _count_ids(
    encoded_df: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        id_counts = np.zeros(vocabulary_size, np.int64)
        for _, _, ids in _group_into_blocks(batches, id_type, BLOCK_TOKENS):
            id_counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(id_counts), "uses": id_counts[id_counts > 0]}
        )

    partial_counts_df = map_batches(
        encoded_df.select("doc_id", "ids"), count_partition, "token_id long, uses long"
    )
    totals = (
        partial_counts_df.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _compress(
    df: DataFrame, id_type: np.dtype, freq_table: FrequencyTable, size: int
) -> DataFrame:
    def compress_partition(batches: Batches) -> Batches:
        offset = 0
        for doc_ids, lengths, ids in _group_into_blocks(batches, id_type, size):
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [lengths],
                    "data": [encode_block(ids, freq_table)],
                }
            )
            offset += len(ids)

    blocks_df = map_batches(
        df.select("doc_id", "ids"), compress_partition, _BLOCK_SCHEMA
    )
    return blocks_df.withColumn("part", F.spark_partition_id())


def _group_into_blocks(
    batches: Batches, id_type: np.dtype, size: int
) -> Iterator[tuple]:
    """Yield (doc ids, lengths, token ids) per block of whole documents, about ``size`` tokens."""
    doc_ids, lengths, buffer = [], [], bytearray()
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
            packed = ids.as_py()
            doc_ids.append(doc_id)
            lengths.append(len(packed) // id_type.itemsize)
            buffer += packed
            if len(buffer) >= size * id_type.itemsize:
                yield doc_ids, lengths, np.frombuffer(buffer, id_type)
                doc_ids, lengths, buffer = [], [], bytearray()
    if doc_ids:
        yield doc_ids, lengths, np.frombuffer(buffer, id_type)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()
