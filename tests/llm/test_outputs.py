"""Test output sharding and the token ID store."""

import os
import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm import queries, tables
from millwright.llm.sharding import assign_shards, write_shards
from millwright.llm.token_store import DEFAULT_TOKENIZER, TokenStore
from tests.llm.made_up import (
    conflicting_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def compute_expected_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Assign (id, hash bit string, size) rows to shards by recursively splitting on hash prefix."""
    total_bytes = sum(size for *_, size in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return [
            (doc_id, size, int(f"1{prefix}", 2), len(prefix), total_bytes)
            for doc_id, _, size in rows
        ]
    splits = {
        prefix + bit: [row for row in rows if row[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for child_prefix, split in splits.items()
        for row in compute_expected_shards(split, max_bytes, child_prefix)
    ]


def test_only_oversized_buckets_split(spark, either_plan):
    rng = Random(1)
    sizes = [2000, 750, *(int(20 * rng.paretovariate(1.5)) for _ in range(500))]
    df = documents(spark, [(n, "é" * size) for n, size in enumerate(sizes)])
    hashed_rows = collect_tuples(
        df.select("doc_id", F.xxhash64("doc_id"), F.octet_length("text"))
    )
    expected = compute_expected_shards(
        [(n, f"{bits % 2**64:064b}", size) for n, bits, size in hashed_rows], 1500
    )
    assigned_df = assign_shards(df, 1500).drop("text", "lang")
    assert max(row[1] for row in expected) > 1500
    assert_same_rows(assigned_df, expected)
    assert "Python" not in assigned_df._jdf.queryExecution().executedPlan().toString()


def test_skewed_id_is_split_across_shards_with_one_file_per_shard(spark, tmp_path):
    rows = [(5, "x" * 100)] * 40 + [(None, "y" * 100)] * 15 + make_edge_case_documents()
    df = with_conflicting_columns(documents(spark, rows))
    written_rows = write_shards(assign_shards(df, 1000), tmp_path / "shards").collect()
    assert_same_rows(
        [[row[name] for name in df.columns] for row in written_rows], collect_tuples(df)
    )
    shard_sizes = Counter()
    row_counts = Counter(row.shard_id for row in written_rows)
    for row in written_rows:
        shard_sizes[row.shard_id] += len((row.text or "").encode())
    assert all(shard_sizes[row.shard_id] == row.shard_bytes for row in written_rows)
    assert all(
        size <= 1000 or row_counts[shard] == 1 for shard, size in shard_sizes.items()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)
    assert conflicting_columns_unchanged(written_rows)


def test_sharding_preserves_all_sample_documents(spark, corpus_dir):
    ids_df = tables.documents(spark, corpus_dir).select("doc_id")
    assert_same_rows(
        queries.extendible_shards(spark, corpus_dir).select("doc_id"), ids_df
    )


def encode_reference_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def test_sample_documents_round_trip_through_token_store(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    doc_ids, texts, *_ = zip(*sorted(collect_tuples(tables.documents(spark, data_dir))))
    token_ids = encode_reference_ids(texts)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.token_ids(spark, data_dir), expected)


def test_edge_case_documents_round_trip_across_blocks_and_files(spark, tmp_path):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 50, "ru")) for n in rng.sample(range(999), 60)
    ] + make_edge_case_documents()
    store = TokenStore(spark, tmp_path / "ids")
    store.write(with_conflicting_columns(documents(spark, rows)), block_tokens=2000)
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = zip(
        [row[0] for row in rows], encode_reference_ids([row[1] for row in rows])
    )
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in stored_rows[1:]] == [
        *accumulate(row.n_tokens for row in stored_rows[:-1])
    ]
    token_stream = list(chain.from_iterable(row.ids for row in stored_rows))
    chunks = sorted(store.stretch(1500, 30_000).collect())
    assert (
        list(chain.from_iterable(chunk.ids for chunk in chunks))
        == token_stream[1500:30_000]
    )
    assert len(list(tmp_path.glob("ids/blocks/*.parquet"))) > 1


def test_writes_empty_outputs_and_refuses_to_overwrite_store(spark, tmp_path):
    empty_df = documents(spark, [])
    store = TokenStore(spark, tmp_path / "ids")
    store.write(empty_df)
    assert store.documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(empty_df)
    assert write_shards(assign_shards(empty_df), tmp_path / "shards").count() == 0
