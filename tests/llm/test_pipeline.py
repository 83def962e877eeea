from collections import Counter
from random import Random

import corpus_pipeline
from millwright.llm import tables
from tests.llm.made_up import (
    conflicting_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def test_each_stage_removes_its_injected_documents(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    rng = Random(1)
    sample_rows = collect_tuples(
        tables.documents(spark, data_dir).select("doc_id", "text", "lang")
    )
    clean_text = generate_text(rng, 3000)
    benchmark_text = tables.benchmark(spark, data_dir).first().text
    injected_rows = {
        "language_id": [(8001, "αβγ δεζ ηθι κλμ", None)],
        "near_dedup": [(8002, clean_text), (8003, f"{clean_text} more")],
        "decontamination": [(8004, f"{generate_text(rng, 200)} {benchmark_text}")],
    }
    rows = [
        *sample_rows,
        (8000, clean_text),
        *make_edge_case_documents(),
        *sum(injected_rows.values(), []),
    ]
    df, ids_by_stage = with_conflicting_columns(documents(spark, rows)), {
        "input": Counter(row[0] for row in rows)
    }
    schema = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        input_ids = [*ids_by_stage.values()][-1]
        assert df.dtypes == schema
        stage(spark, df, data_dir).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            doc_id for doc_id, in collect_tuples(df.select("doc_id"))
        )
        assert ids_by_stage[name].keys() <= input_ids.keys()
        assert all(
            row[0] in input_ids and row[0] not in ids_by_stage[name]
            for row in injected_rows.get(name, [])
        )
    assert {row[0] for row in sample_rows} <= ids_by_stage["language_id"].keys()
    assert (
        8000 in ids_by_stage["decontamination"]
        and ids_by_stage["mixing"] != ids_by_stage["decontamination"]
    )
    assert ids_by_stage["sharding"] == ids_by_stage[
        "mixing"
    ] and conflicting_columns_unchanged(df.collect())


def test_empty_corpus_yields_no_shards(spark, data_root, tmp_path):
    for read_table in (tables.documents, tables.labels, tables.benchmark):
        empty_df = read_table(spark, data_root / "sf0.001").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{read_table.__name__}.parquet"))
    shards_df = corpus_pipeline.run(spark, str(tmp_path))
    assert shards_df.count() == 0 and {"doc_id", "text", "shard_id"} <= set(
        shards_df.columns
    )
