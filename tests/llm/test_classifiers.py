"""Tests for language identification and quality scoring."""

import zlib
from random import Random

import numpy as np
import pytest

from millwright.llm import queries, recipe, tables
from millwright.llm.bloom import BitSlicedBloom
from millwright.llm.language_id import LanguageModel
from millwright.llm.quality import QualityModel, measure
from millwright.sources.literals import create_small_df
from tests.by_hand import roc_auc
from tests.llm.made_up import (
    SYLLABLES,
    conflicting_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_multilingual_rows() -> list[tuple]:
    rng = Random(1)
    return [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]


def test_bloom_filters_have_no_false_negatives_and_estimate_false_positive_rates(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 24_000)
    rows = [(int(keys[i]), i % 11) for i in range(4000)]
    members_df = create_small_df(spark, rows, "key long, set_no int")
    filters = BitSlicedBloom.build(members_df, 11, max_bytes=2048)
    hits = np.unpackbits(
        filters.masks(keys.view(np.uint64)), axis=1, bitorder="little"
    )[:, :11]
    assert (
        filters.slots.nbytes <= 2048
        and hits[np.arange(4000), np.arange(4000) % 11].all()
    )
    assert hits[4000:].mean(axis=0) == pytest.approx(
        filters.false_positive_rates(), abs=0.02
    )


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    true_langs = dict(
        collect_tuples(tables.documents(spark, corpus_dir).select("doc_id", "lang"))
    )
    rows = queries.language_id(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_language_id_handles_edge_cases_and_excludes_held_out_labels(spark):
    rows = [
        (doc_id, text, "held" if fold(doc_id, 5) == 0 else lang)
        for doc_id, text, lang in make_multilingual_rows()
    ]
    model = recipe.train_language_model(
        with_conflicting_columns(documents(spark, rows + make_edge_case_documents()))
    )
    assert set(model.languages) == set(SYLLABLES)
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "'old' AS score")
    result = model.identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in result[:4]] == [("und", 0)] * 4
    assert result[4].lang_pred in SYLLABLES and result[4].score < 0.25
    assert [row.lang_pred for row in result[5:]] == ["en"] * 5 + ["und", "de"]
    assert conflicting_columns_unchanged(result)
    identified_df = model.keep_identified(docs_df)
    assert collect_tuples(identified_df) == [
        row for i, row in enumerate(collect_tuples(docs_df)) if i > 4 and i != 10
    ]


def test_language_scores_correct_for_bloom_filter_false_positives(spark):
    model = LanguageModel.fit(
        documents(spark, make_multilingual_rows()), max_filter_bytes=2048
    )
    assert model.false_positive_rates.min() > 0.3
    greek_text = "".join(Random(1).choices("αβγδεζηθικλμνξοπρστυφχψω ", k=5000))
    docs_df = documents(
        spark, [(1, greek_text), (2, generate_text(Random(9), 200, "ru"))]
    )
    unknown, known = model.identify(docs_df).collect()
    assert unknown.score < 0.1 and known.lang_pred == "ru" and known.score > 0.9


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text", None)])
    assert collect_tuples(LanguageModel.fit(docs_df).identify(docs_df)) == [
        (1, "some text", None, "und", 0)
    ]


def test_quality_model_accuracy_on_held_out_documents(spark, corpus_dir):
    true_labels = dict(
        collect_tuples(tables.labels(spark, corpus_dir).select("doc_id", "quality"))
    )
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert len(rows) == tables.documents(spark, corpus_dir).count()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels_and_scores = [
        (true_labels[doc_id], score)
        for doc_id, held_out, score, _ in rows
        if held_out and doc_id in true_labels
    ]
    assert roc_auc(labels_and_scores) >= 0.97
    assert np.mean([(label - score) ** 2 for label, score in labels_and_scores]) <= 0.03


def test_quality_scores_are_calibrated_and_handle_edge_cases(spark):
    rng = Random(4)
    texts = [
        generate_text(rng, 60) if i % 2 else "BUY!!! " * rng.randint(9, 90)
        for i in range(900)
    ]
    rows = list(enumerate(texts))
    label_rows = [(i, int(rng.random() < (0.9 if i % 2 else 0.2))) for i in range(900)]
    labels_df = create_small_df(
        spark, [*label_rows, (1, 1), (None, 1), (9001, None), (77777, 0)], LABEL_SCHEMA
    )
    features_df = measure(
        with_conflicting_columns(documents(spark, rows + make_edge_case_documents()))
    )
    result = QualityModel.fit(features_df, labels_df).score(features_df).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows + make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in result
    )
    assert np.mean([scores[i] for i in range(1, 900, 2)]) == pytest.approx(
        0.9, abs=0.05
    )
    assert np.mean([scores[i] for i in range(0, 900, 2)]) == pytest.approx(
        0.2, abs=0.05
    )
    assert scores[9001] == pytest.approx(scores[9002])
    untrained_model = QualityModel.fit(measure(documents(spark, [])), labels_df)
    assert {row.score for row in untrained_model.score(features_df).collect()} == {0.5}
