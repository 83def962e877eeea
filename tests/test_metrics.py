import random

import pytest
from pyspark.sql import functions as F

from millwright.ml import metrics
from millwright.sources.literals import create_small_df
from tests import by_hand
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "run_id bigint, failure bigint, score double"


def test_metrics_match_known_values(spark):
    rows = [(1, 0, score) for score in (0.1, 0.2, 0.3, 0.4, 0.4, 0.6, 0.7)]
    scores_df = create_small_df(
        spark, rows + [(1, 1, score) for score in (0.4, 0.8, 0.9)], SCHEMA
    )
    assert_same_rows(
        metrics.evaluate_scores(scores_df, ["run_id"]), [(1, 3, 7, 2, 2, 1, 5, 18 / 21)]
    )
    metric_columns = (F.round(name, 4) for name in ("precision", "recall", "f1"))
    assert_same_rows(
        metrics.classification_report(scores_df, ["run_id"]).select(
            "label", *metric_columns, "accuracy"
        ),
        [
            ("0", 0.8333, 0.7143, 0.7692, 0.7),
            ("1", 0.5, 0.6667, 0.5714, 0.7),
            ("macro avg", 0.6667, 0.6905, 0.6703, 0.7),
            ("weighted avg", 0.7333, 0.7, 0.7099, 0.7),
        ],
    )


def test_exact_roc_auc_matches_pairwise_reference(spark, either_plan):
    rng = random.Random(3)
    rows_by_run = {
        run_id: [
            (int(rng.random() < 0.3), round(rng.random(), run_id)) for _ in range(300)
        ]
        for run_id in range(4)
    }
    rows_by_run[9] = [(0, 0.2), (0, 0.7)]
    scores_df = create_small_df(
        spark,
        ((run_id, *row) for run_id in rows_by_run for row in rows_by_run[run_id]),
        SCHEMA,
    )
    assert_same_rows(
        metrics.evaluate_scores(scores_df, ["run_id"]).select("run_id", "roc_auc"),
        [(run_id, by_hand.roc_auc(rows)) for run_id, rows in rows_by_run.items()],
    )


def test_approximate_roc_auc_stays_within_error_bound_across_distributions(
    spark, either_plan
):
    rng = random.Random(4)
    samplers = [
        lambda label: rng.betavariate(1 + label, 3),
        lambda label: 0.5 + rng.gauss(label, 1) * 1e-12,
        lambda label: rng.choice([0.0, 0.5, 0.5, 1.0, float(label)]),
        lambda label: 0.5 if label else 0.5 - rng.random() * 1e-9,
        lambda label: rng.randrange(600) / 600 + label * 1e-9,
        lambda label: 0.25,
    ]
    labels = [int(i % 3 == 0) for i in range(15_000)]
    rows = [
        (run_id, label, sampler(label))
        for run_id, sampler in enumerate(samplers)
        for label in labels
    ]
    rows += [
        (7, 0, 0.1),
        (8, 1, 0.1),
        (9, 1, 0.3),
        (9, 1, 0.1),
        (9, 0, 0.2),
        (9, 0, 0.3),
    ]
    scores_df = create_small_df(spark, rows, SCHEMA)
    approx_df = metrics.approximate_roc_auc(scores_df, ["run_id"])
    exact_df = metrics.evaluate_scores(scores_df, ["run_id"]).select(*approx_df.columns)
    for approx_row, exact_row in zip(
        sorted(collect_tuples(approx_df)), sorted(collect_tuples(exact_df)), strict=True
    ):
        assert approx_row == pytest.approx(exact_row, abs=0.0011)
