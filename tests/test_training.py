"""Tests for model training, persistence, scoring and experiments."""

import json
import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from millwright.ml import experiments
from millwright.ml.forest import FailureModel, ForestSettings, fit_with_holdout
from millwright.operators.features import compute_machine_features
from millwright.plans import features as feature_plans
from millwright.sources import plant
from millwright.sources.literals import create_small_df
from millwright.sources.scratch import materialize
from tests import by_hand
from tests.made_up import (
    SMALL_FOREST,
    make_learnable_readings,
    make_reading,
    create_readings_df,
)
from tests.support import INF, assert_same_rows, collect_tuples

# Four days of 96 readings each (77 failures in total), plus rows with invalid labels that training must exclude.
READINGS = [
    *make_learnable_readings(384, seed=1),
    make_reading(5, failure=None),
    make_reading(6, failure=2),
]


@pytest.fixture(scope="module")
def features(spark):
    return materialize(compute_machine_features(create_readings_df(spark, READINGS)))


def test_default_forest_predicts_failures_in_sample_data(spark, data_root):
    features_df = materialize(
        feature_plans.machine_features(spark, str(data_root / "sf0.01"))
    )
    fit = fit_with_holdout(features_df)
    holdout = collect_tuples(fit.holdout.select("failure", "probability", "prediction"))
    assert (
        len(holdout) == fit.holdout_rows == -(-(fit.train_rows + fit.holdout_rows) // 5)
    )
    assert all(
        0 <= score <= 1 and predicted == (score > 0.5)
        for _, score, predicted in holdout
    )
    assert by_hand.roc_auc(row[:2] for row in holdout) >= 0.8
    importances = fit.model.importances()
    min_predictive_importance = min(
        importances[name] for name in ("temperature", "vibration", "current")
    )
    assert min_predictive_importance > max(
        importances["pressure"], importances["usage_hours"]
    )


def test_fit_does_not_recount_split_rows(spark, monkeypatch):
    edge_cases = [
        *READINGS[:7],
        make_reading(None, failure=1),
        make_reading(7, None),
        make_reading(8, "m", None),
    ]
    features_df = materialize(
        compute_machine_features(create_readings_df(spark, READINGS + edge_cases))
    )
    monkeypatch.setattr(
        type(features_df), "count", lambda _: pytest.fail("A pass only to count rows.")
    )
    fit = fit_with_holdout(features_df, SMALL_FOREST)
    assert fit.model.record["fit_rows"] == fit.train_rows == 313


def test_scores_are_unchanged_after_refit_or_reload(spark, features, tmp_path):
    # Using an Observation makes the session unserializable, so the model must not hold a reference to it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    model = fit_with_holdout(features, SMALL_FOREST).model
    scores = collect_tuples(model.score(features))
    model.save(str(tmp_path / "model"))
    assert_same_rows(FailureModel.load(str(tmp_path / "model")).score(features), scores)
    refitted_model = fit_with_holdout(features.repartition(3), SMALL_FOREST).model
    assert_same_rows(refitted_model.score(features), scores)
    inf_df = compute_machine_features(
        create_readings_df(
            spark, [make_reading(0, "m", INF), make_reading(1, "m", -INF)]
        )
    )
    assert all(
        0 <= row.probability <= 1
        for row in model.score(inf_df.drop("failure")).collect()
    )


_SINGLE_CORE_FIT_SCRIPT = """
import json, sys
from millwright.ml.forest import ForestSettings, fit_with_holdout
from millwright.session import local_session
table = local_session(cores=1, memory="1g").read.parquet(sys.argv[1])
fit = fit_with_holdout(table, ForestSettings(trees=10, max_depth=4))
print(json.dumps([fit.model.record, sorted(row.probability for row in fit.holdout.collect())]))
"""


def test_model_is_independent_of_core_count(spark, data_root, tmp_path):
    path = str(tmp_path / "features")
    feature_plans.machine_features(spark, str(data_root / "sf0.001")).write.parquet(
        path
    )
    command = [sys.executable, "-c", _SINGLE_CORE_FIT_SCRIPT, path]
    repo_root = Path(__file__).parents[1]
    with subprocess.Popen(
        command, cwd=repo_root, stdout=subprocess.PIPE
    ) as single_core_process:
        fit = fit_with_holdout(
            spark.read.parquet(path), ForestSettings(trees=10, max_depth=4)
        )
        scores = sorted(row.probability for row in fit.holdout.collect())
        assert json.loads(single_core_process.communicate(timeout=600)[0]) == [
            fit.model.record,
            scores,
        ]
    assert len(set(scores)) > 20


def test_max_fit_rows_preserves_minority_class(features):
    fit = fit_with_holdout(features, replace(SMALL_FOREST, max_fit_rows=100))
    assert 70 <= fit.model.record["fit_rows"] <= 100 and fit.holdout.count() == 77
    assert (
        by_hand.roc_auc(collect_tuples(fit.holdout.select("failure", "probability")))
        > 0.95
    )


def test_constant_features_have_zero_importance_and_rank_by_name(features):
    ranking = collect_tuples(
        experiments.feature_importance(features, SMALL_FOREST).orderBy("place")
    )
    assert ranking[0][0] == "temperature" and sum(
        row[1] for row in ranking
    ) == pytest.approx(1)
    unused_features = [name for name, importance, _ in ranking if importance == 0]
    assert unused_features == sorted(unused_features) and {
        "pressure",
        "usage_hours",
    } <= set(unused_features)


def test_trains_on_two_indistinguishable_rows_per_class(spark):
    rows = [make_reading(hour, failure=hour % 2) for hour in range(4)]
    fit = fit_with_holdout(compute_machine_features(create_readings_df(spark, rows)))
    assert (fit.train_rows, fit.holdout_rows) == (3, 1)
    assert 0 < fit.holdout.first().probability < 1
    assert set(fit.model.importances().values()) == {0}


def test_max_depth_tuning_uses_same_folds_for_each_depth(features):
    results = experiments.tune_max_depth(features, (2, 5), 3, SMALL_FOREST).collect()
    fold_sizes = {
        (row.fold, row.train_rows, row.test_rows, row.test_failures) for row in results
    }
    assert fold_sizes == {(1, 255, 129, 26), (2, 256, 128, 26), (3, 257, 127, 25)}
    best_depth = min(results, key=lambda row: (-row.mean_auc, row.max_depth)).max_depth
    for row in results:
        fold_aucs = [
            other.roc_auc for other in results if other.max_depth == row.max_depth
        ]
        assert row.mean_auc == pytest.approx(sum(fold_aucs) / 3) and row.roc_auc > 0.9
        assert row.chosen == (row.max_depth == best_depth)


def test_backtest_excludes_scored_day_from_training(features):
    is_last_day = F.col("timestamp") >= "2025-03-06 00:00:00Z"
    flipped_labels_df = features.withColumn(
        "failure", F.abs(F.col("failure") - is_last_day.cast("int"))
    )
    backtest_df = experiments.daily_backtest(
        flipped_labels_df, days=9, settings=SMALL_FOREST
    )
    day1, day2, day3, day4 = sorted(collect_tuples(backtest_df))
    assert day1 == (date(2025, 3, 3), 0, 0, 96, 20, None, None)
    assert day2[:5] == (date(2025, 3, 4), 96, 20, 96, 19)
    assert day3[5] > 0.9 and day4[5] < 0.1


def test_forest_and_rule_are_evaluated_on_same_rows(spark, features):
    baseline_rows = [
        (machine_id, 60.0, 0.5, 1.0, 5.0, 0.0) for machine_id in ("m0", "m1")
    ]
    baselines = create_small_df(spark, baseline_rows, plant.BASELINE_SCHEMA)
    forest, rule = sorted(
        collect_tuples(
            experiments.compare_forest_to_rule(features, baselines, SMALL_FOREST)
        )
    )
    # The two machines have 256 rows and 51 failures, of which 204 rows and 41 failures are in the training split.
    assert rule == ("rule", 52, 10, 1.0, 1.0, 1.0)
    assert forest[:3] == ("forest", 52, 10) and forest[5] > 0.9
