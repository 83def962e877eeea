"""Tests for the predefined data splitting and random forest queries on the sample dataset."""

from collections import Counter

import pytest

from millwright.ml.split import compute_training_sizes
from millwright.plans import training
from millwright.schema import MODEL_FEATURES
from millwright.sources import plant
from tests import by_hand
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def readings(spark, data_dir) -> list[tuple]:
    series = by_hand.build_clean_series(
        collect_tuples(plant.sensor_readings(spark, data_dir))
    )
    return [row for rows in series.values() for row in rows]


def test_stratified_split_is_unbiased_across_machines_and_days(
    spark, data_dir, readings
):
    split_rows = collect_tuples(training.stratified_split(spark, data_dir))
    label_counts = Counter(row[7] for row in readings if row[7] in (0, 1))
    assert Counter(
        row[7] for row in split_rows if row[8] == "train"
    ) == compute_training_sizes(label_counts)
    for group_key in (lambda row: row[1], lambda row: row[0] and row[0].date()):
        holdout_counts = Counter(
            group_key(row) for row in split_rows if row[8] == "holdout"
        )
        large_groups = {
            key: size
            for key, size in Counter(map(group_key, split_rows)).items()
            if size >= 1000
        }
        assert large_groups and all(
            0.15 < holdout_counts[key] / size < 0.25
            for key, size in large_groups.items()
        )


def test_saved_model_scores_every_clean_reading(spark, data_dir, readings):
    scores = collect_tuples(training.score_with_saved_model(spark, data_dir))
    assert_same_rows([row[:8] for row in scores], readings)
    assert all(0 <= probability <= 1 for *_, probability, _ in scores)
    assert by_hand.roc_auc(row[7:9] for row in scores) >= 0.85


def test_model_meets_recall_and_auc_thresholds_on_large_dataset(spark, data_root):
    report_df = training.train_and_save_model(spark, str(data_root / "sf0.1"))
    failure_metrics = report_df.filter("label = '1'").first()
    assert (
        failure_metrics.support >= 500
        and failure_metrics.recall >= 0.5
        and failure_metrics.roc_auc >= 0.8
    )


def test_split_thresholds_cover_upper_tails(spark, data_dir, readings):
    rows_by_feature = {
        row.feature: row
        for row in training.forest_split_thresholds(spark, data_dir).collect()
    }
    assert rows_by_feature.keys() == set(MODEL_FEATURES)
    for column_index, sensor in ((2, "temperature"), (3, "vibration"), (5, "current")):
        values, row = [
            reading[column_index] for reading in readings if reading[7] in (0, 1)
        ], rows_by_feature[sensor]
        assert (row.readings, row.max_value) == (len(values), max(values))
        assert row.thresholds > 64 and row.top_threshold <= row.max_value
        assert (
            row.rows_above
            == sum(x > row.top_threshold for x in values)
            <= len(values) / 100
        )


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir, readings):
    quantiles_df = training.approx_feature_quantiles(spark, data_dir).filter(
        "feature = 'temperature'"
    )
    for label, _, percentile, count, value in collect_tuples(quantiles_df):
        values = [row[2] for row in readings if row[7] == label]
        assert count == len(values) and value in values
        assert sum(x < value for x in values) / count <= percentile / 100 + 0.001
        assert sum(x <= value for x in values) / count >= percentile / 100 - 0.001


def test_experiments_are_consistent_on_smallest_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    labeled_count = training.stratified_split(spark, data_dir).count()
    holdout = collect_tuples(training.holdout_predictions(spark, data_dir))
    assert len(holdout) == -(-labeled_count // 5)
    assert all(
        prediction == (probability > 0.5) for *_, probability, prediction in holdout
    )

    ranking = training.feature_importance(spark, data_dir).orderBy("place").collect()
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[0].feature not in ("pressure", "usage_hours")

    forest_metrics, rule_metrics = (
        training.forest_vs_rule(spark, data_dir).orderBy("scorer").collect()
    )
    assert (
        forest_metrics[1:3] == rule_metrics[1:3]
        and min(forest_metrics.roc_auc, rule_metrics.roc_auc) > 0.6
    )

    folds = training.forest_depth_search(spark, data_dir).collect()
    assert {row.train_rows + row.test_rows for row in folds} == {labeled_count} and len(
        folds
    ) == 9
    assert (
        sum(row.chosen for row in folds) == 3
        and max(row.mean_auc for row in folds) > 0.75
    )

    daily_results = training.retrain_backtest(spark, data_dir).orderBy("day").collect()
    assert [row.train_rows for row in daily_results[1:]] == [
        row.train_rows + row.test_rows for row in daily_results[:2]
    ]
