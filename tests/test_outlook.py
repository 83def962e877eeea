"""Tests for failure forecasts and unseen-machine evaluation, including data leakage checks."""

import pytest

from millwright.ml import outlook
from millwright.operators.features import compute_machine_features
from tests.made_up import (
    SMALL_FOREST,
    make_learnable_readings,
    make_edge_case_readings,
    make_reading,
    create_readings_df,
)
from tests.support import assert_same_rows, timestamp_at_hour, collect_tuples


@pytest.fixture
def fitted_on(monkeypatch) -> list:
    """Capture the (machine_id, timestamp) of every row passed to training."""
    training_rows = []
    original_prepare = outlook.prepare_deck

    def prepare_spy(df, *args):
        training_rows.extend(collect_tuples(df.select("machine_id", "timestamp")))
        return original_prepare(df, *args)

    monkeypatch.setattr(outlook, "prepare_deck", prepare_spy)
    return training_rows


def test_future_failure_labels_match_brute_force_search(spark, at_scale):
    rows = make_edge_case_readings(200, seed=4)
    readings_df = create_readings_df(spark, rows)
    failures = [
        row[:2] for row in rows if row[7] == 1 and row[0] and row[1] is not None
    ]

    def compute_expected_label(timestamp, machine_id) -> int:
        lead_times = [
            (failed_at - timestamp).total_seconds()
            for failed_at, failed_machine_id in failures
            if timestamp and failed_machine_id == machine_id
        ]
        return int(any(0 < lead_time <= 1.5 * 3600 for lead_time in lead_times))

    labeled_df = outlook.with_future_failure_label(
        readings_df.select("timestamp", "machine_id"), readings_df, 1.5
    )
    assert_same_rows(
        labeled_df, [(*row[:2], compute_expected_label(*row[:2])) for row in rows]
    )


def test_forecast_trains_only_on_data_before_test_period(spark, fitted_on):
    # Every twelve hours the machine overheats for three hours and then fails.
    rows = [
        make_reading(
            hour, "m", 75.0 if hour % 12 > 8 else 60.0, failure=int(hour % 12 == 0)
        )
        for hour in range(24 * 6)
    ]
    result = outlook.failure_forecast(
        create_readings_df(spark, rows), 3, 2, SMALL_FOREST
    ).collect()
    assert sorted(timestamp for _, timestamp in fitted_on) == [
        timestamp_at_hour(hour) for hour in range(93)
    ]
    assert len(result) == 45 and {row.train_rows for row in result} == {93}
    assert result[0].roc_auc == 1 and sum(row.target for row in result) == 9


def test_horizon_sweep_shows_lower_auc_at_longer_horizons(spark):
    # Every day the machine overheats for three hours and then fails. There is no earlier signal.
    rows = [
        make_reading(
            hour, "m", 75.0 if hour % 24 > 20 else 60.0, failure=int(hour % 24 == 0)
        )
        for hour in range(24 * 8)
    ]
    sweep_df = outlook.horizon_sweep(
        create_readings_df(spark, rows), (3, 9, 500), 2, SMALL_FOREST
    )
    short_horizon, long_horizon, out_of_range_horizon = sorted(collect_tuples(sweep_df))
    assert short_horizon == (3, 141, 45, 3, 1)
    assert long_horizon[:4] == (9, 135, 39, 9) and 0.5 < long_horizon[4] < 0.95
    assert out_of_range_horizon == (500, None, 0, 0, None)


@pytest.mark.parametrize("count", [0, 30])
def test_forecast_returns_null_probabilities_without_training_failures(spark, count):
    readings_df = create_readings_df(
        spark, [make_reading(hour) for hour in range(count)]
    )
    result_df = outlook.failure_forecast(readings_df, test_days=1).drop(
        "machine_id", "timestamp"
    )
    assert collect_tuples(result_df) == [(0, None, 21, None)] * (3 if count else 0)


def test_holdout_machines_are_scored_but_excluded_from_training(spark, fitted_on):
    rows = [
        (row[0], f"m{i % 11}", *row[2:])
        for i, row in enumerate(make_learnable_readings(330, 1))
    ]
    features_df = compute_machine_features(create_readings_df(spark, rows))
    result = outlook.evaluate_unseen_machines(features_df, SMALL_FOREST).collect()
    holdout_machines = [row for row in result if row.split == "holdout"]
    train_machines = [row for row in result if row.split == "train"]
    assert len(holdout_machines) == 3 and len(fitted_on) == 240
    assert {machine_id for machine_id, _ in fitted_on} == {
        row.machine_id for row in train_machines
    }
    assert all(row[4:] == (None,) * 6 for row in train_machines)
    assert all(
        (row.tp + row.fn, row.fp + row.tn) == (6, 24) for row in holdout_machines
    )
    assert holdout_machines[0].pooled_auc > 0.9


def test_forecast_materializes_scores_without_feature_columns(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = outlook.materialize
    monkeypatch.setattr(
        outlook,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    rows = [
        make_reading(hour, "m", 60.0, failure=int(hour % 12 == 0))
        for hour in range(24 * 3)
    ]
    outlook.failure_forecast(create_readings_df(spark, rows), 3, 1, SMALL_FOREST)
    assert materialized_dfs[-1].columns == [
        "machine_id",
        "timestamp",
        "failure",
        "probability",
    ]
