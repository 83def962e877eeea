"""Check query results on a small synthetic plant dataset against hand-computed expected rows."""

from datetime import date

import pytest

from millwright.operators.features import compute_recent_features
from millwright.operators.sensor_health import find_reporting_gaps
from millwright.plans import evaluation, features, fleet, progress, training
from millwright.schema import READING_WITH_FILE_SCHEMA
from millwright.sources import plant
from millwright.sources.literals import create_small_df
from tests.made_up import make_reading, create_readings_df
from tests.support import NAN, assert_same_rows, timestamp_at_hour

OLD, NEW = "old.parquet", "new.parquet"
READINGS = [
    make_reading(0, "a", 60.0, file_name=OLD),
    make_reading(1, "a", 66.0, file_name=NEW, usage_hours=102.0),
    make_reading(2, "a", 70.0, file_name=OLD, usage_hours=105.0),
    make_reading(3, "a", 72.0, file_name=OLD, usage_hours=1.0, failure=1, current=8.0),
    make_reading(4, "a", None, file_name=OLD),
    make_reading(25, "a", 62.0, file_name=NEW, usage_hours=4.0, failure=1),
    make_reading(26, "a", 80.0, file_name=NEW, usage_hours=6.0, failure=None),
    make_reading(1, "b", 67.0, file_name=NEW),
    make_reading(2, "b", 60.0, file_name=OLD),
    make_reading(0, None, 60.0, file_name=OLD),
]
BASELINES = [
    ("a", 60.0, 0.5, 1.0, 5.0, 100.0),
    ("b", 60.0, None, 1.0, 5.0, 0.0),
    ("idle", 50.0, 0.5, 1.0, 5.0, 0.0),
]
FILE_ARRIVAL_TIMES = {
    OLD: 4,
    NEW: 30,
    "z.csv": 1,
    "B.csv": 2,
    ".hidden.csv": 0,
    "notes.json": 0,
}
FILES_BY_RUN = {1: [OLD, OLD, "gone.csv"], 2: [OLD, "z.csv"], 3: ["z.csv"]}
SCORES = [
    *[("a", 1, 0.95), ("a", 0, 0.95), ("a", 1, 0.5), ("a", 0, 0.15), ("b", 0, 0.15)],
    *[(None, 0, 0.65), ("a", None, 0.3), ("a", 1, NAN)],
]

EXPECTED_ROWS = {
    progress.file_manifest: [
        ("B.csv", "csv", 1),
        (NEW, "parquet", 2),
        (OLD, "parquet", 3),
        ("z.csv", "csv", 4),
    ],
    progress.readiness_gate: [("etl", 2, 1, True), ("retrain", 2, 3, False)],
    progress.training_history: [
        (1, timestamp_at_hour(5), 2, 2, 2, 1, False),
        (2, timestamp_at_hour(6), 2, 1, 3, 5, False),
        (3, timestamp_at_hour(7), 1, 0, 3, None, True),
    ],
    progress.untrained_backlog: [
        ("a", 3, 1, 1, timestamp_at_hour(1), 3),
        ("b", 1, 0, 1, timestamp_at_hour(1), 1),
    ],
    progress.late_readings: [
        ("a", timestamp_at_hour(1), NEW, timestamp_at_hour(30), 7200, False),
        ("b", timestamp_at_hour(1), NEW, timestamp_at_hour(30), 3600, True),
    ],
    features.cleaning_audit: [
        ("a", 7, 1, 0, 0, 0, 0, 1, 0, 1, 5),
        ("b", 2, 0, 0, 0, 0, 0, 0, 0, 0, 2),
        (None, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ],
    features.machine_time_order: [
        *[
            ("a", 60, 1),
            ("a", 66, 2),
            ("a", 70, 3),
            ("a", 72, 4),
            ("a", 62, 5),
            ("a", 80, 6),
        ],
        *[("b", 67, 1), ("b", 60, 2)],
    ],
    features.recent_feature_rows: [
        *[
            (60, 0, 6),
            (63, 1, 5),
            (196 / 3, 2, 4),
            (67, 3, 3),
            (66, 25, 2),
            (70, 26, 1),
        ],
        *[(67, 0, 2), (63.5, 1, 1)],
    ],
    fleet.usage_between_failures: [("a", 6, 2, 10, 1, 5), ("b", 2, 0, 0, 0, None)],
    fleet.attach_baselines: [
        *[("a", 60, 0.5)] * 7,
        *[("b", 60, None)] * 2,
        (None, None, None),
    ],
    fleet.excursion_flag: [
        *[(temperature, False, False, False, False) for temperature in (60, 66, 62)],
        *[(temperature, True, False, False, True) for temperature in (70, 80)],
        (72, True, False, True, True),
        (67, True, None, False, True),
        (60, False, None, False, None),
    ],
    fleet.fleet_status: [
        ("a", timestamp_at_hour(26), 80, 0.5, 5, 70, 0.5, 5.6, 0.25, 0),
        ("b", timestamp_at_hour(2), 60, 0.5, 5, 63.5, 0.5, 5, None, 24),
        ("idle", *[None] * 9),
    ],
    fleet.excursion_episodes: [
        ("a", 1, timestamp_at_hour(2), timestamp_at_hour(3), 2, 1, 72, 0.5, 8, False),
        ("a", 2, timestamp_at_hour(26), timestamp_at_hour(26), 1, 0, 80, 0.5, 5, True),
        ("b", 1, timestamp_at_hour(1), timestamp_at_hour(1), 1, 0, 67, 0.5, 5, False),
    ],
    fleet.failure_lead_time: [("a", timestamp_at_hour(2), timestamp_at_hour(3), 1)],
    fleet.stuck_sensor_runs: [
        ("a", "vibration", 0.5, timestamp_at_hour(0), timestamp_at_hour(26), 6),
        ("a", "pressure", 1, timestamp_at_hour(0), timestamp_at_hour(26), 6),
    ],
    fleet.reporting_gaps: [],
    fleet.machine_daily_health: [
        ("a", date(2025, 3, 3), 4, 2, 1, 67, 0.5, 1, 5.75),
        ("a", date(2025, 3, 4), 2, 1, 1, 71, 0.5, 1, 5),
        ("b", date(2025, 3, 3), 2, 1, 0, 63.5, 0.5, 1, 5),
    ],
    fleet.rule_calibration: [
        ("none", 3, 1, 1, 1 / 3, 0.001),
        ("temperature", 1, 0, 1, 0, 0.25),
        ("several", 1, 1, 1, 1, 0.25),
    ],
    fleet.rule_evaluation: [(1, 1, 2, 1, 2, 1 / 3, 0.5, 0.4, 0.5, 0.5)],
    evaluation.threshold_sweep: [
        (1, 0.95, 1, 1, 0.5, 0.5, 0.25),
        (1, 0.65, 1, 2, 1 / 3, 0.5, 0.5),
        (1, 0.5, 2, 2, 0.5, 1, 0.5),
        (1, 0.15, 2, 4, 1 / 3, 1, 1),
    ],
    evaluation.best_alarm_threshold: [(1, 2 / 3, 0.5, 2, 2, 0.5, 1, 0.5)],
    evaluation.score_calibration: [
        (1, 2, 2, 0.15, 0),
        (1, 6, 1, 0.5, 1),
        (1, 7, 1, 0.65, 0),
        (1, 10, 2, 0.95, 0.5),
    ],
    evaluation.machine_model_quality: [
        (1, "a", 1, 1, 1, 1, 0.625),
        (1, "b", 0, 0, 0, 1, None),
    ],
    evaluation.approx_roc_auc: [(1, 2, 4, 5.5 / 8)],
}
# For wide results, limit the comparison to the columns the query itself computes.
OUTPUT_COLUMNS = {
    features.machine_time_order: "machine_id temperature position",
    features.recent_feature_rows: "temp_mean_5 ts_hours recency",
    fleet.attach_baselines: "machine_id base_temperature base_vibration",
    fleet.excursion_flag: "temperature temperature_high vibration_high current_high excursion",
}


@pytest.fixture(scope="module")
def tiny_plant(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny_plant")
    ledger = [
        (name, run, timestamp_at_hour(4 + run))
        for run, names in FILES_BY_RUN.items()
        for name in names
    ]
    for table_name, rows, schema in (
        ("sensor_readings", READINGS, READING_WITH_FILE_SCHEMA),
        ("machine_baselines", BASELINES, plant.BASELINE_SCHEMA),
        (
            "raw_files",
            [
                (name, timestamp_at_hour(hour), "")
                for name, hour in FILE_ARRIVAL_TIMES.items()
            ],
            plant.RAW_FILE_SCHEMA,
        ),
        ("training_ledger", ledger, plant.LEDGER_SCHEMA),
        ("holdout_scores", [(1, *score) for score in SCORES], plant.SCORE_SCHEMA),
    ):
        create_small_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny_plant, query):
    result_df = query(spark, tiny_plant).select(*OUTPUT_COLUMNS.get(query, "*").split())
    assert_same_rows(result_df, EXPECTED_ROWS[query])


def test_feature_drift_is_scaled_by_stddev_of_trained_rows(spark, tiny_plant):
    drift_df = training.feature_drift(spark, tiny_plant)
    assert_same_rows(
        drift_df.filter("feature IN ('temperature', 'pressure')"),
        [
            ("temperature", 4, 4, 65.5, 30.75**0.5, 68.75, 3.25 / 30.75**0.5),
            ("pressure", 4, 4, 1, 0, 1, 0),
        ],
    )


def test_detects_reporting_gap_and_recent_features_use_full_windows(spark):
    readings_df = create_readings_df(
        spark, [make_reading(hour, "m", hour) for hour in (*range(9), 45)]
    )
    assert_same_rows(
        find_reporting_gaps(readings_df),
        [("m", timestamp_at_hour(8), timestamp_at_hour(45), 37, 5)],
    )
    recent_df = compute_recent_features(readings_df, 2).select(
        "temp_mean_5", "ts_hours", "recency"
    )
    assert_same_rows(recent_df, [(6, 8, 2), (14.2, 45, 1)])
