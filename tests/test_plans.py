"""Tests that compare each predefined query with its reference SQL."""

import pyarrow.parquet as pq
import pytest

from millwright.plans import (
    evaluation,
    features,
    fleet,
    progress,
    raw_batches,
    training,
)
from tests.support import assert_matches_sql, configured

REFERENCE_SQL_BY_QUERY = {
    features.drop_incomplete: features.COMPLETE_READINGS_SQL,
    features.drop_unkeyed: features.KEYED_READINGS_SQL,
    features.drop_unlabeled: features.LABELED_FEATURES_SQL,
    features.cleaning_audit: features.CLEANING_AUDIT_SQL,
    features.machine_time_order: features.MACHINE_TIME_ORDER_SQL,
    features.machine_features: features.MACHINE_FEATURES_SQL,
    features.rolling_mean: features.ROLLING_MEANS_SQL,
    features.rolling_std: features.ROLLING_DEVIATIONS_SQL,
    features.elapsed_hours: features.ELAPSED_HOURS_SQL,
    features.recent_feature_rows: features.RECENT_FEATURE_ROWS_SQL,
    features.incremental_feature_refresh: features.REFRESHED_FEATURES_SQL,
    raw_batches.csv_rejected_lines: raw_batches.REJECTED_LINES_SQL,
    raw_batches.validate_raw_files: raw_batches.FILE_STATUSES_SQL,
    raw_batches.parse_timestamps: raw_batches.PARSED_TIMES_SQL,
    raw_batches.union_raw_batches: raw_batches.ALL_BATCHES_SQL,
    raw_batches.etl_mixed_formats: raw_batches.MIXED_FORMAT_FEATURES_SQL,
    raw_batches.round_readings: raw_batches.ROUNDED_READINGS_SQL,
    raw_batches.format_timestamps: raw_batches.FORMATTED_TIMES_SQL,
    raw_batches.export_csv_batches: raw_batches.EXPORTED_READINGS_SQL,
    progress.file_manifest: progress.FILE_MANIFEST_SQL,
    progress.pending_files: progress.PENDING_FILES_SQL,
    progress.readiness_gate: progress.READINESS_GATES_SQL,
    progress.ledger_commit: progress.COMMITTED_LEDGER_SQL,
    progress.training_history: progress.TRAINING_HISTORY_SQL,
    progress.untrained_backlog: progress.UNTRAINED_BACKLOG_SQL,
    progress.late_readings: progress.LATE_READINGS_SQL,
    progress.retrain_trigger_schedule: progress.RETRAINING_TIMES_SQL,
    fleet.cumulative_usage: fleet.CUMULATIVE_USAGE_SQL,
    fleet.usage_between_failures: fleet.USAGE_BETWEEN_FAILURES_SQL,
    fleet.attach_baselines: fleet.READINGS_WITH_BASELINES_SQL,
    fleet.excursion_flag: fleet.EXCURSION_FLAGS_SQL,
    fleet.risk_score: fleet.RISK_SCORES_SQL,
    fleet.fleet_status: fleet.FLEET_STATUS_SQL,
    fleet.riskiest_machines: fleet.RISKIEST_MACHINES_SQL,
    fleet.excursion_episodes: fleet.EXCURSION_EPISODES_SQL,
    fleet.failure_lead_time: fleet.FAILURE_LEAD_TIMES_SQL,
    fleet.stuck_sensor_runs: fleet.STUCK_SENSOR_RUNS_SQL,
    fleet.reporting_gaps: fleet.REPORTING_GAPS_SQL,
    fleet.machine_daily_health: fleet.DAILY_HEALTH_SQL,
    fleet.rule_calibration: fleet.RULE_CALIBRATION_SQL,
    fleet.rule_evaluation: fleet.RULE_EVALUATION_SQL,
    fleet.fill_missing_baselines: fleet.FILLED_BASELINES_SQL,
    training.training_matrix: training.TRAINING_MATRIX_SQL,
    training.default_missing_features: training.ZERO_FILLED_MATRIX_SQL,
    training.class_weights: training.CLASS_WEIGHTS_SQL,
    training.scaler_stats: training.SCALER_STATS_SQL,
    training.standardize_features: training.STANDARDIZED_FEATURES_SQL,
    training.feature_drift: training.FEATURE_DRIFT_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.threshold_sweep: evaluation.THRESHOLD_SWEEP_SQL,
    evaluation.best_alarm_threshold: evaluation.BEST_THRESHOLDS_SQL,
    evaluation.score_calibration: evaluation.SCORE_CALIBRATION_SQL,
    evaluation.machine_model_quality: evaluation.MACHINE_MODEL_QUALITY_SQL,
}
parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_plant(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_plant")
    for table_path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@parametrize_queries
def test_query_matches_sql_on_sample_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_hot_keys_and_non_utc_time_zone(
    spark, odd_plant, at_scale, query
):
    with configured(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(
            query(spark, odd_plant), REFERENCE_SQL_BY_QUERY[query], odd_plant
        )


@parametrize_queries
def test_query_matches_sql_on_empty_tables(spark, empty_plant, query):
    assert_matches_sql(
        query(spark, empty_plant), REFERENCE_SQL_BY_QUERY[query], empty_plant
    )
