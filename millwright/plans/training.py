"""Queries for preparing model input and for training and evaluating the random forest."""

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs import train
from millwright.ml import (
    experiments,
    explain,
    forest,
    matrix,
    outlook,
    profile,
    scaler,
    split,
)
from millwright.operators import arrivals, cleaning, features
from millwright.plans.features import (
    CLEAN_READINGS_SQL,
    LABELED_FEATURES_SQL,
    MACHINE_FEATURES_SQL,
    REFRESHED_FEATURES_SQL,
    machine_features,
)
from millwright.schema import LABEL, MODEL_FEATURES, READING_FIELDS
from millwright.sources import plant
from millwright.sources.scratch import materialize, create_scratch_folder
from millwright.sources.versions import VersionedTable

_FEATURES_SQL = ", ".join(MODEL_FEATURES)
_FEATURE_NAMES_SQL = f"SELECT unnest({list(MODEL_FEATURES)}) AS feature"
_SCORED_FIELDS = (*READING_FIELDS, "probability", "prediction")


def _write_feature_table(spark: SparkSession, data_dir: str) -> str:
    table_dir = create_scratch_folder(spark).path
    VersionedTable(spark, table_dir).replace(machine_features(spark, data_dir))
    return table_dir


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(machine_features(spark, data_dir))


TRAINING_MATRIX_SQL = f"SELECT {_FEATURES_SQL}, failure FROM ({LABELED_FEATURES_SQL})"


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix (eleven features and the label) from the stored feature table."""
    table_dir = _write_feature_table(spark, data_dir)
    return matrix.training_matrix(train.load_features(spark, table_dir))


ZERO_FILLED_MATRIX_SQL = """
SELECT temperature, vibration, pressure, current, usage_hours,
       0::DOUBLE AS temp_mean_5, 0::DOUBLE AS temp_std_5,
       0::DOUBLE AS vib_mean_5, 0::DOUBLE AS vib_std_5,
       0::DOUBLE AS current_mean_5, 0::DOUBLE AS current_std_5, failure
FROM sensor_readings WHERE failure IS NOT NULL"""


def default_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix from raw readings, zero-filling the missing rolling features."""
    return matrix.training_matrix(plant.sensor_readings(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned, labeled readings 80/20, stratified by the failure label."""
    readings = cleaning.clean_readings(plant.sensor_readings(spark, data_dir))
    return split.stratified_split(readings.select(*READING_FIELDS))


CLASS_WEIGHTS_SQL = f"""
WITH quotas AS (
    SELECT failure, count(*) AS rows, sum(count(*)) OVER () AS total,
           total - (total + 4) // 5 AS places,
           rows * places // total AS whole, rows * places % total AS remainder
    FROM ({CLEAN_READINGS_SQL}) WHERE failure IN (0, 1) GROUP BY failure
), sizes AS (
    SELECT *, (whole + (row_number() OVER (ORDER BY remainder DESC, failure)
                        <= places - sum(whole) OVER ())::INT)::BIGINT AS train_rows
    FROM quotas)
SELECT failure, train_rows, rows - train_rows AS holdout_rows,
       places / nullif(count(*) FILTER (train_rows > 0) OVER () * train_rows, 0) AS weight
FROM sizes"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance rare failures against normal readings in training."""
    return split.compute_class_weights(
        cleaning.clean_readings(plant.sensor_readings(spark, data_dir))
    )


SCALER_STATS_SQL = f"""
SELECT feature, list_position({list(MODEL_FEATURES)}, feature) - 1 AS position,
       count(value) AS train_rows, avg(value) AS mean, stddev_pop(value) AS std,
       if(min(value) = max(value), 1, std) AS scale
FROM (UNPIVOT ({LABELED_FEATURES_SQL}) ON {_FEATURES_SQL} INTO NAME feature VALUE value)
RIGHT JOIN ({_FEATURE_NAMES_SQL}) USING (feature)
GROUP BY feature"""


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature over the labeled rows."""
    return scaler.compute_scaler_stats(
        cleaning.drop_unlabeled(machine_features(spark, data_dir))
    )


_STANDARDIZED_SQL = """
    ({0} - avg({0}) FILTER (failure IS NOT NULL) OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (failure IS NOT NULL) OVER (), 0), 1) AS {0}"""
STANDARDIZED_FEATURES_SQL = f"""
SELECT machine_id, timestamp, {", ".join(map(_STANDARDIZED_SQL.format, MODEL_FEATURES))}, failure
FROM ({MACHINE_FEATURES_SQL})"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all feature rows using the mean and variance of the labeled rows only."""
    features_df = _materialize_features(spark, data_dir)
    scaled_df = scaler.standardize(features_df, cleaning.drop_unlabeled(features_df))
    return scaled_df.select("machine_id", "timestamp", *MODEL_FEATURES, LABEL)


FEATURE_DRIFT_SQL = f"""
SELECT feature, count(*) FILTER (NOT is_new) AS covered_rows,
       count(*) FILTER (is_new) AS pending_rows, avg(value) FILTER (NOT is_new) AS covered_mean,
       stddev_pop(value) FILTER (NOT is_new) AS covered_std,
       avg(value) FILTER (is_new) AS pending_mean,
       (pending_mean - covered_mean) / coalesce(nullif(covered_std, 0), 1) AS shift
FROM (UNPIVOT ({REFRESHED_FEATURES_SQL}) ON {_FEATURES_SQL} INTO NAME feature VALUE value)
RIGHT JOIN ({_FEATURE_NAMES_SQL}) USING (feature)
GROUP BY feature"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift in the files that have not yet been used for training."""
    ledger = plant.training_ledger(spark, data_dir)
    readings = arrivals.with_pending_flag(
        plant.sensor_readings(spark, data_dir), ledger
    )
    return profile.compute_feature_drift(
        features.compute_machine_features(readings, tie_break=["pending"])
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature by class, including the tails."""
    return profile.compute_feature_quantiles(machine_features(spark, data_dir))


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the failure classifier, and return its holdout report."""
    table_dir = _write_feature_table(spark, data_dir)
    return train.train_model(spark, table_dir, create_scratch_folder(spark).path).report


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score every feature row using only the saved files."""
    table_dir = _write_feature_table(spark, data_dir)
    model_dir = create_scratch_folder(spark).path
    train.train_model(spark, table_dir, model_dir)
    scores = train.score_features(train.load_features(spark, table_dir), model_dir)
    return scores.select(*_SCORED_FIELDS)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout reading with the forest's prediction, for error analysis."""
    fit_result = forest.fit_with_holdout(
        _materialize_features(spark, data_dir), keep=READING_FIELDS
    )
    return fit_result.holdout.select(*_SCORED_FIELDS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's importance for separating failures from normal readings."""
    return experiments.feature_importance(_materialize_features(spark, data_dir))


def forest_split_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far a finely binned forest's split thresholds extend into each feature's tail."""
    return experiments.split_thresholds(_materialize_features(spark, data_dir))


def failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-hour failure probability for each reading in the last three days."""
    return outlook.failure_forecast(plant.sensor_readings(spark, data_dir))


def forecast_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forecast at 1-, 3- and 12-hour horizons, to help choose an alert lead time."""
    return outlook.horizon_sweep(plant.sensor_readings(spark, data_dir))


def machine_risk_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's contribution to the predicted probability of each alarm."""
    features_df = _materialize_features(spark, data_dir)
    return explain.explain_alarms(
        features_df, forest.fit_with_holdout(features_df).model
    )


def unseen_machine_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest on a held-out 20% of the machines after training on the rest."""
    return outlook.evaluate_unseen_machines(_materialize_features(spark, data_dir))


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation at depths 4, 7 and 10 to check if a shallower forest suffices."""
    return experiments.tune_max_depth(_materialize_features(spark, data_dir))


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining on each of the last three days."""
    return experiments.daily_backtest(_materialize_features(spark, data_dir))


def forest_vs_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with the baseline rule on the same holdout set."""
    baselines = plant.machine_baselines(spark, data_dir)
    return experiments.compare_forest_to_rule(
        _materialize_features(spark, data_dir), baselines
    )
