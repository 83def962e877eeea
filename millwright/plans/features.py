"""Queries that clean sensor readings and compute features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.jobs.feature_store import FeatureStore
from millwright.operators import arrivals, cleaning, features
from millwright.schema import (
    FEATURE_TABLE_FIELDS,
    ROLLING_PREFIXES,
    rolling_column_name,
)
from millwright.sources import plant
from millwright.sources.scratch import create_scratch_folder

FIELDS_SQL = """
    timestamp, machine_id, temperature, vibration, pressure, current, usage_hours, failure"""
SERIES_ORDER_SQL = """
    timestamp NULLS LAST, temperature, vibration, pressure, current, usage_hours,
    failure NULLS LAST"""
IS_COMPLETE_SQL = """
    coalesce(NOT (isnan(temperature) OR isnan(vibration) OR isnan(pressure) OR isnan(current)
                  OR isnan(usage_hours)), false)"""

COMPLETE_READINGS_SQL = f"SELECT * FROM sensor_readings WHERE {IS_COMPLETE_SQL}"
CLEAN_READINGS_SQL = f"{COMPLETE_READINGS_SQL} AND machine_id IS NOT NULL"
TIMESTAMPED_READINGS_SQL = f"{CLEAN_READINGS_SQL} AND timestamp IS NOT NULL"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a null or NaN value in any sensor column."""
    return cleaning.drop_incomplete(plant.sensor_readings(spark, data_dir))


KEYED_READINGS_SQL = "SELECT * FROM sensor_readings WHERE machine_id IS NOT NULL"


def drop_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a null ``machine_id``."""
    return cleaning.drop_null_machine_ids(plant.sensor_readings(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT machine_id, count(*) AS readings,
       count(*) FILTER (temperature IS NULL OR isnan(temperature)) AS missing_temperature,
       count(*) FILTER (vibration IS NULL OR isnan(vibration)) AS missing_vibration,
       count(*) FILTER (pressure IS NULL OR isnan(pressure)) AS missing_pressure,
       count(*) FILTER (current IS NULL OR isnan(current)) AS missing_current,
       count(*) FILTER (usage_hours IS NULL OR isnan(usage_hours)) AS missing_usage_hours,
       count(*) FILTER (fate = 'incomplete') AS incomplete,
       count(*) FILTER (fate = 'unkeyed') AS unkeyed,
       count(*) FILTER (fate = 'unlabeled') AS unlabeled,
       count(*) FILTER (fate = 'trainable') AS trainable
FROM (SELECT *, CASE WHEN NOT {IS_COMPLETE_SQL} THEN 'incomplete'
                     WHEN machine_id IS NULL THEN 'unkeyed'
                     WHEN failure IS NULL THEN 'unlabeled'
                     ELSE 'trainable' END AS fate
      FROM sensor_readings)
GROUP BY machine_id"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped during cleaning, by machine and reason."""
    return cleaning.build_cleaning_audit(plant.sensor_readings(spark, data_dir))


MACHINE_TIME_ORDER_SQL = f"""
SELECT {FIELDS_SQL},
       row_number() OVER (PARTITION BY machine_id ORDER BY {SERIES_ORDER_SQL}) AS position
FROM ({CLEAN_READINGS_SQL})"""


def machine_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each machine's clean readings by event time, regardless of arrival order."""
    return features.number_readings_by_time(plant.sensor_readings(spark, data_dir))


# Expects a relation named ``readings`` with the reading columns and a ``tie_break`` column.
FEATURES_FROM_READINGS_SQL = f"""
SELECT {FIELDS_SQL},
       avg(temperature) OVER recent AS temp_mean_5,
       coalesce(stddev_samp(temperature) OVER recent, 0) AS temp_std_5,
       avg(vibration) OVER recent AS vib_mean_5,
       coalesce(stddev_samp(vibration) OVER recent, 0) AS vib_std_5,
       avg(current) OVER recent AS current_mean_5,
       coalesce(stddev_samp(current) OVER recent, 0) AS current_std_5,
       (epoch_us(timestamp) - min(epoch_us(timestamp)) OVER (PARTITION BY machine_id)) / 3.6e9
           AS ts_hours,
       tie_break
FROM readings
WHERE {IS_COMPLETE_SQL} AND machine_id IS NOT NULL
WINDOW recent AS (
    PARTITION BY machine_id ORDER BY {SERIES_ORDER_SQL}, tie_break ROWS 4 PRECEDING)"""

MACHINE_FEATURES_SQL = f"""
WITH readings AS (SELECT *, 0 AS tie_break FROM sensor_readings)
SELECT * EXCLUDE (tie_break) FROM ({FEATURES_FROM_READINGS_SQL})"""


def machine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-machine rolling means, standard deviations and elapsed hours to clean readings."""
    return features.compute_machine_features(plant.sensor_readings(spark, data_dir))


ROLLING_MEANS_SQL = f"""
SELECT machine_id, timestamp, temp_mean_5, vib_mean_5, current_mean_5
FROM ({MACHINE_FEATURES_SQL})"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of temperature, vibration and current per machine."""
    mean_cols = (rolling_column_name(sensor, "mean") for sensor in ROLLING_PREFIXES)
    return machine_features(spark, data_dir).select(
        "machine_id", "timestamp", *mean_cols
    )


ROLLING_DEVIATIONS_SQL = f"""
SELECT machine_id, timestamp, temp_std_5, vib_std_5, current_std_5
FROM ({MACHINE_FEATURES_SQL})"""


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling standard deviations of temperature, vibration and current per machine."""
    std_cols = (rolling_column_name(sensor, "std") for sensor in ROLLING_PREFIXES)
    return machine_features(spark, data_dir).select(
        "machine_id", "timestamp", *std_cols
    )


ELAPSED_HOURS_SQL = (
    f"SELECT machine_id, timestamp, ts_hours FROM ({MACHINE_FEATURES_SQL})"
)


def elapsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from each machine's first clean reading to each of its clean readings."""
    return machine_features(spark, data_dir).select(
        "machine_id", "timestamp", "ts_hours"
    )


LABELED_FEATURES_SQL = (
    f"SELECT * FROM ({MACHINE_FEATURES_SQL}) WHERE failure IS NOT NULL"
)


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unlabeled feature rows; their readings still contribute to the rolling windows."""
    return cleaning.drop_unlabeled(machine_features(spark, data_dir))


RECENT_FEATURE_ROWS_SQL = f"""
WITH readings AS (
    SELECT *, position - count(*) OVER (PARTITION BY machine_id) AS tie_break
    FROM ({MACHINE_TIME_ORDER_SQL}) WHERE timestamp IS NOT NULL)
SELECT * EXCLUDE (tie_break), (1 - tie_break)::INT AS recency
FROM ({FEATURES_FROM_READINGS_SQL}) WHERE recency <= 100"""


def recent_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 feature rows per machine, for training on recent data only."""
    return features.compute_recent_features(plant.sensor_readings(spark, data_dir))


REFRESHED_FEATURES_SQL = f"""
WITH readings AS (
    SELECT *, file_name NOT IN (SELECT file_name FROM training_ledger) AS tie_break
    FROM sensor_readings)
SELECT * RENAME (tie_break AS is_new) FROM ({FEATURES_FROM_READINGS_SQL})"""


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a feature store from the files already trained on, then merge in the pending files."""
    readings = plant.sensor_readings(spark, data_dir)
    flagged = arrivals.with_pending_flag(
        readings, plant.training_ledger(spark, data_dir)
    )
    store = FeatureStore(spark, create_scratch_folder(spark).path)
    store.merge(flagged.filter(~F.col("pending")))
    store.merge_new_files(readings)
    return store.read().select(
        *FEATURE_TABLE_FIELDS, (F.col("merge_no") > 1).alias("is_new")
    )
