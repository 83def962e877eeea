"""Fleet monitoring queries: usage hours, baselines, excursions and risk."""

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs.baselines import upsert_missing_baselines
from millwright.ml import rule_quality
from millwright.operators import baselines, fleet, rule, sensor_health, usage
from millwright.plans.features import (
    CLEAN_READINGS_SQL,
    FIELDS_SQL,
    MACHINE_TIME_ORDER_SQL,
    SERIES_ORDER_SQL,
    TIMESTAMPED_READINGS_SQL,
)
from millwright.sources import plant
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.versions import VersionedTable


def _load_readings_and_baselines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return plant.sensor_readings(spark, data_dir), plant.machine_baselines(
        spark, data_dir
    )


NORMALIZED_BASELINES_SQL = """
SELECT machine_id, if(isnan(COLUMNS('base_|start_')), NULL, COLUMNS('base_|start_'))
FROM machine_baselines"""

USAGE_INCREMENTS_SQL = """
SELECT machine_id, timestamp, if(NOT isnan(hours_added), hours_added, 0) AS hours_added
FROM usage_increments WHERE machine_id IS NOT NULL"""

CUMULATIVE_USAGE_SQL = f"""
SELECT machine_id, count(*) OVER so_far AS position, timestamp, hours_added,
       start_hours + sum(hours_added) OVER so_far AS usage_hours
FROM ({USAGE_INCREMENTS_SQL}) LEFT JOIN ({NORMALIZED_BASELINES_SQL}) USING (machine_id)
WINDOW so_far AS (
    PARTITION BY machine_id ORDER BY timestamp NULLS LAST, hours_added ROWS UNBOUNDED PRECEDING)"""


def cumulative_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's cumulative usage hours from its starting hours and increments."""
    increments = plant.usage_increments(spark, data_dir)
    return usage.compute_cumulative_usage(
        increments, plant.machine_baselines(spark, data_dir)
    )


USAGE_BETWEEN_FAILURES_SQL = f"""
SELECT machine_id, count(*) AS readings, count(*) FILTER (failure = 1) AS failures,
       coalesce(sum(step) FILTER (step > 0), 0) AS run_hours,
       count(*) FILTER (step < 0) AS counter_falls,
       run_hours / nullif(failures, 0) AS hours_per_failure
FROM (SELECT *, usage_hours - lag(usage_hours) OVER (
                    PARTITION BY machine_id ORDER BY timestamp, usage_hours) AS step
      FROM ({TIMESTAMPED_READINGS_SQL}))
GROUP BY machine_id"""


def usage_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean operating hours per failure, accounting for counter resets."""
    return usage.compute_usage_between_failures(plant.sensor_readings(spark, data_dir))


READINGS_WITH_BASELINES_SQL = f"""
SELECT {FIELDS_SQL}, base_temperature, base_vibration, base_pressure, base_current
FROM sensor_readings LEFT JOIN machine_baselines USING (machine_id)"""


def attach_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to its machine's baseline sensor levels."""
    return rule.join_baselines(*_load_readings_and_baselines(spark, data_dir))


FLAGGED_READINGS_SQL = f"""
SELECT {FIELDS_SQL},
       temperature > base_temperature + 6 AS temperature_high,
       vibration > base_vibration + 0.6::DOUBLE AS vibration_high,
       current > base_current + 2 AS current_high,
       temperature_high OR vibration_high OR current_high AS excursion,
       (CASE excursion WHEN true THEN 0.25 WHEN false THEN 0.001 END)::DOUBLE AS risk
FROM ({CLEAN_READINGS_SQL}) LEFT JOIN ({NORMALIZED_BASELINES_SQL}) USING (machine_id)"""

EXCURSION_FLAGS_SQL = f"""
SELECT machine_id, timestamp, temperature, vibration, current,
       temperature_high, vibration_high, current_high, excursion
FROM ({FLAGGED_READINGS_SQL})"""


def excursion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sensors in each clean reading that exceed their baseline by more than a margin."""
    return rule.flag_excursions(*_load_readings_and_baselines(spark, data_dir))


RISK_SCORES_SQL = f"SELECT {FIELDS_SQL}, risk FROM ({FLAGGED_READINGS_SQL})"


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean reading with the baseline rule's failure probability."""
    return rule.compute_risk_scores(*_load_readings_and_baselines(spark, data_dir))


FLEET_STATUS_SQL = f"""
WITH newest AS (
    SELECT machine_id, timestamp AS last_time, temperature, vibration, current,
           avg(temperature) OVER recent AS temp_mean_5, avg(vibration) OVER recent AS vib_mean_5,
           avg(current) OVER recent AS current_mean_5, risk
    FROM ({FLAGGED_READINGS_SQL}) WHERE timestamp IS NOT NULL
    WINDOW recent AS (PARTITION BY machine_id ORDER BY {SERIES_ORDER_SQL} ROWS 4 PRECEDING)
    QUALIFY row_number() OVER recent = count(*) OVER (PARTITION BY machine_id))
SELECT *, (max(epoch_us(last_time)) OVER () - epoch_us(last_time)) / 3.6e9 AS silent_hours
FROM newest FULL JOIN (SELECT machine_id FROM machine_baselines) USING (machine_id)"""


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading, rolling means and risk per machine, even if it has no readings."""
    return fleet.compute_fleet_status(*_load_readings_and_baselines(spark, data_dir))


RISKIEST_MACHINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY thousandths DESC, machine_id))::INT AS place,
       * EXCLUDE (thousandths), thousandths / 1000 AS expected_failures
FROM (SELECT machine_id, count(*) AS readings, count(*) FILTER (excursion) AS excursions,
             count(*) FILTER (failure = 1) AS failures, readings + 249 * excursions AS thousandths
      FROM ({FLAGGED_READINGS_SQL}) WHERE excursion IS NOT NULL GROUP BY machine_id)
QUALIFY place <= 100"""


def riskiest_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 machines to inspect, ranked by the baseline rule's expected failures."""
    return fleet.rank_machines_by_risk(*_load_readings_and_baselines(spark, data_dir))


EPISODE_ROWS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY {SERIES_ORDER_SQL}) AS place,
           count(*) OVER (PARTITION BY machine_id) AS last_place
    FROM ({FLAGGED_READINGS_SQL}) WHERE timestamp IS NOT NULL)
SELECT *, place - row_number() OVER (PARTITION BY machine_id ORDER BY place) AS island
FROM numbered WHERE excursion"""

EXCURSION_EPISODES_SQL = f"""
SELECT machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY island) AS episode_no,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       count(*) FILTER (failure = 1) AS failures, max(temperature) AS peak_temperature,
       max(vibration) AS peak_vibration, max(current) AS peak_current,
       bool_or(place = last_place) AS ongoing
FROM ({EPISODE_ROWS_SQL}) GROUP BY machine_id, island"""


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive excursions into degradation episodes with peaks and failure counts."""
    return fleet.find_excursion_episodes(*_load_readings_and_baselines(spark, data_dir))


FAILURE_LEAD_TIMES_SQL = f"""
SELECT machine_id, min(timestamp) AS warned_at, min(timestamp) FILTER (failure = 1) AS failed_at,
       (epoch_us(failed_at) - epoch_us(warned_at)) / 3.6e9 AS lead_hours
FROM ({EPISODE_ROWS_SQL}) GROUP BY machine_id, island HAVING failed_at IS NOT NULL"""


def failure_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from first excursion to first failure for each episode with a failure."""
    return fleet.compute_failure_lead_times(
        *_load_readings_and_baselines(spark, data_dir)
    )


STUCK_SENSOR_RUNS_SQL = f"""
WITH by_sensor AS (
    UNPIVOT (SELECT * FROM ({MACHINE_TIME_ORDER_SQL}) WHERE timestamp IS NOT NULL)
    ON temperature, vibration, pressure, current INTO NAME sensor VALUE value)
SELECT machine_id, sensor, value, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS readings
FROM (SELECT *, position - row_number() OVER (
                    PARTITION BY machine_id, sensor, value ORDER BY position) AS island
      FROM by_sensor)
GROUP BY machine_id, sensor, value, island HAVING readings >= 5"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive identical values from a sensor."""
    return sensor_health.find_stuck_sensor_runs(plant.sensor_readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH steps AS (
    SELECT machine_id,
           lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp) AS silent_from,
           timestamp AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 3.6e9 AS gap_hours
    FROM ({TIMESTAMPED_READINGS_SQL}))
SELECT *, avg(gap_hours) OVER (PARTITION BY machine_id) AS usual_hours
FROM steps QUALIFY gap_hours > 5 * usual_hours"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five times a machine's mean interval between readings."""
    return sensor_health.find_reporting_gaps(plant.sensor_readings(spark, data_dir))


DAILY_HEALTH_SQL = f"""
SELECT machine_id, timezone('UTC', timestamp)::DATE AS day, count(*) AS readings,
       count(*) FILTER (excursion) AS excursions, count(*) FILTER (failure = 1) AS failures,
       avg(temperature) AS mean_temperature, avg(vibration) AS mean_vibration,
       avg(pressure) AS mean_pressure, avg(current) AS mean_current
FROM ({FLAGGED_READINGS_SQL}) WHERE timestamp IS NOT NULL
GROUP BY machine_id, day"""


def machine_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean sensor levels, excursions and failures per machine and UTC day."""
    return fleet.aggregate_daily_health(*_load_readings_and_baselines(spark, data_dir))


RULE_CALIBRATION_SQL = f"""
SELECT CASE WHEN high = 0 THEN 'none' WHEN high > 1 THEN 'several'
            WHEN temperature_high THEN 'temperature' WHEN vibration_high THEN 'vibration'
            ELSE 'current' END AS cause,
       count(*) AS readings, count(*) FILTER (failure = 1) AS failures,
       count(DISTINCT machine_id) AS machines, failures / readings AS failure_rate,
       max(risk) AS rule_risk
FROM (SELECT *, temperature_high::INT + vibration_high::INT + current_high::INT AS high
      FROM ({FLAGGED_READINGS_SQL}))
WHERE failure IN (0, 1) AND high IS NOT NULL
GROUP BY cause"""


def rule_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule's assumed failure probabilities with observed rates, by excursion cause."""
    return rule_quality.compute_rule_calibration(
        *_load_readings_and_baselines(spark, data_dir)
    )


RULE_EVALUATION_SQL = f"""
SELECT count(*) FILTER (excursion IS NULL) AS unknown_rows,
       count(*) FILTER (excursion AND failure = 1) AS tp,
       count(*) FILTER (excursion AND failure = 0) AS fp,
       count(*) FILTER (NOT excursion AND failure = 1) AS fn,
       count(*) FILTER (NOT excursion AND failure = 0) AS tn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc
FROM ({FLAGGED_READINGS_SQL}) WHERE failure IN (0, 1)"""


def rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline rule as a failure classifier over the full history."""
    return rule_quality.evaluate_rule(*_load_readings_and_baselines(spark, data_dir))


FILLED_BASELINES_SQL = f"""
WITH estimates AS (
    SELECT machine_id, count(*) AS healthy, avg(temperature) AS temperature,
           avg(vibration) AS vibration, avg(pressure) AS pressure, avg(current) AS current
    FROM ({CLEAN_READINGS_SQL}) WHERE failure = 0 GROUP BY machine_id)
SELECT machine_id, coalesce(listed.base_temperature, temperature) AS base_temperature,
       coalesce(listed.base_vibration, vibration) AS base_vibration,
       coalesce(listed.base_pressure, pressure) AS base_pressure,
       coalesce(listed.base_current, current) AS base_current,
       coalesce(healthy, 0) AS healthy_rows,
       CASE WHEN listed.machine_id IS NULL THEN 'inserted'
            WHEN healthy > 0 AND listed.base_temperature + listed.base_vibration
                 + listed.base_pressure + listed.base_current IS NULL THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ({NORMALIZED_BASELINES_SQL}) listed FULL JOIN estimates USING (machine_id)"""


def fill_missing_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing baselines from healthy readings and upsert them into a copy of the table."""
    table = VersionedTable(spark, create_scratch_folder(spark).path)
    table.replace(plant.machine_baselines(spark, data_dir))
    report = upsert_missing_baselines(table, plant.sensor_readings(spark, data_dir))
    return report.drop("start_hours")


def refit_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines without labels by iteratively excluding each machine's excursions."""
    return baselines.refit_baselines(plant.sensor_readings(spark, data_dir))


def approx_machine_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's approximate sensor medians and their offsets from stored baselines."""
    return baselines.compute_median_levels(
        *_load_readings_and_baselines(spark, data_dir)
    )
