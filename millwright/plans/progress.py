"""Queries that track file arrivals and retraining progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.jobs.ledger import Ledger
from millwright.operators import arrivals, backfill
from millwright.plans.features import CLEAN_READINGS_SQL, TIMESTAMPED_READINGS_SQL
from millwright.sources import plant
from millwright.sources.scratch import create_scratch_folder

DATA_FILES_SQL = """
SELECT file_name, arrived_at, if(file_name LIKE '%.csv', 'csv', 'parquet') AS format
FROM raw_files
WHERE (file_name LIKE '%.csv' OR file_name LIKE '%.parquet') AND file_name NOT LIKE '.%'"""

FILE_MANIFEST_SQL = f"""
SELECT file_name, format, row_number() OVER (ORDER BY file_name) AS position
FROM ({DATA_FILES_SQL})"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV and Parquet batches in the raw directory, numbered in file name order."""
    return arrivals.build_file_manifest(plant.raw_files(spark, data_dir))


PENDING_FILES_SQL = f"""
SELECT file_name, arrived_at FROM ({DATA_FILES_SQL}) ANTI JOIN training_ledger USING (file_name)"""


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches not yet recorded in the training ledger, with their arrival times."""
    files = plant.raw_files(spark, data_dir)
    ledger = plant.training_ledger(spark, data_dir)
    return arrivals.find_pending_files(files, ledger).select("file_name", "arrived_at")


READINESS_GATES_SQL = f"""
SELECT *, files >= threshold AS ready FROM (
    SELECT 'etl' AS gate, count(*) AS files, 1::BIGINT AS threshold
    FROM ({DATA_FILES_SQL}) WHERE format = 'csv'
    UNION ALL
    SELECT 'retrain', count(*), 3 FROM ({PENDING_FILES_SQL}))"""


def readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there are enough files to build features and enough new files to retrain."""
    files = plant.raw_files(spark, data_dir)
    ledger = plant.training_ledger(spark, data_dir)
    return arrivals.check_readiness(files, ledger)


COMMITTED_LEDGER_SQL = f"""
SELECT file_name, min(run_id) AS run_id, arg_min(trained_at, run_id) AS trained_at, false AS is_new
FROM training_ledger GROUP BY file_name
UNION ALL
SELECT file_name, (SELECT coalesce(max(run_id), 0) + 1 FROM training_ledger),
       (SELECT max(arrived_at) FROM raw_files), true
FROM ({PENDING_FILES_SQL})"""


def ledger_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a run over all batches at the last arrival time and return the deduplicated ledger."""
    files = plant.raw_files(spark, data_dir)
    ledger = Ledger(spark, create_scratch_folder(spark).path)
    ledger.append(plant.training_ledger(spark, data_dir))
    run_id = ledger.record(files, trained_at=files.agg(F.max("arrived_at")).scalar())
    is_new = F.col("run_id").eqNullSafe(run_id)
    return arrivals.deduplicate_ledger(ledger.read()).withColumn("is_new", is_new)


TRAINING_HISTORY_SQL = """
WITH listed AS (
    SELECT DISTINCT run_id, file_name, max(trained_at) OVER (PARTITION BY run_id) AS trained_at,
           run_id = min(run_id) OVER (PARTITION BY file_name) AS is_new
    FROM training_ledger)
SELECT run_id, trained_at, count(*) AS files, count(*) FILTER (is_new) AS new_files,
       (sum(new_files) OVER (ORDER BY run_id))::BIGINT AS files_so_far,
       max(epoch_us(trained_at) - epoch_us(arrived_at)) FILTER (is_new) / 3.6e9 AS max_wait_hours,
       run_id = max(run_id) OVER () AS is_latest
FROM listed LEFT JOIN raw_files USING (file_name)
GROUP BY run_id, trained_at"""


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each training run's end time, file counts and longest arrival-to-training delay."""
    files = plant.raw_files(spark, data_dir)
    ledger = plant.training_ledger(spark, data_dir)
    return arrivals.summarize_training_history(ledger, files)


UNTRAINED_BACKLOG_SQL = f"""
SELECT machine_id, count(*) FILTER (pending) AS pending_rows,
       count(*) FILTER (pending AND failure = 1) AS pending_failures,
       count(DISTINCT file_name) FILTER (pending) AS pending_files,
       min(timestamp) FILTER (pending) AS oldest_pending,
       count(*) FILTER (NOT pending) AS covered_rows
FROM (SELECT *, file_name NOT IN (SELECT file_name FROM training_ledger) AS pending
      FROM ({CLEAN_READINGS_SQL}))
GROUP BY machine_id HAVING pending_rows > 0"""


def untrained_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's clean readings and failures not yet used for training."""
    ledger = plant.training_ledger(spark, data_dir)
    return arrivals.summarize_untrained_backlog(
        plant.sensor_readings(spark, data_dir), ledger
    )


LATE_READINGS_SQL = f"""
SELECT machine_id, timestamp, file_name, arrived_at,
       (epoch_us(max(timestamp) OVER earlier) - epoch_us(timestamp)) / 1e6 AS behind_seconds,
       timestamp < min(timestamp) OVER earlier AS moves_origin
FROM ({TIMESTAMPED_READINGS_SQL}) JOIN raw_files USING (file_name)
WINDOW earlier AS (PARTITION BY machine_id ORDER BY epoch_us(arrived_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_seconds > 0"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving, out-of-order readings, which invalidate previously computed features."""
    files = plant.raw_files(spark, data_dir)
    return arrivals.find_late_readings(plant.sensor_readings(spark, data_dir), files)


RETRAINING_TIMES_SQL = f"""
WITH RECURSIVE polls AS (
    SELECT ceil(epoch_us(arrived_at) / 15e6) * 15 AS second,
           (sum(count(*)) OVER (ORDER BY second))::BIGINT AS seen
    FROM ({DATA_FILES_SQL}) GROUP BY second
), runs AS (
    SELECT 0::BIGINT AS run_no, 0::BIGINT AS new_files, 0::BIGINT AS total_files
    UNION ALL
    SELECT run_no + 1, min(seen) - total_files, min(seen)
    FROM runs JOIN polls ON seen >= total_files + 3 GROUP BY run_no, total_files
)
SELECT run_no, to_timestamp(second) AS due_at, new_files, total_files
FROM runs JOIN polls ON seen = total_files"""


def retrain_trigger_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded file arrivals to find when retraining would have triggered, for backfills."""
    return backfill.compute_retraining_times(plant.raw_files(spark, data_dir))
