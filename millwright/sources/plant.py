"""Readers for the plant's tables, each stored as ``<name>.parquet`` in one data folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.schema import BASELINE_COLUMNS, READING_WITH_FILE_SCHEMA
from millwright.sources.folders import StrPath, read_parquet

BASELINE_SCHEMA = ", ".join(
    [
        "machine_id string",
        *(f"{name} double" for name in (*BASELINE_COLUMNS.values(), "start_hours")),
    ]
)
INCREMENT_SCHEMA = "machine_id string, timestamp timestamp, hours_added double"
LEDGER_SCHEMA = "file_name string, run_id bigint, trained_at timestamp"
RAW_FILE_SCHEMA = "file_name string, arrived_at timestamp, content string"
SCORE_SCHEMA = "run_id bigint, machine_id string, failure bigint, score double"


def sensor_readings(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the uncleaned readings from the Parquet batches, each with its source file name."""
    return _read_table(spark, data_dir, "sensor_readings", READING_WITH_FILE_SCHEMA)


def raw_files(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read one row per raw folder entry, with its arrival time and, for text files, its content."""
    return _read_table(spark, data_dir, "raw_files", RAW_FILE_SCHEMA)


def machine_baselines(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read one row per installed machine, with nominal sensor levels and initial usage hours."""
    return _read_table(spark, data_dir, "machine_baselines", BASELINE_SCHEMA)


def usage_increments(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the usage-hour increments recorded by the machine controllers."""
    return _read_table(spark, data_dir, "usage_increments", INCREMENT_SCHEMA)


def training_ledger(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the ledger of raw files processed by each previous training run."""
    return _read_table(spark, data_dir, "training_ledger", LEDGER_SCHEMA)


def holdout_scores(spark: SparkSession, data_dir: StrPath) -> DataFrame:
    """Read the true label and model score of each holdout row from previous training runs."""
    return _read_table(spark, data_dir, "holdout_scores", SCORE_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: StrPath, table_name: str, schema: StructType | str
) -> DataFrame:
    return read_parquet(spark, schema, f"{os.fspath(data_dir)}/{table_name}.parquet")
