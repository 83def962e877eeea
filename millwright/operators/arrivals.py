"""Tracking of raw file arrivals, files pending training and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.numbers import null_to_zero
from millwright.functions.times import MICROS_PER_SECOND, elapsed_time
from millwright.operators.cleaning import (
    clean_readings,
    clean_timestamped_readings,
    count_failures,
    find_hot_machines,
)
from millwright.operators.series import (
    PRECEDING_FRAME,
    WindowAggregate,
    with_window_columns,
    with_summary_window_columns,
    row_position,
)
from millwright.operators.skew import lookup_join
from millwright.schema import BATCH_FORMATS
from millwright.sources.scratch import materialize

# The raw folder's polling interval, and the number of pending files that triggers retraining.
POLL_SECONDS = 15
RETRAIN_THRESHOLD = 3


def get_input_formats(include_parquet: bool) -> Sequence[str]:
    """Return the batch file formats that a job reads."""
    return BATCH_FORMATS if include_parquet else ("csv",)


def filter_data_files(
    listing: DataFrame, formats: Sequence[str] = BATCH_FORMATS
) -> DataFrame:
    """Filter a raw folder listing to batch files of readings and add their ``format``."""
    file_name = F.col("file_name")
    return listing.withColumn("format", F.substring_index(file_name, ".", -1)).filter(
        F.col("format").isin(*formats)
        & file_name.contains(".")
        & ~file_name.startswith(".")
    )


def filter_csv_files(listing: DataFrame) -> DataFrame:
    """Filter a raw folder listing to CSV batch files."""
    return filter_data_files(listing, ["csv"]).drop("format")


def build_file_manifest(listing: DataFrame) -> DataFrame:
    """Return the batch files in a raw folder listing, numbered from 1 in file name order."""
    files_df = filter_data_files(listing).select("file_name", "format")
    return with_window_columns(
        files_df, [], ["file_name"], {"position": row_position()}
    )


def find_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the batch files whose exact name is not in the ledger."""
    return filter_data_files(listing).join(
        _get_processed_files(ledger), "file_name", "left_anti"
    )


def with_pending_flag(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``pending`` column that is true if the row's source file is not in the ledger."""
    processed_df = _get_processed_files(ledger).withColumn("covered", F.lit(True))
    return lookup_join(df, processed_df, ["file_name"]).select(
        *df.columns, F.isnull("covered").alias("pending")
    )


def check_readiness(
    listing: DataFrame,
    ledger: DataFrame,
    min_csv_files: int = 1,
    retrain_threshold: int = RETRAIN_THRESHOLD,
) -> DataFrame:
    """Check whether there are enough files to build features ('etl') and to retrain ('retrain')."""

    def build_check(name: str, condition: Column, threshold: int) -> Column:
        file_count = F.count_if(condition)
        return F.struct(
            F.lit(name).alias("gate"),
            file_count.alias("files"),
            F.lit(threshold).cast("bigint").alias("threshold"),
            (file_count >= max(threshold, 1)).alias("ready"),
        )

    checks = F.array(
        build_check("etl", F.col("format") == "csv", min_csv_files),
        build_check("retrain", F.isnull("covered"), retrain_threshold),
    )
    return (
        filter_data_files(listing)
        .join(
            _get_processed_files(ledger).withColumn("covered", F.lit(True)),
            "file_name",
            "left",
        )
        .agg(checks.alias("gates"))
        .select(F.inline("gates"))
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by file name, keeping the first run that processed each file."""
    first_run = F.min(F.struct("run_id", "trained_at")).alias("first")
    return ledger.groupBy("file_name").agg(first_run).select("file_name", "first.*")


def summarize_training_history(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each training run's end time, file counts and longest wait among its new files."""
    run_totals_df = ledger.groupBy("run_id").agg(
        F.max("trained_at").alias("trained_at"),
        F.count_distinct("file_name").alias("files"),
    )
    new_files_df = (
        ledger.groupBy("file_name")
        .agg(F.min("run_id").alias("run_id"))
        .join(listing.select("file_name", "arrived_at"), "file_name", "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("new_files"), F.min("arrived_at").alias("first_arrival")
        )
    )
    runs_df = run_totals_df.join(new_files_df, "run_id", "left").withColumn(
        "new_files", null_to_zero("new_files")
    )
    # An unpartitioned window is safe: there is at most one run per poll, regardless of data volume.
    run_window = Window.orderBy("run_id")
    return runs_df.select(
        "run_id",
        "trained_at",
        "files",
        "new_files",
        F.sum("new_files").over(run_window).alias("files_so_far"),
        elapsed_time("first_arrival", "trained_at").alias("max_wait_hours"),
        F.lead("run_id").over(run_window).isNull().alias("is_latest"),
    )


def summarize_untrained_backlog(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each machine's clean readings and failures in files that no run has trained on."""
    is_pending = F.isnotnull("pending_file")
    per_file_df = (
        with_pending_flag(clean_readings(readings), ledger)
        .groupBy(
            "machine_id",
            F.when(F.col("pending"), F.col("file_name")).alias("pending_file"),
        )
        .agg(
            F.count("*").alias("readings"),
            count_failures().alias("failures"),
            F.min("timestamp").alias("oldest"),
        )
    )
    return (
        per_file_df.groupBy("machine_id")
        .agg(
            F.sum(F.when(is_pending, F.col("readings"))).alias("pending_rows"),
            F.sum(F.when(is_pending, F.col("failures"))).alias("pending_failures"),
            F.count_if(is_pending).alias("pending_files"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending"),
            null_to_zero(F.sum(F.when(~is_pending, F.col("readings")))).alias(
                "covered_rows"
            ),
        )
        .filter(F.col("pending_files") > 0)
    )


def find_late_readings(readings: DataFrame, listing: DataFrame) -> DataFrame:
    """Return readings that arrived after a newer one from the same machine, with their lag.

    ``moves_origin`` flags readings older than all previously received ones, which shift every
    ``ts_hours`` value of the machine. The window runs over one summary row per machine and
    arrival, and only arrivals containing late data are joined back to the readings.
    """
    arrival_keys = ["machine_id", "arrived_at"]
    timestamped_df = clean_timestamped_readings(readings).select(
        "machine_id", "timestamp", "file_name"
    )
    with_arrival_df = lookup_join(
        timestamped_df,
        listing.select("file_name", "arrived_at"),
        ["file_name"],
        "inner",
    )
    time_ranges_df = with_arrival_df.groupBy(*arrival_keys).agg(
        F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest")
    )
    prior_bounds = {
        "oldest_before": WindowAggregate("min", F.col("oldest"), PRECEDING_FRAME),
        "newest_before": WindowAggregate("max", F.col("newest"), PRECEDING_FRAME),
    }
    late_arrivals_df = (
        with_summary_window_columns(
            time_ranges_df, find_hot_machines(readings), ["arrived_at"], prior_bounds
        )
        .filter(F.col("oldest") < F.col("newest_before"))
        .select(*arrival_keys, *prior_bounds)
    )
    return (
        lookup_join(
            with_arrival_df, materialize(late_arrivals_df), arrival_keys, "inner"
        )
        .filter(F.col("timestamp") < F.col("newest_before"))
        .select(
            *timestamped_df.columns,
            "arrived_at",
            elapsed_time("timestamp", "newest_before", MICROS_PER_SECOND).alias(
                "behind_seconds"
            ),
            (F.col("timestamp") < F.col("oldest_before")).alias("moves_origin"),
        )
    )


def _get_processed_files(ledger: DataFrame) -> DataFrame:
    return ledger.select("file_name").distinct()
