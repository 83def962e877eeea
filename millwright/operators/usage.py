"""Operating hours, derived from controller increments and from the hour counter in the readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import nan_to_null, null_to_zero
from millwright.operators.cleaning import (
    clean_timestamped_readings,
    drop_null_machine_ids,
    count_failures,
    find_hot_machines,
)
from millwright.operators.series import (
    WindowAggregate,
    with_window_columns,
    row_position,
    lag_columns,
)
from millwright.operators.skew import lookup_join
from millwright.schema import LABEL


def compute_cumulative_usage(increments: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute cumulative usage hours after each increment; null if ``start_hours`` is missing."""
    clean_df = drop_null_machine_ids(increments).select(
        "machine_id", "timestamp", _hours_added_or_zero().alias("hours_added")
    )
    cumulative_df = with_window_columns(
        clean_df,
        ["machine_id"],
        ["timestamp", "hours_added"],
        {
            "position": row_position(),
            "hours_so_far": WindowAggregate("sum", F.col("hours_added")),
        },
    )
    return lookup_join(
        cumulative_df, _select_start_hours(baselines), ["machine_id"]
    ).select(
        "machine_id",
        "position",
        "timestamp",
        "hours_added",
        (F.col("start_hours") + F.col("hours_so_far")).alias("usage_hours"),
    )


def aggregate_usage_totals(increments: DataFrame) -> DataFrame:
    """Return the count, sum and latest timestamp of each machine's increments. Supports streaming."""
    return (
        drop_null_machine_ids(increments)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("increments"),
            F.sum(_hours_added_or_zero()).alias("hours_added"),
            F.max("timestamp").alias("last_time"),
        )
    )


def with_hour_counter(totals_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``usage_hours`` (starting hours plus hours added) to ``aggregate_usage_totals`` output."""
    return totals_df.join(_select_start_hours(baselines), "machine_id", "left").select(
        "machine_id",
        "increments",
        "hours_added",
        (F.col("start_hours") + F.col("hours_added")).alias("usage_hours"),
        "last_time",
    )


def compute_usage_between_failures(readings: DataFrame) -> DataFrame:
    """Compute each machine's mean operating hours between failures (MTBF).

    Only positive counter deltas between consecutive readings are summed, so a reset adds nothing.
    """
    lagged_df = with_window_columns(
        clean_timestamped_readings(readings).select(
            "machine_id", "timestamp", "usage_hours", LABEL
        ),
        ["machine_id"],
        ["timestamp", "usage_hours"],
        trailing=lag_columns("usage_hours"),
        hot=find_hot_machines(readings),
    )
    current_hours = F.col("usage_hours")
    previous_hours = F.col("previous_usage_hours")
    return (
        lagged_df.groupBy("machine_id")
        .agg(
            F.count("*").alias("readings"),
            count_failures().alias("failures"),
            null_to_zero(
                F.sum(
                    F.when(
                        current_hours > previous_hours, current_hours - previous_hours
                    )
                )
            ).alias("run_hours"),
            F.count_if(current_hours < previous_hours).alias("counter_falls"),
        )
        .withColumn("hours_per_failure", F.try_divide("run_hours", "failures"))
    )


def _hours_added_or_zero() -> Column:
    return null_to_zero(nan_to_null("hours_added"))


def _select_start_hours(baselines: DataFrame) -> DataFrame:
    return baselines.select(
        "machine_id", nan_to_null("start_hours").alias("start_hours")
    )
