"""Detection of stuck sensors and reporting gaps, both of which distort the rolling features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import elapsed_time
from millwright.operators.cleaning import clean_timestamped_readings, find_hot_machines
from millwright.operators.series import (
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_window_columns,
    with_summary_window_columns,
    row_position,
    lag_columns,
)
from millwright.schema import (
    MEASURED_SENSORS,
    READING_FIELDS,
    ROLLING_WINDOW_ROWS,
    SERIES_SORT_COLUMNS,
)


def find_stuck_sensor_runs(
    readings: DataFrame, min_readings: int = ROLLING_WINDOW_ROWS
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with the same sensor value.

    Once a run reaches the default length, the sensor's rolling standard deviation is zero, so the
    machine looks perfectly stable. The second window only processes values equal to the previous one.
    """
    hot_keys = find_hot_machines(readings)
    windowed_df = with_window_columns(
        clean_timestamped_readings(readings).select(*READING_FIELDS),
        ["machine_id"],
        SERIES_SORT_COLUMNS,
        {"place": row_position()},
        lag_columns("timestamp", *MEASURED_SENSORS),
        hot_keys,
    )
    sensor_structs = (
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.col(sensor).alias("value"),
            (F.col(sensor) == F.col(f"previous_{sensor}")).alias("repeats"),
        )
        for sensor in MEASURED_SENSORS
    )
    repeats_df = windowed_df.select(
        "machine_id",
        "place",
        "previous_timestamp",
        "timestamp",
        F.inline(F.array(*sensor_structs)),
    ).filter("repeats")
    run_id = (F.col("place") - F.col("repeat_no")).alias("run")
    return (
        with_summary_window_columns(
            repeats_df, hot_keys, ["sensor", "place"], {"repeat_no": row_position()}
        )
        .groupBy("machine_id", "sensor", run_id)
        .agg(
            F.min("value").alias("value"),
            F.min("previous_timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            (F.count("*") + 1).alias("readings"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("run")
    )


def find_reporting_gaps(readings: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find gaps longer than ``factor`` times the machine's mean interval between readings.

    Rolling windows are row-based, so the features just after such a gap include stale values.
    """
    timestamp = F.col("timestamp")
    windowed_df = with_window_columns(
        clean_timestamped_readings(readings).select("machine_id", "timestamp"),
        ["machine_id"],
        ["timestamp"],
        {
            "first": WindowAggregate("min", timestamp),
            "last": WindowAggregate("max", timestamp, UNBOUNDED_FRAME),
            "readings": WindowAggregate("sum", F.lit(1), UNBOUNDED_FRAME),
        },
        lag_columns("timestamp"),
        find_hot_machines(readings),
    )
    return windowed_df.select(
        "machine_id",
        F.col("previous_timestamp").alias("silent_from"),
        timestamp.alias("silent_until"),
        elapsed_time("previous_timestamp", timestamp).alias("gap_hours"),
        F.try_divide(elapsed_time("first", "last"), F.col("readings") - 1).alias(
            "usual_hours"
        ),
    ).filter(F.col("gap_hours") > factor * F.col("usual_hours"))
