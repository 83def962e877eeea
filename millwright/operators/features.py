"""Per-machine features: rolling mean and standard deviation, and hours since the first reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.numbers import null_to_zero
from millwright.functions.times import elapsed_time
from millwright.operators.cleaning import (
    clean_readings,
    clean_timestamped_readings,
    find_hot_machines,
)
from millwright.operators.series import (
    WindowAggregate,
    TrailingWindow,
    get_last_rows,
    with_window_columns,
    row_position,
)
from millwright.operators.skew import HotKeys
from millwright.schema import (
    FEATURE_TABLE_FIELDS,
    READING_FIELDS,
    ROLLING_PREFIXES,
    ROLLING_WINDOW_ROWS,
    SERIES_SORT_COLUMNS,
    rolling_column_name,
)


def build_rolling_statistics(window_rows: int = ROLLING_WINDOW_ROWS) -> TrailingWindow:
    """Build the rolling mean and sample standard deviation over the last ``window_rows`` readings.

    The frame is row-based, so it ignores the time between readings, and includes the current row.
    """
    if window_rows < 1:
        raise ValueError("A rolling window needs at least one row.")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_rows, 0)
        statistics = {}
        for sensor in ROLLING_PREFIXES:
            stddev = null_to_zero(F.stddev_samp(sensor).over(frame))
            # Averaging identical values introduces floating-point error that a scaler would amplify.
            mean = F.when(stddev == 0, F.col(sensor)).otherwise(
                F.avg(sensor).over(frame)
            )
            statistics[rolling_column_name(sensor, "mean", window_rows)] = mean
            statistics[rolling_column_name(sensor, "std", window_rows)] = stddev
        return statistics

    return TrailingWindow(window_rows - 1, build_columns)


def compute_machine_features(
    readings: DataFrame,
    window_rows: int = ROLLING_WINDOW_ROWS,
    tie_break: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Clean the readings and add their rolling statistics and ``ts_hours``.

    ``ts_hours`` is the time since the machine's earliest clean reading. ``tie_break`` lists extra
    sort columns that order otherwise equal readings and are kept in the result. Pass the result of
    ``find_hot_machines`` as ``hot_keys``, if already available, to avoid an extra scan.
    """
    windowed_df = with_window_columns(
        clean_readings(readings).select(*READING_FIELDS, *tie_break),
        ["machine_id"],
        [*SERIES_SORT_COLUMNS, *tie_break],
        folds={"origin": WindowAggregate("min", F.col("timestamp"))},
        trailing=build_rolling_statistics(window_rows),
        hot=find_hot_machines(readings) if hot_keys is None else hot_keys,
    )
    return windowed_df.withColumn("ts_hours", elapsed_time("origin", "timestamp")).drop(
        "origin"
    )


def number_readings_by_time(readings: DataFrame) -> DataFrame:
    """Clean the readings and add a 1-based row number per machine, in time order."""
    clean_df = clean_readings(readings).select(*READING_FIELDS)
    hot_keys = find_hot_machines(readings)
    return with_window_columns(
        clean_df,
        ["machine_id"],
        SERIES_SORT_COLUMNS,
        {"position": row_position()},
        hot=hot_keys,
    )


def compute_recent_features(readings: DataFrame, num_rows: int = 100) -> DataFrame:
    """Compute features for each machine's latest ``num_rows`` timestamped readings.

    ``recency`` is 1 for the latest row. The values match those computed over the full series, but
    the rolling window only processes the rows they depend on.
    """
    timestamped_df = clean_timestamped_readings(readings).select(*READING_FIELDS)
    rolling = build_rolling_statistics()
    hot_keys = find_hot_machines(readings)
    recent_df = get_last_rows(
        timestamped_df,
        ["machine_id"],
        SERIES_SORT_COLUMNS,
        num_rows + rolling.rows_back,
        hot_keys,
    )
    start_times_df = timestamped_df.groupBy("machine_id").agg(
        F.min("timestamp").alias("origin")
    )
    oldest_first = Window.partitionBy("machine_id").orderBy(F.desc("recency"))
    return (
        recent_df.withColumns(rolling.columns(oldest_first))
        .filter(F.col("recency") <= num_rows)
        .join(start_times_df, "machine_id")
        .withColumn("ts_hours", elapsed_time("origin", "timestamp"))
        .select(*FEATURE_TABLE_FIELDS, "recency")
    )
