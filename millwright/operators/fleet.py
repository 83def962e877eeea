"""Fleet health reports for dashboards and inspection planning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millwright.functions.times import elapsed_time, utc_day, utc_hour
from millwright.operators.cleaning import (
    clean_readings,
    clean_timestamped_readings,
    count_failures,
    find_hot_machines,
)
from millwright.operators.rule import DEFAULT_RULE, ExcursionRule, apply_rule
from millwright.operators.series import (
    UNBOUNDED_FRAME,
    WindowAggregate,
    get_last_rows,
    with_window_columns,
    with_summary_window_columns,
    row_position,
)
from millwright.operators.skew import HotKeys
from millwright.schema import (
    LABEL,
    MEASURED_SENSORS,
    READING_FIELDS,
    ROLLING_PREFIXES,
    ROLLING_WINDOW_ROWS,
    SENSORS,
    SERIES_SORT_COLUMNS,
    rolling_column_name,
)

# 2**14 HyperLogLog registers count distinct machines with a standard error below one percent.
_SKETCH_BITS = 14


def compute_fleet_status(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Return each machine's latest reading, rolling means, risk and hours since it last reported.

    Machines in ``baselines`` that never reported appear with nulls.
    """
    timestamped_df = clean_timestamped_readings(readings).select(*READING_FIELDS)
    is_latest = F.col("recency") == 1
    means = {
        rolling_column_name(sensor, "mean"): F.avg(sensor)
        for sensor in ROLLING_PREFIXES
    }
    latest_df = (
        get_last_rows(
            timestamped_df,
            ["machine_id"],
            SERIES_SORT_COLUMNS,
            ROLLING_WINDOW_ROWS,
            find_hot_machines(readings),
        )
        .groupBy("machine_id")
        .agg(
            F.max("timestamp").alias("last_time"),
            *(
                F.max(F.when(is_latest, F.col(sensor))).alias(sensor)
                for sensor in MEASURED_SENSORS
            ),
            *(mean.alias(name) for name, mean in means.items()),
        )
    )
    max_timestamp = timestamped_df.agg(F.max("timestamp")).scalar()
    return latest_df.join(rule.limits(baselines), "machine_id", "full").select(
        "machine_id",
        "last_time",
        *ROLLING_PREFIXES,
        *means,
        rule.risk(rule.excursion()).alias("risk"),
        elapsed_time("last_time", max_timestamp).alias("silent_hours"),
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each machine's latest reading, reading count and last failure time. Supports streaming."""
    # Struct comparison sorts null fields first, but the series order puts null labels last.
    sort_key = F.struct(
        "timestamp", *SENSORS, F.isnull(LABEL).alias("unlabeled"), LABEL
    )
    return (
        clean_timestamped_readings(readings)
        .groupBy("machine_id")
        .agg(
            F.max(sort_key).alias("newest"),
            F.count("*").alias("readings"),
            F.max(_failure_time()).alias("last_failure_at"),
        )
        .select("*", "newest.*")
        .select(*READING_FIELDS, "readings", "last_failure_at")
    )


def rank_machines_by_risk(
    readings: DataFrame,
    baselines: DataFrame,
    count: int = 100,
    rule: ExcursionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the top ``count`` machines by expected failures under the rule, breaking ties by ID."""
    excursion_count = F.col("excursions")
    normal_count = F.col("readings") - F.col("excursions")
    # Use decimal arithmetic so that floating-point error cannot break ties between equal values.
    expected = excursion_count * _to_decimal_literal(
        rule.excursion_risk
    ) + normal_count * _to_decimal_literal(rule.normal_risk)
    top_df = (
        apply_rule(clean_readings(readings), baselines, rule)
        .filter(F.isnotnull("excursion"))
        .groupBy("machine_id")
        .agg(*_health_count_aggregates())
        .select((-expected).alias("sort_key"), "*")
        .orderBy("sort_key", "machine_id")
        .limit(count)
    )
    ranking_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("machines")
    )
    return ranking_df.select(F.posexplode("machines").alias("index", "machine")).select(
        (F.col("index") + 1).alias("place"),
        *(f"machine.{name}" for name in top_df.columns[1:]),
        (-F.col("machine.sort_key")).cast("double").alias("expected_failures"),
    )


def find_excursion_episodes(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Return each machine's runs of consecutive excursions, with their length, peaks and failures."""
    hot_keys = find_hot_machines(readings)
    aggregates = {
        "started_at": F.min("timestamp"),
        "ended_at": F.max("timestamp"),
        "readings": F.count("*"),
        "failures": count_failures(),
        **{f"peak_{sensor}": F.max(sensor) for sensor in rule.margins},
        "ongoing": F.max("calm_in_all") == F.col("calm_before"),
    }
    episodes_df = _group_by_episode(readings, baselines, rule, hot_keys).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    numbered_df = with_summary_window_columns(
        episodes_df, hot_keys, ["calm_before"], {"episode_no": row_position()}
    )
    return numbered_df.select("machine_id", "episode_no", *aggregates)


def compute_failure_lead_times(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the hours from first excursion to first failure for each episode with a failure."""
    return (
        _group_by_episode(readings, baselines, rule, find_hot_machines(readings))
        .agg(
            F.min("timestamp").alias("warned_at"),
            F.min(_failure_time()).alias("failed_at"),
        )
        .filter(F.isnotnull("failed_at"))
        .withColumn("lead_hours", elapsed_time("warned_at", "failed_at"))
        .drop("calm_before")
    )


def aggregate_daily_health(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate reading, excursion and failure counts and sensor means by machine and UTC day."""
    return (
        apply_rule(clean_timestamped_readings(readings), baselines, rule)
        .groupBy("machine_id", utc_day("timestamp").alias("day"))
        .agg(
            *_health_count_aggregates(),
            *(F.avg(sensor).alias(f"mean_{sensor}") for sensor in MEASURED_SENSORS),
        )
    )


def aggregate_hourly_health(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate exact fleet-wide counts and an approximate distinct machine count by UTC hour.

    Supports streaming: the HyperLogLog sketch keeps each hour's state small for any fleet size.
    """
    # Hash the ID first, because the sketch ignores empty strings.
    approx_machine_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("machine_id"), _SKETCH_BITS)
    )
    return (
        apply_rule(clean_timestamped_readings(readings), baselines, rule)
        .groupBy(utc_hour("timestamp").alias("hour_start"))
        .agg(*_health_count_aggregates(), approx_machine_count.alias("machines"))
    )


def _group_by_episode(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule, hot_keys: HotKeys
) -> GroupedData:
    """Group excursions by machine and running count of non-excursion readings (gaps and islands)."""
    non_excursion = F.when(F.col("excursion"), 0).otherwise(1)
    windowed_df = with_window_columns(
        apply_rule(clean_timestamped_readings(readings), baselines, rule).select(
            *READING_FIELDS, "excursion"
        ),
        ["machine_id"],
        SERIES_SORT_COLUMNS,
        {
            "calm_before": WindowAggregate("sum", non_excursion),
            "calm_in_all": WindowAggregate("sum", non_excursion, UNBOUNDED_FRAME),
        },
        hot=hot_keys,
    )
    return windowed_df.filter("excursion").groupBy("machine_id", "calm_before")


def _failure_time() -> Column:
    return F.when(F.col(LABEL) == 1, F.col("timestamp"))


def _health_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("readings"),
        F.count_if("excursion").alias("excursions"),
        count_failures().alias("failures"),
    ]


def _to_decimal_literal(probability: float) -> Column:
    return F.lit(Decimal(str(probability)))
