"""Streaming monitoring tables: alerts, machine status, hour counters and hourly health."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.operators.fleet import aggregate_hourly_health, get_latest_readings
from millwright.operators.rule import DEFAULT_RULE, ExcursionRule, build_risk_alerts
from millwright.operators.usage import aggregate_usage_totals, with_hour_counter
from millwright.sources.folders import StrPath
from millwright.sources.versions import VersionedTable
from millwright.streaming.runner import POLLING, Trigger, start_batches, stream_writer


def start_risk_alerts(
    readings: DataFrame,
    baselines: DataFrame,
    alert_dir: StrPath,
    *,
    rule: ExcursionRule = DEFAULT_RULE,
    trigger: Trigger = POLLING,
) -> StreamingQuery:
    """Append one alert per excursion, exactly once, to a table readable by ``spark.read.parquet``."""
    writer = stream_writer(
        build_risk_alerts(readings, baselines, rule), alert_dir, trigger
    )
    return writer.format("parquet").start(os.fspath(alert_dir))


def start_machine_status(
    readings: DataFrame, table: VersionedTable, *, trigger: Trigger = POLLING
) -> StreamingQuery:
    """Upsert each machine's latest reading and failure. Late rows never overwrite newer values."""
    return _start_upserts(get_latest_readings(readings), table, "machine_id", trigger)


def start_usage_totals(
    increments: DataFrame,
    baselines: DataFrame,
    table: VersionedTable,
    *,
    trigger: Trigger = POLLING,
) -> StreamingQuery:
    """Upsert each machine's hour counter, aggregated from its usage increments."""
    return _start_upserts(
        aggregate_usage_totals(increments),
        table,
        "machine_id",
        trigger,
        finish=lambda totals_df: with_hour_counter(totals_df, baselines),
    )


def start_hourly_health(
    readings: DataFrame,
    baselines: DataFrame,
    table: VersionedTable,
    *,
    rule: ExcursionRule = DEFAULT_RULE,
    trigger: Trigger = POLLING,
) -> StreamingQuery:
    """Upsert hourly fleet counts, updating past hours when late readings arrive."""
    return _start_upserts(
        aggregate_hourly_health(readings, baselines, rule), table, "hour_start", trigger
    )


def _start_upserts(
    aggregated_df: DataFrame,
    table: VersionedTable,
    key: str,
    trigger: Trigger,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that upserts the groups updated in each micro-batch.

    Running aggregates are held in Spark's checkpointed state and emitted as totals, not deltas,
    so replaying a micro-batch does not double-count.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(finish(batch_df), [key])

    return start_batches(aggregated_df, upsert_batch, table.versions.root.path, trigger)
