"""Backfill the stored baseline table so that the rule covers every machine in the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.baselines import fill_missing_baselines
from millwright.sources.scratch import materialize
from millwright.sources.versions import VersionedTable


def upsert_missing_baselines(table: VersionedTable, readings: DataFrame) -> DataFrame:
    """Upsert missing baselines computed from healthy readings and return a per-machine report.

    Existing values are never overwritten, so the job is idempotent.
    """
    existing_df = table.read()
    report_df = materialize(fill_missing_baselines(readings, existing_df))
    updates_df = report_df.filter(F.col("action") != "unchanged").select(
        *existing_df.columns
    )
    if not updates_df.isEmpty():
        table.upsert(updates_df, ["machine_id"])
    return report_df
