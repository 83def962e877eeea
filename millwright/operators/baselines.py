"""Estimation of each machine's baseline sensor levels from its readings."""

import itertools
import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.functions.numbers import nan_to_null, null_to_zero
from millwright.operators.cleaning import clean_readings
from millwright.operators.rule import DEFAULT_RULE, ExcursionRule
from millwright.operators.skew import lookup_join
from millwright.schema import BASELINE_COLUMNS, LABEL, MEASURED_SENSORS
from millwright.settings import MIN_SPLIT_ROWS, get_shuffle_partitions
from millwright.sources.folders import read_parquet
from millwright.sources.scratch import (
    materialize,
    create_scratch_folder,
    write_and_read,
)

# Added to the margins so that summation order cannot affect a reading exactly on the boundary.
_MARGIN_TOLERANCE = 1e-9
# Accuracy for percentile_approx: the reciprocal of the allowed relative rank error.
_MEDIAN_ACCURACY = 1000
_REFIT_COLUMNS = (
    "machine_id",
    *BASELINE_COLUMNS.values(),
    "kept_rows",
    "removed_rows",
    "rounds",
)


def fill_missing_baselines(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Impute missing baselines with the means of each machine's healthy readings.

    Existing values are never overwritten. ``healthy_rows`` and ``action`` ('inserted', 'updated'
    or 'unchanged') report the result for each machine.
    """
    estimates_df = (
        clean_readings(readings)
        .where(F.col(LABEL) == 0)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("healthy_rows"),
            *(nan_to_null(F.avg(sensor)).alias(sensor) for sensor in MEASURED_SENSORS),
        )
    )
    imputed_flags = (
        F.isnull(nan_to_null(base_col)) & F.isnotnull(sensor)
        for sensor, base_col in BASELINE_COLUMNS.items()
    )
    action = (
        F.when(F.isnull("listed"), "inserted")
        .when(reduce(operator.or_, imputed_flags), "updated")
        .otherwise("unchanged")
    )
    filled_cols = {
        base_col: F.coalesce(nan_to_null(base_col), sensor)
        for sensor, base_col in BASELINE_COLUMNS.items()
    }
    return (
        baselines.withColumn("listed", F.lit(True))
        .join(estimates_df, "machine_id", "full")
        .withColumns(
            {
                **filled_cols,
                "healthy_rows": null_to_zero("healthy_rows"),
                "action": action,
            }
        )
        .select(*baselines.columns, "healthy_rows", "action")
    )


def compute_median_levels(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the approximate median and its deviation from the baseline per machine and sensor."""
    medians_df = (
        clean_readings(readings)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("readings"),
            *(
                F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias(name)
                for name in MEASURED_SENSORS
            ),
        )
    )
    sensor_structs = (
        F.struct(
            F.lit(sensor).alias("sensor"),
            "readings",
            F.col(sensor).alias("typical"),
            nan_to_null(base_col).alias("baseline"),
        )
        for sensor, base_col in BASELINE_COLUMNS.items()
    )
    return (
        medians_df.join(baselines, "machine_id", "left")
        .select("machine_id", F.inline(F.array(*sensor_structs)))
        .withColumn("deviation", F.col("typical") - F.col("baseline"))
    )


def refit_baselines(
    readings: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each machine's sensor means, iteratively removing excursions until none remain.

    Removing excursions lowers the means, which can expose new ones, so there is no fixed number of
    iterations. Most machines' readings are shuffled once and trimmed in memory, in hash buckets
    whose count scales with the table size. Machines with more than ``MIN_SPLIT_ROWS`` readings
    stay distributed and use one aggregation per iteration.
    """
    sensor_df = clean_readings(readings).select("machine_id", *MEASURED_SENSORS)
    row_limit = max(1, MIN_SPLIT_ROWS.of(sensor_df.sparkSession))
    counts_df = sensor_df.groupBy("machine_id").count()
    is_large = F.col("count") > row_limit
    total_rows, has_large_machines = counts_df.agg(
        null_to_zero(F.sum("count")), F.bool_or(is_large)
    ).first()
    num_buckets = max(
        4 * get_shuffle_partitions(sensor_df.sparkSession), total_rows // row_limit
    )
    if not has_large_machines:
        return _refit_in_tasks(sensor_df, rule, num_buckets)
    large_machines_df = materialize(counts_df.where(is_large).select("machine_id"))
    in_memory_df = _refit_in_tasks(
        lookup_join(sensor_df, large_machines_df, ["machine_id"], "left_anti"),
        rule,
        num_buckets,
    )
    distributed_df = _refit_iteratively(
        lookup_join(sensor_df, large_machines_df, ["machine_id"], "inner"), rule
    )
    return in_memory_df.unionByName(distributed_df)


def _refit_in_tasks(df: DataFrame, rule: ExcursionRule, num_buckets: int) -> DataFrame:
    """Refit machines in memory by bucket, as most have too few readings to justify a UDF call each."""
    margins = (
        np.array([rule.margins.get(sensor, np.inf) for sensor in MEASURED_SENSORS])
        + _MARGIN_TOLERANCE
    )
    types = ["string", *["double"] * len(MEASURED_SENSORS), "int64", "int64", "int32"]
    schema = pa.schema(zip(_REFIT_COLUMNS, types, strict=True))

    def refit_bucket(bucket: pa.Table) -> pa.Table:
        encoded_ids = bucket["machine_id"].combine_chunks().dictionary_encode()
        machine_idx, num_machines = encoded_ids.indices.to_numpy(), len(
            encoded_ids.dictionary
        )
        values = np.column_stack([bucket[sensor] for sensor in MEASURED_SENSORS])
        total_counts = np.bincount(machine_idx)
        kept_counts, iterations = total_counts.copy(), np.zeros(num_machines, np.int32)
        means = np.zeros((num_machines, len(MEASURED_SENSORS)))
        while len(machine_idx):
            unconverged = np.unique(machine_idx)
            sums = np.column_stack(
                [np.bincount(machine_idx, column, num_machines) for column in values.T]
            )
            means[unconverged] = sums[unconverged] / kept_counts[unconverged, None]
            is_excursion = (values > means[machine_idx] + margins).any(axis=1)
            removed_counts = np.bincount(
                machine_idx[is_excursion], minlength=num_machines
            )
            kept_counts -= removed_counts
            iterations += removed_counts > 0
            is_active = ~is_excursion & (removed_counts[machine_idx] > 0)
            machine_idx, values = machine_idx[is_active], values[is_active]
        baseline_arrays = (
            pa.array(column, mask=kept_counts == 0) for column in means.T
        )
        return pa.table(
            [
                encoded_ids.dictionary,
                *baseline_arrays,
                kept_counts,
                total_counts - kept_counts,
                iterations,
            ],
            schema=schema,
        )

    bucketed_df = df.withColumn("bucket", F.pmod(F.xxhash64("machine_id"), num_buckets))
    return bucketed_df.groupBy("bucket").applyInArrow(
        refit_bucket, from_arrow_schema(schema)
    )


def _refit_iteratively(df: DataFrame, rule: ExcursionRule) -> DataFrame:
    """Refit machines with one distributed aggregation per iteration.

    The lowest upper bounds so far determine which rows remain, so they are the only state needed.
    """
    df, state_folder = materialize(df), create_scratch_folder(df.sparkSession)
    bound_cols = [f"{sensor}_ceiling" for sensor in rule.margins]
    with_bounds_df = df.withColumns(dict.fromkeys(bound_cols, F.lit(float("inf"))))
    for iteration in itertools.count():
        state_df = write_and_read(
            _compute_trimmed_means(with_bounds_df, rule),
            state_folder / f"rounds={iteration}",
        )
        unconverged_df = state_df.where("unsettled").select("machine_id", *bound_cols)
        if unconverged_df.isEmpty():
            break
        with_bounds_df = lookup_join(df, unconverged_df, ["machine_id"], "inner")
    partitioned_schema = state_df.withColumn("rounds", F.lit(0)).schema
    return (
        read_parquet(df.sparkSession, partitioned_schema, state_folder.path)
        .where(~F.col("unsettled"))
        .select(*_REFIT_COLUMNS)
    )


def _compute_trimmed_means(with_bounds_df: DataFrame, rule: ExcursionRule) -> DataFrame:
    """Return each machine's trimmed means, next upper bounds and whether those remove more rows."""
    within_bounds = reduce(
        operator.and_,
        (F.col(name) <= F.col(f"{name}_ceiling") for name in rule.margins),
    )
    values = {
        sensor: F.when(within_bounds, F.col(sensor)) for sensor in MEASURED_SENSORS
    }
    next_bounds = {
        sensor: F.least(
            F.min(f"{sensor}_ceiling"),
            F.avg(values[sensor]) + margin + _MARGIN_TOLERANCE,
        )
        for sensor, margin in rule.margins.items()
    }
    exceeds_bound = (
        F.max(values[sensor]) > bound for sensor, bound in next_bounds.items()
    )
    return with_bounds_df.groupBy("machine_id").agg(
        F.count_if(within_bounds).alias("kept_rows"),
        F.count_if(~within_bounds).alias("removed_rows"),
        *(
            F.avg(values[sensor]).alias(base_col)
            for sensor, base_col in BASELINE_COLUMNS.items()
        ),
        *(bound.alias(f"{sensor}_ceiling") for sensor, bound in next_bounds.items()),
        F.coalesce(reduce(operator.or_, exceeds_bound), F.lit(False)).alias(
            "unsettled"
        ),
    )
