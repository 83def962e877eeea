"""Ordered window functions that stay parallel under key skew.

A plain ``Window.partitionBy(keys)`` sends each group to one task, and is used here for non-hot
groups. Hot groups are range-partitioned into consecutive splits, and the same window runs over each
split. A small split metadata table supplies the context that a split lacks: the aggregates carried
over from the other splits, and an overlap with the last few rows before it.

Fixed boundaries on the first sort column, typically the timestamp, usually give balanced splits
with a single shuffle. Many rows with the same timestamp, null timestamps or large numbers of
duplicates require partitioning on the full sort order, which materializes and shuffles twice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from millwright.operators.skew import HotKeys, compute_split_count, make_salt
from millwright.sources.scratch import materialize

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33
# Shared range boundaries split every hot group, so cap the size of the broadcast split metadata.
_MAX_SPLITS = 1_000_000
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


class WindowAggregate(NamedTuple):
    """An aggregate whose frame starts at the group's first row; null if the frame has no values."""

    kind: Literal["sum", "min", "max"]
    value: Column
    frame: tuple[int, int] = CUMULATIVE_FRAME


class TrailingWindow(NamedTuple):
    """Window columns that depend on at most ``rows_back`` preceding rows."""

    rows_back: int
    columns: Callable[[WindowSpec], Mapping[str, Column]]


def row_position() -> WindowAggregate:
    """Return an aggregate for the 1-based row number within a group."""
    return WindowAggregate("sum", F.lit(1))


def lag_columns(*names: str) -> TrailingWindow:
    """Lag each column by one row, as ``previous_<name>``; null on a group's first row."""
    return TrailingWindow(
        1, lambda window: {f"previous_{n}": F.lag(n).over(window) for n in names}
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, WindowAggregate] | None = None,
    trailing: TrailingWindow | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted ascending with nulls last.

    Rows that tie on ``order_by`` must have the same values in the columns that the windows read.
    Without keys, the table is a single group and is always split. Pass ``hot`` to skip hot key
    detection if the hot keys are already known.
    """
    folds = folds or {}
    if not keys:
        return _over_pieces(df, keys, order_by, folds, trailing)
    if hot is None:
        hot = HotKeys.measure(df, keys)
    columns = _build_window_columns(_ascending_window(keys, order_by), folds, trailing)
    if not hot:
        return hot.gather(df).withColumns(columns)
    non_hot_df, hot_df = hot.separate(df)
    window_args = hot_df, keys, order_by, folds, trailing, hot.pieces
    windowed_df = _window_by_fixed_ranges(*window_args)
    return (
        hot.gather(non_hot_df)
        .withColumns(columns)
        .unionByName(_over_pieces(*window_args) if windowed_df is None else windowed_df)
    )


def with_summary_window_columns(
    summary_df: DataFrame,
    source_hot_keys: HotKeys,
    order_by: Sequence[str],
    folds: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Apply ``with_window_columns`` to an expensive aggregate without recomputing it to detect skew.

    A key can only be hot in the summary if it is hot in the source table.
    """
    if source_hot_keys:
        return with_window_columns(
            materialize(summary_df), source_hot_keys.keys, order_by, folds
        )
    return with_window_columns(
        summary_df,
        source_hot_keys.keys,
        order_by,
        folds,
        hot=HotKeys(source_hot_keys.keys),
    )


def get_last_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_rows: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the last ``num_rows`` rows of each group, ranked by ``recency`` (1 is the last row)."""
    if hot is None:
        hot = HotKeys.measure(df, keys)
    if hot:
        non_hot_df, hot_df = hot.separate(df)
        salted_df = hot_df.withColumn("_salt", make_salt(order_by, hot.pieces))
        candidates_df = _take_last_rows(salted_df, [*keys, "_salt"], order_by, num_rows)
        df = non_hot_df.unionByName(candidates_df.drop("_salt", "recency"))
    return _take_last_rows(df, keys, order_by, num_rows)


def _ascending_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))


def _take_last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_rows: int
) -> DataFrame:
    descending_window = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_first, order_by)
    )
    ranked_df = df.withColumn("recency", F.row_number().over(descending_window))
    return ranked_df.filter(F.col("recency") <= num_rows)


def _build_window_columns(
    window: WindowSpec,
    folds: Mapping[str, WindowAggregate],
    trailing: TrailingWindow | None,
) -> dict[str, Column]:
    columns = dict(trailing.columns(window)) if trailing else {}
    for name, agg in folds.items():
        columns[name] = _AGGREGATES[agg.kind](agg.value).over(
            window.rowsBetween(*agg.frame)
        )
    return columns


def _window_by_fixed_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, WindowAggregate],
    trailing: TrailingWindow | None,
    num_ranges: int,
) -> DataFrame | None:
    """Add the window columns in one shuffle, or return None if the first sort column splits poorly."""
    if not isinstance(df.schema[order_by[0]].dataType, NumericType | TimestampType):
        return None
    split_keys = ["_group", "_range"]
    rows_back = trailing.rows_back if trailing else 0
    bucketed_df = _with_quantile_range(df, order_by[0], num_ranges).withColumn(
        "_group", F.struct(*keys)
    )
    group_window = _ascending_window(["_group"], ["_range"])
    next_ranges = F.collect_list("_range").over(
        group_window.rowsBetween(1, max(1, rows_back))
    )
    splits_df = materialize(
        bucketed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("_size"), *_totals(folds))
        .withColumns(
            {
                **_build_window_columns(
                    group_window, _build_carry_aggregates(folds), None
                ),
                "_readers": next_ranges,
            }
        )
        .drop(*folds)
    )
    num_splits, total_rows, max_split_rows = splits_df.agg(
        F.count("*"), F.sum("_size"), F.max("_size")
    ).first()
    if num_splits > _MAX_SPLITS or (
        num_splits and max_split_rows * num_ranges > 1.5 * total_rows
    ):
        return None
    assigned_df = bucketed_df.join(F.broadcast(splits_df), split_keys).withColumn(
        "_own", F.lit(True)
    )
    if rows_back:
        # Spark pushes the limit below this shuffle, so only each split's last rows are shuffled.
        overlap_df = _take_last_rows(
            assigned_df, split_keys, order_by, rows_back
        ).withColumn("_range", F.explode("_readers"))
        assigned_df = assigned_df.unionByName(
            overlap_df.withColumn("_own", F.lit(False)).drop("recency")
        )
    is_original = F.col("_own")
    masked_aggs = {
        name: agg._replace(value=F.when(is_original, agg.value))
        for name, agg in folds.items()
    }
    columns = _build_window_columns(
        _ascending_window(["_range", *keys], order_by), masked_aggs, trailing
    )
    return (
        assigned_df.repartitionById(num_ranges, "_range")
        .withColumns(columns)
        .filter(is_original)
        .withColumns({name: _merge_carry(name, agg) for name, agg in folds.items()})
        .select(*dict.fromkeys([*df.columns, *columns]))
    )


def _with_quantile_range(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Add ``_range``, the value's quantile bucket, by binary search. Nulls go in the last bucket."""
    value = F.col(column).cast("double")
    range_id = F.col("_range")
    probabilities = F.expr(
        f"array({', '.join(f'{n / num_ranges}D' for n in range(1, num_ranges))})"
    )
    quantiles = df.agg(
        F.percentile_approx(value, probabilities, max(10_000, 10 * num_ranges))
    ).first()[0]
    bound_literals = (f"double('{bound}')" for bound in quantiles or ["NaN"])
    bounds = F.expr(f"array({', '.join(bound_literals)})")
    df = df.withColumn("_range", F.when(value.isNull(), num_ranges - 1).otherwise(0))
    for step in (2**bit for bit in reversed(range(num_ranges.bit_length()))):
        is_above = (F.get(bounds, range_id + step - 1) < value).eqNullSafe(True)
        df = df.withColumn("_range", range_id + step * is_above.cast("int"))
    return df


def _over_pieces(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, WindowAggregate],
    trailing: TrailingWindow | None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add the window columns split by split, range-partitioning on the full sort order.

    There is at most one split per range plus one per hot group, which bounds the broadcast size.
    """
    # Row IDs distinguish duplicate rows. Materialize them so they are stable across task retries.
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    if num_ranges is None:
        total_rows = indexed_df.count()
        num_ranges = compute_split_count(df.sparkSession, total_rows, total_rows)
    partitioned_df = _assign_sorted_ranges(indexed_df, keys, order_by, num_ranges)
    rows_back = trailing.rows_back if trailing else 0
    assigned_df = partitioned_df.join(
        F.broadcast(_pieces(partitioned_df, folds, rows_back)), "_range"
    ).filter(F.col("_row").between(F.col("_piece"), F.col("_last_row")))
    if rows_back:
        # Copy each split's last rows to the next ``rows_back`` splits, as each may hold just one row.
        is_overlap = F.col("_row") > F.col("_last_row") - rows_back
        target_splits = F.when(is_overlap, F.col("_piece_and_next")).otherwise(
            F.array("_piece")
        )
        assigned_df = assigned_df.withColumn("_piece", F.explode(target_splits))
    is_original = F.col("_row") >= F.col("_piece")
    masked_aggs = {
        name: agg._replace(value=F.when(is_original, agg.value))
        for name, agg in folds.items()
    }
    columns = _build_window_columns(
        _ascending_window(["_range", "_piece"], ["_row"]), masked_aggs, trailing
    )
    return (
        assigned_df.withColumn("_range", F.shiftright("_piece", _ROW_BITS).cast("int"))
        # Force one task per range. Otherwise AQE would coalesce ranges that compress well.
        .repartitionById(num_ranges, "_range")
        .withColumns(columns)
        .filter(is_original)
        .withColumns({name: _merge_carry(name, agg) for name, agg in folds.items()})
        .select(*dict.fromkeys([*df.columns, *columns]))
    )


def _assign_sorted_ranges(
    indexed_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_ranges: int
) -> DataFrame:
    """Range-partition the rows, add ``_range`` and reassign ``_row`` to increase in sort order.

    Range boundaries are sampled, so the result is materialized to give all consumers the same IDs.
    """
    sort_order = [F.asc_nulls_last(name) for name in (*keys, *order_by)]
    id_columns = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned_df = indexed_df.repartitionByRange(num_ranges, *sort_order, "_row")
    return materialize(
        partitioned_df.sortWithinPartitions(*sort_order).withColumns(id_columns)
    )


def _pieces(
    partitioned_df: DataFrame, folds: Mapping[str, WindowAggregate], rows_back: int
) -> DataFrame:
    """Build split metadata: one row per group and range, with its first row ID and carry values."""
    totals_df = partitioned_df.groupBy("_group", "_range").agg(
        F.min("_row").alias("_piece"),
        F.max("_row").alias("_last_row"),
        *_totals(folds),
    )
    group_window = _ascending_window(["_group"], ["_piece"])
    target_splits = F.collect_list("_piece").over(
        group_window.rowsBetween(0, rows_back)
    )
    columns = {
        **_build_window_columns(group_window, _build_carry_aggregates(folds), None),
        "_piece_and_next": target_splits,
    }
    return totals_df.withColumns(columns).drop("_group", *folds)


def _totals(folds: Mapping[str, WindowAggregate]) -> list[Column]:
    return [_AGGREGATES[agg.kind](agg.value).alias(name) for name, agg in folds.items()]


def _build_carry_aggregates(
    folds: Mapping[str, WindowAggregate],
) -> dict[str, WindowAggregate]:
    """Build window aggregates over the per-split ``_totals`` that give each split's carry values."""
    return {
        f"_carried_{name}": WindowAggregate(
            agg.kind,
            F.col(name),
            UNBOUNDED_FRAME if agg.frame == UNBOUNDED_FRAME else PRECEDING_FRAME,
        )
        for name, agg in folds.items()
    }


def _merge_carry(name: str, agg: WindowAggregate) -> Column:
    carry = F.col(f"_carried_{name}")
    return (
        carry
        if agg.frame == UNBOUNDED_FRAME
        else _MERGE_FUNCTIONS[agg.kind](carry, F.col(name))
    )
