"""Seeded, stratified splits with exact sizes, and balanced class weights."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.cleaning import filter_binary_labels
from millwright.operators.series import with_window_columns, row_position
from millwright.operators.skew import HotKeys
from millwright.schema import LABEL
from millwright.settings import get_shuffle_partitions
from millwright.sources.literals import create_small_df

SEED = 42
HOLDOUT_FRACTION = Fraction(1, 5)
# Spark compares the first sort key without reading the full row, so it needs high cardinality.
_MIN_RANGE_BITS = 12


class InsufficientLabelsError(ValueError):
    """Raised when there are too few failures or normal readings to train on."""


def count_labels(df: DataFrame) -> dict[int, int]:
    """Count the rows labelled 0 and 1. Labels with no rows are omitted."""
    return dict(filter_binary_labels(df).groupBy(LABEL).count().collect())


def validate_label_counts(counts: Mapping[int, int], min_rows: int) -> None:
    """Raise ``InsufficientLabelsError`` unless both labels have at least ``min_rows`` rows."""
    num_normal = counts.get(0, 0)
    num_failures = counts.get(1, 0)
    if min(num_normal, num_failures) < min_rows:
        raise InsufficientLabelsError(
            f"Training needs at least {min_rows} rows of each label, "
            f"but there are {num_normal} normal readings and {num_failures} failures."
        )


def compute_training_sizes(
    counts: Mapping[int, int], holdout_fraction: Fraction = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Return the number of training rows for each label.

    The holdout size is rounded up. The remaining rows are allocated to the labels proportionally
    by the largest remainder method, with ties going to the lower label.
    """
    total = sum(counts.values())
    train_size = total - math.ceil(total * holdout_fraction)
    quotas = {
        label: Fraction(count * train_size, total) for label, count in counts.items()
    }
    unallocated = train_size - sum(map(math.floor, quotas.values()))
    rounded_up = sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))[
        :unallocated
    ]
    return {
        label: math.floor(quota) + (label in rounded_up)
        for label, quota in quotas.items()
    }


def compute_balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return per-label row weights that give every non-empty class the same total weight."""
    nonzero_counts = {label: count for label, count in counts.items() if count}
    total = sum(nonzero_counts.values())
    return {
        label: total / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def compute_class_weights(
    df: DataFrame, holdout_fraction: Fraction = HOLDOUT_FRACTION
) -> DataFrame:
    """Return the train and holdout row counts and the training weight for each label."""
    counts = count_labels(df)
    train_sizes = compute_training_sizes(counts, holdout_fraction)
    weights = compute_balanced_weights(train_sizes)
    return create_small_df(
        df.sparkSession,
        (
            (label, size, counts[label] - size, weights.get(label))
            for label, size in train_sizes.items()
        ),
        f"{LABEL} bigint, train_rows bigint, holdout_rows bigint, weight double",
    )


def map_label_to_value(values: Mapping[int, float]) -> Column:
    """Return a column that maps each row's label to its entry in ``values``."""
    return F.when(F.col(LABEL) == 1, values.get(1)).otherwise(values.get(0))


@dataclass(frozen=True)
class Deck:
    """Labelled rows in a seeded random order, where ``draw`` is the 1-based row number per label.

    Rows are assigned to splits by that row number. This makes the split sizes exact and
    distributes duplicate rows, which are adjacent in the order, evenly across the splits.
    """

    rows: DataFrame
    counts: Mapping[int, int]
    flagged: int = 0

    @classmethod
    def shuffle(
        cls,
        df: DataFrame,
        seed: int = SEED,
        flag: Column | bool = False,
        columns: Sequence[str] | None = None,
    ) -> "Deck":
        """Order the rows labelled 0 or 1 by a hash of their values, regardless of input order.

        The labels are heavily skewed, so rows are ranked within hash-range buckets and then offset
        by the sizes of the preceding buckets. The bucket count scales with the shuffle partitions,
        which bounds the offset table and does not affect the order. The pass that counts the rows
        also counts those matching ``flag``, stored as ``flagged``.

        All columns are hashed, but if ``columns`` is given, only those are shuffled and returned.
        They must include the label.
        """
        spark = df.sparkSession
        columns = columns or df.columns
        range_bits = max(
            _MIN_RANGE_BITS, (2 * get_shuffle_partitions(spark)).bit_length()
        )
        hashed_df = (
            filter_binary_labels(df)
            .select(*columns, F.xxhash64(F.lit(seed), *df.columns).alias("_hash"))
            .withColumn("_pile", F.shiftright("_hash", 64 - range_bits))
        )
        bucket_keys = ["_pile", LABEL]
        sizes_df = hashed_df.groupBy(*bucket_keys).agg(
            F.count_if(F.lit(flag)), F.xxhash64(*bucket_keys), F.count("*")
        )
        buckets = sorted(sizes_df.collect())
        counts, offsets = Counter(), []
        for hash_range, label, *_, size in buckets:
            offsets.append((hash_range, int(label), counts[label]))
            counts[int(label)] += size
        hot_keys = HotKeys.among(
            spark, bucket_keys, {key: size for *_, key, size in buckets}, counts.total()
        )
        ranked_df = with_window_columns(
            hashed_df,
            bucket_keys,
            ["_hash", *columns],
            {"_rank": row_position()},
            hot=hot_keys,
        )
        offsets_df = create_small_df(
            spark, offsets, f"_pile bigint, {LABEL} bigint, _earlier bigint"
        )
        row_number = (F.col("_earlier") + F.col("_rank")).alias("draw")
        numbered_df = ranked_df.join(F.broadcast(offsets_df), bucket_keys).select(
            *columns, row_number
        )
        return cls(numbered_df, counts, sum(flagged for _, _, flagged, *_ in buckets))

    def is_holdout(self, holdout_fraction: Fraction = HOLDOUT_FRACTION) -> Column:
        """Return a boolean column that selects evenly spaced rows for the holdout set.

        Each label gets exactly the number of rows left over by ``compute_training_sizes``.
        """
        train_sizes = compute_training_sizes(self.counts, holdout_fraction)
        holdout_size = map_label_to_value(
            {label: count - train_sizes[label] for label, count in self.counts.items()}
        )
        product_overflows = max(self.counts.values(), default=0) ** 2 >= 2**63
        row_number = F.col("draw").cast(
            "decimal(18,0)" if product_overflows else "bigint"
        )
        return (
            row_number * holdout_size % map_label_to_value(self.counts) < holdout_size
        )

    @staticmethod
    def fold(num_folds: int) -> Column:
        """Return each row's 1-based fold number. Each label's remainder goes to the lower folds."""
        return ((F.col("draw") - 1) % num_folds + 1).cast("int")


def stratified_split(
    df: DataFrame, holdout_fraction: Fraction = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the rows labelled 0 or 1 with a ``split`` column of 'train' or 'holdout'."""
    shuffled = Deck.shuffle(df, seed)
    split_col = F.when(shuffled.is_holdout(holdout_fraction), "holdout").otherwise(
        "train"
    )
    return shuffled.rows.select(*df.columns, split_col.alias("split"))
