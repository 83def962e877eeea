"""Distribution statistics for the model's features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import null_to_zero
from millwright.operators.cleaning import filter_binary_labels
from millwright.schema import LABEL, MODEL_FEATURES
from millwright.sources.literals import create_small_df

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_feature_moments(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, mean, population standard deviation and scale per group and feature.

    The scale is the standard deviation, or 1 for a constant feature. Constant features are detected
    by comparing min and max, because merging partial variances can leave a small rounding error.
    """

    def build_moments_struct(position: int, name: str) -> Column:
        is_constant = (F.min(name) == F.max(name)) | (F.stddev_pop(name) == 0)
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(position).alias("position"),
            F.count("*").alias("rows"),
            F.when(is_constant, F.min(name)).otherwise(F.avg(name)).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_pop(name)).alias("std"),
            F.when(is_constant, 1.0).otherwise(F.stddev_pop(name)).alias("scale"),
        )

    feature_stats = F.array(
        *(
            build_moments_struct(position, name)
            for position, name in enumerate(MODEL_FEATURES)
        )
    )
    return (
        df.groupBy(*keys)
        .agg(feature_stats.alias("features"))
        .select(*keys, F.inline("features"))
    )


def compute_feature_drift(df: DataFrame) -> DataFrame:
    """Compute each feature's mean shift between ``pending`` rows and rows already trained on.

    ``shift`` is measured in standard deviations of the rows already trained on.
    """

    def covered_stat(name: str) -> Column:
        return F.max(F.when(~F.col("pending"), F.col(name)))

    def pending_stat(name: str) -> Column:
        return F.max(F.when(F.col("pending"), F.col(name)))

    feature_names_df = create_small_df(
        df.sparkSession, ([name] for name in MODEL_FEATURES), "feature string"
    )
    return (
        compute_feature_moments(df, ["pending"])
        .unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            null_to_zero(covered_stat("rows")).alias("covered_rows"),
            null_to_zero(pending_stat("rows")).alias("pending_rows"),
            covered_stat("mean").alias("covered_mean"),
            covered_stat("std").alias("covered_std"),
            pending_stat("mean").alias("pending_mean"),
            (
                (pending_stat("mean") - covered_stat("mean")) / covered_stat("scale")
            ).alias("shift"),
        )
    )


def compute_feature_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate percentiles per label and feature, accurate to within ``rank_error``."""
    quantile_levels = [percentile / 100 for percentile in percentiles]
    quantile_values = F.percentile_approx(
        "value", quantile_levels, round(1 / rank_error)
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "value")
    return (
        filter_binary_labels(df)
        # Group by feature so that no single task has to merge the sketches of all features.
        .unpivot(LABEL, list(MODEL_FEATURES), "feature", "value")
        .groupBy(LABEL, "feature")
        .agg(F.count("*").alias("readings"), quantile_values.alias("value"))
        .select(LABEL, "feature", "readings", F.inline(percentile_pairs))
        .select(LABEL, "feature", "percent", "readings", "value")
    )
