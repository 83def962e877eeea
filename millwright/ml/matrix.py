"""Conversion of feature tables to model input, with validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import is_finite
from millwright.operators.cleaning import drop_unlabeled
from millwright.schema import LABEL, MODEL_FEATURES


class InvalidFeaturesError(ValueError):
    """Raised when labeled rows have null, NaN or infinite features."""


def with_model_features(df: DataFrame) -> DataFrame:
    """Cast model features to double and add missing columns as zeros. Nulls are preserved."""
    return df.withColumns(
        {
            name: F.col(name).cast("double") if name in df.columns else F.lit(0.0)
            for name in MODEL_FEATURES
        }
    )


def training_matrix(df: DataFrame) -> DataFrame:
    """Select the model features, in their fixed order, and the label from the labeled rows."""
    return with_model_features(drop_unlabeled(df)).select(
        *MODEL_FEATURES, F.col(LABEL).cast("bigint")
    )


def require_finite(df: DataFrame) -> None:
    """Raise ``InvalidFeaturesError`` if any model feature is null, NaN or infinite in any row."""
    counts_df = df.agg(
        *(F.count_if(~is_finite(name)).alias(name) for name in MODEL_FEATURES)
    )
    if invalid_counts := {
        name: count for name, count in counts_df.first().asDict().items() if count
    }:
        raise InvalidFeaturesError(
            f"Rows with null, NaN or infinite features: {invalid_counts}"
        )
