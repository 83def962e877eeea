"""Feature standardization to zero mean and unit variance.

Spark ML's ``StandardScaler`` divides by the sample standard deviation and maps a constant feature
to zero even for unseen values. This scaler uses the population standard deviation and only centres
a constant feature, so the signal is preserved when a stuck sensor starts varying again.
"""

from collections.abc import Mapping

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from millwright.ml.profile import compute_feature_moments
from millwright.schema import MODEL_FEATURES

SCALED_COLUMNS = {name: f"scaled_{name}" for name in MODEL_FEATURES}


def compute_scaler_stats(train_df: DataFrame) -> DataFrame:
    """Return the mean to subtract and the scale to divide by for each feature."""
    return compute_feature_moments(train_df).withColumnRenamed("rows", "train_rows")


def fit_scaler(train_df: DataFrame) -> SQLTransformer:
    """Fit a scaler stage to the training data."""
    stats = compute_scaler_stats(train_df).collect()
    return build_scaler_stage({row.feature: (row.mean, row.scale) for row in stats})


def build_scaler_stage(
    feature_stats: Mapping[str, tuple[float | None, float | None]],
) -> SQLTransformer:
    """Build a pipeline stage that adds ``SCALED_COLUMNS``, given each feature's mean and scale."""
    scaled_exprs = ", ".join(
        f"({name} - {_to_sql_double(mean)}) / {_to_sql_double(scale)} AS {SCALED_COLUMNS[name]}"
        for name, (mean, scale) in feature_stats.items()
    )
    return SQLTransformer(statement=f"SELECT *, {scaled_exprs} FROM __THIS__")


def standardize(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Replace the features of ``df`` with values standardized by the statistics of ``train_df``."""
    scaled_df = fit_scaler(train_df).transform(df)
    return scaled_df.select(
        *(scaled_df[SCALED_COLUMNS.get(name, name)].alias(name) for name in df.columns)
    )


def _to_sql_double(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{value!r}' AS DOUBLE)"
