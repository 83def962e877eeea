"""Per-sensor attribution of alarms, to show technicians which sensor triggered each one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.ml.forest import FailureModel
from millwright.ml.matrix import with_model_features
from millwright.schema import (
    MODEL_FEATURES,
    ROLLING_PREFIXES,
    SENSORS,
    rolling_column_name,
)
from millwright.settings import MAX_SORT_ROWS

# Maps each feature to the sensor it is derived from.
FEATURE_TO_SENSOR = {sensor: sensor for sensor in SENSORS} | {
    rolling_column_name(sensor, statistic): sensor
    for sensor in ROLLING_PREFIXES
    for statistic in ("mean", "std")
}
# At this sample size, the true median almost certainly lies between these two sample quantiles.
_SAMPLE_ROWS = 100_000
_BAND = [0.49, 0.51]
_BAND_STEPS = 2_000


def approximate_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the approximate median of each column, or None if it has no non-null values.

    Quantile sketches are slow, so for large tables only values in a band around the sample median
    are sketched and the rest are just counted. If the median falls outside the band, this falls
    back to sketching the whole column.
    """
    medians, total_rows = {}, rows.count()
    if total_rows > MAX_SORT_ROWS.of(rows.sparkSession):
        sample_df = rows.sample(min(1.0, _SAMPLE_ROWS / total_rows), seed=0)
        bands = sample_df.agg(
            *(F.percentile_approx(name, _BAND) for name in columns)
        ).first()
        summaries = rows.agg(*map(_band_summary, columns, bands)).first()
        for name, (count, num_below, num_in_band, quantiles) in zip(
            columns, summaries, strict=True
        ):
            if num_below < count / 2 <= num_below + num_in_band:
                medians[name] = quantiles[
                    round((count / 2 - num_below) / num_in_band * _BAND_STEPS)
                ]
    if remaining_cols := [name for name in columns if name not in medians]:
        median_exprs = (
            F.percentile_approx(name, 0.5).alias(name) for name in remaining_cols
        )
        medians |= rows.agg(*median_exprs).first().asDict()
    return medians


def _band_summary(name: str, band: Sequence[float] | None) -> Column:
    value, (low, high) = F.col(name), band or (0.0, 0.0)
    in_band_value = F.when(value.between(low, high), value)
    quantile_levels = F.expr(
        f"array({', '.join(f'{n / _BAND_STEPS}D' for n in range(_BAND_STEPS + 1))})"
    )
    counts = F.count(value), F.count_if(value < low), F.count(in_band_value)
    return F.struct(*counts, F.percentile_approx(in_band_value, quantile_levels))


def explain_alarms(features: DataFrame, model: FailureModel) -> DataFrame:
    """Compute the contribution of each ``sensor`` to each row predicted as a failure.

    The row is rescored with the sensor's ``value`` and rolling statistics replaced by the table's
    approximate medians. ``contribution`` is the resulting drop in probability. Sensors can carry
    redundant information, so contributions are not necessarily additive. Duplicate rows are each
    explained, and the result is empty if there are no alarms. ``features`` is scanned several
    times but never shuffled.
    """
    input_df = with_model_features(features).select(
        "machine_id", "timestamp", *MODEL_FEATURES
    )
    medians = approximate_medians(input_df, MODEL_FEATURES)
    median_literals = {
        name: F.lit(median).cast("double") for name, median in medians.items()
    }
    sensor_structs = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.col(sensor).alias("value"),
            median_literals[sensor].alias("typical_value"),
        )
        for sensor in SENSORS
    ]
    # inline() drops the non-alarm rows. With a filter, Spark would score each alarm a second time.
    exploded_sensors = F.inline(
        F.when(F.col("prediction") == 1, F.array(*sensor_structs))
    )
    alarm_probability = F.col("probability").alias("alarm")
    per_sensor_df = model.score(input_df).select(
        *input_df.columns, alarm_probability, exploded_sensors
    )
    ablated_cols = {
        name: F.when(F.col("sensor") == sensor, median_literals[name]).otherwise(
            F.col(name)
        )
        for name, sensor in FEATURE_TO_SENSOR.items()
    }
    return model.score(per_sensor_df.withColumns(ablated_cols)).select(
        "machine_id",
        "timestamp",
        F.col("alarm").alias("probability"),
        "sensor",
        "value",
        "typical_value",
        (F.col("alarm") - F.col("probability")).alias("contribution"),
    )
