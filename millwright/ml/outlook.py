"""Evaluation of how the model generalizes to future time periods and unseen machines."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import MICROS_PER_HOUR, floor_divide, utc_day
from millwright.ml.forest import (
    DEFAULT_FOREST,
    MIN_ROWS_PER_LABEL,
    FailureModel,
    ForestSettings,
    prepare_deck,
)
from millwright.ml.metrics import evaluate_scores
from millwright.ml.split import InsufficientLabelsError
from millwright.operators.cleaning import filter_binary_labels, count_failures
from millwright.operators.features import compute_machine_features
from millwright.operators.series import with_window_columns, row_position
from millwright.operators.skew import lookup_join
from millwright.schema import LABEL
from millwright.sources.literals import create_small_df
from millwright.sources.scratch import materialize, scratch_scope

HORIZON_HOURS = 3
DEFAULT_SWEEP_HORIZONS = (1, 3, 12)
TEST_DAYS = 3

_SWEEP_SCHEMA = "horizon_hours double, train_rows long, test_rows long, failures_ahead long, roc_auc double"


def with_future_failure_label(
    rows: DataFrame, readings: DataFrame, hours: float
) -> DataFrame:
    """Add ``target``: 1 if the machine fails within ``hours`` strictly after the row, else 0.

    Time is bucketed into periods of that length, so only the last failure in a row's period and
    the first in the next one matter. This avoids sorting or collecting each machine's time series.
    """
    horizon_micros = round(hours * MICROS_PER_HOUR)
    event_micros = F.unix_micros("timestamp")
    period = floor_divide(event_micros, horizon_micros)
    is_same_period = F.col("ahead") == 0
    failures_df = (
        readings.filter(F.col(LABEL) == 1)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("machine_id", (period - F.col("ahead")).alias("period"))
        .agg(
            F.max(F.when(is_same_period, event_micros)).alias("last"),
            F.min(F.when(~is_same_period, event_micros)).alias("next"),
        )
    )
    bucketed_df = rows.withColumn("period", period)
    joined_df = lookup_join(
        bucketed_df, materialize(failures_df), ["machine_id", "period"]
    )
    fails_in_horizon = (
        (F.col("last") > event_micros)
        | (F.col("next") <= event_micros + horizon_micros)
    ).eqNullSafe(True)
    return joined_df.select(
        *rows.columns, fails_in_horizon.cast("bigint").alias("target")
    )


def failure_forecast(
    readings: DataFrame,
    horizon_hours: float = HORIZON_HOURS,
    test_days: int = TEST_DAYS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Predict failure within the horizon for each reading in the last ``test_days`` UTC days.

    Readings whose horizon extends past the latest reading are excluded: their outcome is unknown.
    Training data ends one horizon before the first test day to prevent target leakage.
    ``probability`` and ``roc_auc`` are null if either class has fewer than two training rows.
    """
    return _forecast(
        compute_machine_features(readings), readings, horizon_hours, test_days, settings
    )


def horizon_sweep(
    readings: DataFrame,
    horizons: Sequence[float] = DEFAULT_SWEEP_HORIZONS,
    test_days: int = TEST_DAYS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return the row counts and ROC AUC of ``failure_forecast`` for each horizon, in hours.

    ``failures_ahead`` counts the test rows followed by a failure within the horizon. ``train_rows``
    is null if the test set is empty. Features are computed once and reused for all horizons.
    """
    agg_exprs = (
        F.max("train_rows"),
        F.count("*"),
        F.count_if(F.col("target") == 1),
        F.max("roc_auc"),
    )
    summaries = []
    with scratch_scope():
        features = materialize(compute_machine_features(readings))
        for hours in horizons:
            with scratch_scope():
                forecast_df = _forecast(features, readings, hours, test_days, settings)
                summaries.append((float(hours), *forecast_df.agg(*agg_exprs).first()))
    return create_small_df(readings.sparkSession, summaries, _SWEEP_SCHEMA)


def _forecast(
    features: DataFrame,
    readings: DataFrame,
    horizon_hours: float,
    test_days: int,
    settings: ForestSettings,
) -> DataFrame:
    horizon_micros = round(horizon_hours * MICROS_PER_HOUR)
    event_micros = F.unix_micros("timestamp")
    latest_micros = readings.agg(F.max(event_micros)).first()[0]
    known_outcome_df = features.filter(
        event_micros + horizon_micros <= F.lit(latest_micros)
    )
    targets_df = with_future_failure_label(known_outcome_df, readings, horizon_hours)
    labeled_df = materialize(targets_df.drop(LABEL).withColumnRenamed("target", LABEL))
    days_df = labeled_df.select(utc_day("timestamp").alias("day")).distinct()
    first_test_day = (
        days_df.orderBy(F.desc("day")).limit(test_days).agg(F.min("day")).first()[0]
    )
    test_start = F.unix_date(F.lit(first_test_day).cast("date")).cast("bigint") * (
        24 * MICROS_PER_HOUR
    )
    train_df = labeled_df.filter(event_micros + horizon_micros < test_start)
    test_df = labeled_df.filter(event_micros >= test_start)
    try:
        scored_df = _train_model(train_df, settings).score(test_df)
        scored_df = materialize(
            scored_df.select("machine_id", "timestamp", LABEL, "probability")
        )
    except InsufficientLabelsError:
        scored_df = test_df.withColumn("probability", F.lit(None).cast("double"))
    return scored_df.select(
        "machine_id",
        "timestamp",
        F.col(LABEL).alias("target"),
        "probability",
        F.lit(train_df.count()).cast("bigint").alias("train_rows"),
        F.lit(_compute_pooled_auc(scored_df)).cast("double").alias("roc_auc"),
    )


def evaluate_unseen_machines(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Hold out a fraction of the machines (rounded up) and evaluate a forest trained on the rest.

    Returns one row per machine with labeled data. Confusion counts and AUCs are null for machines
    in the training set.
    """
    labeled_df = filter_binary_labels(features)
    count_exprs = F.count("*").alias("readings"), count_failures().alias("failures")
    machine_hash = F.xxhash64(F.lit(settings.seed), "machine_id")
    machines_df = materialize(
        labeled_df.groupBy("machine_id")
        .agg(*count_exprs)
        .withColumn("lot", machine_hash)
    )
    ranked_df = with_window_columns(
        machines_df, [], ["lot", "machine_id"], {"place": row_position()}
    )
    is_holdout = F.col("place") <= math.ceil(
        machines_df.count() * settings.holdout_share
    )
    holdout_ids_df = materialize(ranked_df.filter(is_holdout).select("machine_id"))
    model = _train_model(
        lookup_join(labeled_df, holdout_ids_df, ["machine_id"], "left_anti"), settings
    )
    scored_df = model.score(
        lookup_join(labeled_df, holdout_ids_df, ["machine_id"], "left_semi")
    )
    holdout_scores_df = materialize(
        scored_df.select("machine_id", LABEL, "probability")
    )
    metrics_df = evaluate_scores(
        holdout_scores_df.withColumnRenamed("probability", "score"), ["machine_id"]
    )
    return ranked_df.join(metrics_df, "machine_id", "left").select(
        "machine_id",
        F.when(is_holdout, "holdout").otherwise("train").alias("split"),
        *("readings", "failures", "tp", "fp", "fn", "tn", "roc_auc"),
        F.when(is_holdout, F.lit(_compute_pooled_auc(holdout_scores_df)))
        .cast("double")
        .alias("pooled_auc"),
    )


def _train_model(rows: DataFrame, settings: ForestSettings) -> FailureModel:
    with scratch_scope():
        dataset = prepare_deck(rows, settings.seed, MIN_ROWS_PER_LABEL)
        return FailureModel.fit(dataset.rows, settings)


def _compute_pooled_auc(scored_df: DataFrame) -> float | None:
    pooled_df = scored_df.select(
        F.lit("all").alias("pool"), LABEL, F.col("probability").alias("score")
    )
    summary = evaluate_scores(pooled_df, ["pool"]).first()
    return summary and summary.roc_auc
