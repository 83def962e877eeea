"""Model experiments that train random forests for analysis without saving them."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.times import utc_day
from millwright.ml.forest import (
    DEFAULT_FOREST,
    MIN_ROWS_PER_LABEL,
    FailureModel,
    ForestSettings,
    fit_with_holdout,
    prepare_deck,
    prepare_training_set,
)
from millwright.ml.metrics import label_metrics, evaluate_scores, row_count
from millwright.operators.cleaning import filter_binary_labels, count_failures
from millwright.operators.rule import DEFAULT_RULE, ExcursionRule, apply_rule
from millwright.operators.series import UNBOUNDED_FRAME
from millwright.schema import LABEL, MODEL_FEATURES
from millwright.sources.literals import create_small_df
from millwright.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

# Number of forests trained concurrently. A single fit leaves the cluster idle between tree levels.
PARALLEL_FITS = 3
# Enough bins to place candidate split thresholds within the top 1% of a feature's values.
FINE_BINNED_FOREST = ForestSettings(max_bins=256)


def feature_importance(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Rank the features by random forest importance, breaking ties by name."""
    with scratch_scope():
        importances = fit_with_holdout(features, settings).model.importances()
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_df(
        features.sparkSession,
        ((name, importances[name], rank) for rank, name in enumerate(ranking, start=1)),
        "feature string, importance double, place int",
    )


def split_thresholds(
    features: DataFrame, settings: ForestSettings = FINE_BINNED_FOREST
) -> DataFrame:
    """Count each feature's split thresholds and the rows and failures above the highest one.

    The forest cannot distinguish between values above that threshold. The last three columns are
    null for a feature that is never used in a split.
    """
    with scratch_scope():
        thresholds = fit_with_holdout(features, settings).model.split_thresholds()

    def summarize_feature(name: str) -> Column:
        max_threshold = F.lit(max(thresholds[name], default=None)).cast("double")
        is_above = F.col(name) > max_threshold
        is_used = max_threshold.isNotNull()
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("readings"),
            F.max(name).alias("max_value"),
            F.lit(len(thresholds[name])).cast("bigint").alias("thresholds"),
            max_threshold.alias("top_threshold"),
            F.when(is_used, F.count_if(is_above)).alias("rows_above"),
            F.when(is_used, F.count_if(is_above & (F.col(LABEL) == 1))).alias(
                "failures_above"
            ),
        )

    summary_df = filter_binary_labels(features).agg(
        F.array(*map(summarize_feature, MODEL_FEATURES)).alias("features")
    )
    return summary_df.select(F.inline("features"))


def compare_forest_to_rule(
    features: DataFrame,
    baselines: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    rule: ExcursionRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare the forest and baseline rule on one holdout, using only rows the rule can score."""
    eligible_df = apply_rule(features, baselines, rule).filter(F.isnotnull("excursion"))
    fit = fit_with_holdout(
        eligible_df.select(*features.columns, "excursion"), settings, ["excursion"]
    )
    scores_df = fit.holdout.select(
        LABEL,
        F.col("probability").alias("forest"),
        F.col("excursion").cast("double").alias("rule"),
    )
    unpivoted_df = materialize(scores_df).unpivot(
        LABEL, ["forest", "rule"], "scorer", "score"
    )
    return evaluate_scores(unpivoted_df, ["scorer"]).select(
        "scorer",
        row_count().alias("holdout_rows"),
        F.col("positives").alias("holdout_failures"),
        *(label_metrics(1)[name].alias(name) for name in ("precision", "recall")),
        "roc_auc",
    )


def tune_max_depth(
    features: DataFrame,
    depths: Sequence[int] = (4, 7, 10),
    num_folds: int = 3,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Cross-validate each depth on the same stratified folds and flag the best (lowest on ties)."""
    dataset = prepare_deck(features, settings.seed, min_rows_per_label=num_folds)
    trials = [
        _Trial(
            {"fold": fold},
            train=dataset.fold(num_folds) != fold,
            test=dataset.fold(num_folds) == fold,
        )
        for fold in range(1, num_folds + 1)
    ]
    # Sum in a fixed order so that equal AUCs produce exactly equal means.
    depth_window = (
        Window.partitionBy("max_depth").orderBy("roc_auc").rowsBetween(*UNBOUNDED_FRAME)
    )
    results_df = materialize(
        _run_trials(dataset.rows, trials, settings, depths).select(
            "max_depth",
            "fold",
            (sum(dataset.counts.values()) - row_count()).alias("train_rows"),
            row_count().alias("test_rows"),
            F.col("positives").alias("test_failures"),
            "roc_auc",
            F.avg("roc_auc").over(depth_window).alias("mean_auc"),
        )
    )
    best_depth_df = (
        results_df.orderBy(F.desc("mean_auc"), "max_depth").select("max_depth").limit(1)
    )
    return results_df.withColumn("chosen", F.col("max_depth") == best_depth_df.scalar())


def daily_backtest(
    features: DataFrame, days: int = 3, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Evaluate each of the last ``days`` UTC days with data, training on all earlier rows.

    A random holdout shares rolling windows with its training rows, whereas this backtest shows how
    daily retraining performs in production. Metrics are null when either label has too few rows.
    """
    dataset = prepare_deck(
        features.filter(F.isnotnull("timestamp")), settings.seed, 0, ["timestamp"]
    )
    day = utc_day("timestamp")
    daily_counts_df = dataset.rows.groupBy(day.alias("day")).agg(
        F.count("*"), count_failures()
    )
    train_rows = sum(dataset.counts.values())
    train_failures = dataset.counts.get(1, 0)
    split_sizes, trials = [], []
    for date, test_rows, test_failures in (
        daily_counts_df.orderBy(F.desc("day")).limit(days).collect()
    ):
        train_rows = train_rows - test_rows
        train_failures = train_failures - test_failures
        split_sizes.append((date, train_rows, train_failures, test_rows, test_failures))
        is_trainable = (
            min(train_failures, train_rows - train_failures) >= MIN_ROWS_PER_LABEL
        )
        if is_trainable and 0 < test_failures < test_rows:
            trials.append(_Trial({"day": date}, day < date, day == date))
    report_df = create_small_df(
        features.sparkSession,
        split_sizes,
        "day date, train_rows long, train_failures long, test_rows long, test_failures long",
    )
    if not trials:
        return report_df.withColumns(
            dict.fromkeys(("roc_auc", "recall"), F.lit(None).cast("double"))
        )
    recall = label_metrics(1)["recall"].alias("recall")
    metrics_df = _run_trials(dataset.rows, trials, settings, [settings.max_depth])
    return report_df.join(metrics_df.select("day", "roc_auc", recall), "day", "left")


class _Trial(NamedTuple):
    labels: Mapping[str, object]
    train: Column
    test: Column


def _run_trials(
    df: DataFrame,
    trials: Sequence[_Trial],
    settings: ForestSettings,
    depths: Sequence[int],
) -> DataFrame:
    """Train and evaluate a forest per trial and depth, preparing each trial's training set once."""
    spark = df.sparkSession
    scratch_folder = create_scratch_folder(spark)

    def run_trial(trial_index: int, trial: _Trial) -> DataFrame:
        with prepare_training_set(df.filter(trial.train), settings) as training_set:
            models = [
                FailureModel.grow(training_set, replace(settings, max_depth=d))
                for d in depths
            ]
        key_cols = [F.lit(value).alias(name) for name, value in trial.labels.items()]
        score_dfs = (
            model.score(df.filter(trial.test)).select(
                *key_cols,
                F.lit(depth).alias("max_depth"),
                LABEL,
                F.col("probability").alias("score"),
            )
            for depth, model in zip(depths, models, strict=True)
        )
        return write_and_read(
            reduce(DataFrame.union, score_dfs), scratch_folder / f"trial-{trial_index}"
        )

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        # Wrap the target once per trial so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), trial_index, trial)
            for trial_index, trial in enumerate(trials)
        ]
        scores_df = reduce(
            DataFrame.unionByName, (future.result() for future in futures)
        )
    return evaluate_scores(scores_df, [*trials[0].labels, "max_depth"])
