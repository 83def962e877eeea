"""Binary classification metrics for rows with a ``failure`` label and a ``score``.

Every metric is computed per group of ``keys``, such as the training run. Rows are first aggregated
by distinct score, which avoids pairwise row comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import is_missing, null_to_zero, safe_divide
from millwright.operators.cleaning import filter_binary_labels
from millwright.operators.series import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_summary_window_columns,
)
from millwright.operators.skew import HotKeys, lookup_join
from millwright.schema import LABEL
from millwright.sources.scratch import materialize

# A score above this threshold predicts a failure.
DECISION_THRESHOLD = 0.5

_METRIC_NAMES = ("precision", "recall", "f1")
_QUANTILE_BITS = 9
_QUANTILE_ACCURACY = 10_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a non-missing score."""
    return filter_binary_labels(scores).filter(~is_missing("score"))


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates. Null predictions are not counted."""
    is_failure = F.col(LABEL) == 1
    return _weighted_confusion_counts(
        predicted, is_failure.cast("int"), (~is_failure).cast("int")
    )


def label_metrics(label: int) -> dict[str, Column]:
    """Compute precision, recall, F1 and support for one label from a row of confusion counts."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }


def row_count() -> Column:
    """Return the total row count as the sum of the four confusion counts."""
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def accuracy() -> Column:
    """Compute the fraction of correct predictions from a row of confusion counts."""
    return safe_divide(F.col("tp") + F.col("tn"), row_count())


def build_report_rows(
    confusion_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Expand each row of confusion counts into a report, keeping ``passthrough_cols``.

    A report has one row per actual or predicted label, plus macro and weighted average rows.
    """
    metrics = {label: label_metrics(label) for label in (0, 1)}
    is_present = {0: F.col("tp") < row_count(), 1: F.col("tn") < row_count()}

    def build_row(name: str, values: dict[str, Column]) -> Column:
        return F.struct(
            F.lit(name).alias("label"), *(v.alias(k) for k, v in values.items())
        )

    def average_metrics(weight_0: Column, weight_1: Column) -> dict[str, Column]:
        sums = {
            m: metrics[0][m] * weight_0 + metrics[1][m] * weight_1
            for m in _METRIC_NAMES
        }
        means = {
            name: safe_divide(total, weight_0 + weight_1)
            for name, total in sums.items()
        }
        return {**means, "support": row_count()}

    report_rows = F.array(
        *(
            F.when(is_present[label], build_row(str(label), metrics[label]))
            for label in (0, 1)
        ),
        build_row(
            "macro avg",
            average_metrics(is_present[0].cast("int"), is_present[1].cast("int")),
        ),
        build_row(
            "weighted avg",
            average_metrics(metrics[0]["support"], metrics[1]["support"]),
        ),
    )
    report_df = confusion_df.select(
        *passthrough_cols, F.inline(report_rows), accuracy().alias("accuracy")
    )
    return report_df.filter(F.isnotnull("label"))


def classification_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-label precision, recall, F1 and support, plus averages and accuracy. 0/0 is 0."""
    counts = confusion_counts(F.col("score") > DECISION_THRESHOLD)
    return build_report_rows(
        filter_valid_scores(scores).groupBy(*keys).agg(*counts), keys
    )


def evaluate_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the label counts, confusion counts and exact ``roc_auc`` for each group.

    Tied pairs count as 0.5. The AUC is null unless both labels are present.
    """
    valid_df = filter_valid_scores(scores)
    counts = _weighted_confusion_counts(
        F.col("score") > DECISION_THRESHOLD, F.col("ones"), F.col("zeros")
    )
    return _compute_roc_auc(valid_df, keys, HotKeys.measure(valid_df, keys), *counts)


def approximate_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute label counts and a ``roc_auc`` within 0.002 of exact, without sorting the rows.

    Scores are binned at 511 quantiles of the positive-class scores, and each cut point gets its
    own bin. Only pairs within the same open interval can be miscounted, by 0.5 each. Such a bin
    holds at most 1/512 of the positives plus twice the sketch's rank error, so the AUC error is
    below 0.0011.
    """
    valid_df = filter_valid_scores(scores).select(*keys, LABEL, "score")
    num_bins = 2**_QUANTILE_BITS
    quantile_levels = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    cut_points_df = (
        valid_df.filter(F.col(LABEL) == 1)
        .groupBy(*keys)
        .agg(
            F.percentile_approx("score", quantile_levels, _QUANTILE_ACCURACY).alias(
                "cuts"
            )
        )
    )
    binned_df = lookup_join(valid_df, materialize(cut_points_df), keys).withColumn(
        "below", F.lit(0)
    )
    cuts_below, score = F.col("below"), F.col("score")
    for step in (2**bit for bit in reversed(range(_QUANTILE_BITS))):
        binned_df = binned_df.withColumn(
            "below",
            F.when(
                F.get("cuts", cuts_below + step - 1) < score, cuts_below + step
            ).otherwise(cuts_below),
        )
    is_cut_point = F.get("cuts", cuts_below).eqNullSafe(score).cast("int")
    return _compute_roc_auc(
        binned_df.withColumn("score", 2 * cuts_below + is_cut_point),
        keys,
        HotKeys(keys),
    )


def threshold_sweep(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves, with each distinct score as an inclusive threshold."""
    return _alarm_counts(scores, keys).select(*keys, "threshold", *_alarm_rates())


def best_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``threshold_sweep`` row with the best ``f1`` (fewest alarms on ties)."""
    counts_df = _alarm_counts(scores, keys)
    total_alarms = F.col("true_alarms") + F.col("false_alarms")
    f1 = safe_divide(
        2 * F.col("true_alarms"), total_alarms + F.col("ones_in_all")
    ).alias("f1")
    best = F.max(F.struct(f1, "threshold", *_alarm_rates())).alias("best")
    return (
        counts_df.filter(F.col("ones_in_all") > 0)
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "best.*")
    )


def calibration_curve(
    scores: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed failure rate per equal-width score bin, numbered from 1.

    Balanced class weights inflate scores, so check calibration before using them as probabilities.
    """
    score_bin = (
        F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1)) + 1
    ).alias("band")
    return (
        filter_valid_scores(scores)
        .groupBy(*keys, score_bin)
        .agg(
            F.count("*").alias("readings"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("failure_rate"),
        )
    )


def _alarm_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_df = filter_valid_scores(scores)
    window_aggs = {
        f"{name}_{suffix}": WindowAggregate("sum", F.col(name), frame)
        for name in ("ones", "zeros")
        for suffix, frame in (("below", PRECEDING_FRAME), ("in_all", UNBOUNDED_FRAME))
    }
    cumulative_df = with_summary_window_columns(
        _count_labels_by_score(valid_df, keys),
        HotKeys.measure(valid_df, keys),
        ["score"],
        window_aggs,
    )
    return cumulative_df.withColumns(
        {
            "threshold": F.col("score"),
            "true_alarms": F.col("ones_in_all") - null_to_zero("ones_below"),
            "false_alarms": F.col("zeros_in_all") - null_to_zero("zeros_below"),
        }
    )


def _alarm_rates() -> list[Column]:
    true_alarms = F.col("true_alarms")
    false_alarms = F.col("false_alarms")
    return [
        true_alarms,
        false_alarms,
        (true_alarms / (true_alarms + false_alarms)).alias("precision"),
        F.try_divide(true_alarms, "ones_in_all").alias("recall"),
        F.try_divide(false_alarms, "zeros_in_all").alias("false_alarm_rate"),
    ]


def _weighted_confusion_counts(
    predicted: Column, positives: Column, negatives: Column
) -> list[Column]:
    cells = {
        "tp": F.when(predicted, positives),
        "fp": F.when(predicted, negatives),
        "fn": F.when(~predicted, positives),
        "tn": F.when(~predicted, negatives),
    }
    return [null_to_zero(F.sum(cell)).alias(name) for name, cell in cells.items()]


def _count_labels_by_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("ones"),
        F.count_if(F.col(LABEL) == 0).alias("zeros"),
    )


def _compute_roc_auc(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, *extra_aggs: Column
) -> DataFrame:
    window_aggs = {
        "zeros_below": WindowAggregate("sum", F.col("zeros"), PRECEDING_FRAME)
    }
    u_statistic = F.sum(
        F.col("ones") * (null_to_zero("zeros_below") + F.col("zeros") / 2)
    )
    total_pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return (
        with_summary_window_columns(
            _count_labels_by_score(df, keys), hot_keys, ["score"], window_aggs
        )
        .groupBy(*keys)
        .agg(
            F.sum("ones").alias("positives"),
            F.sum("zeros").alias("negatives"),
            *extra_aggs,
            F.try_divide(u_statistic, total_pairs).alias("roc_auc"),
        )
    )
