"""Queries that evaluate past training runs from their logged holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from millwright.ml import metrics
from millwright.operators.cleaning import drop_null_machine_ids
from millwright.sources import plant

VALID_SCORES_SQL = """
SELECT *, (score > 0.5)::INT AS prediction
FROM holdout_scores WHERE failure IN (0, 1) AND NOT isnan(score)"""

CLASSIFICATION_REPORT_SQL = f"""
WITH per_label AS (
    SELECT run_id, label, count(*) FILTER (failure = label AND prediction = label) AS hits,
           count(*) FILTER (prediction = label) AS calls,
           count(*) FILTER (failure = label) AS support,
           hits / greatest(calls, 1) AS precision, hits / greatest(support, 1) AS recall,
           if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1,
           avg((failure = prediction)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({VALID_SCORES_SQL}))
    GROUP BY run_id, label HAVING calls + support > 0)
SELECT run_id, label::VARCHAR AS label, precision, recall, f1, support, accuracy FROM per_label
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM per_label GROUP BY run_id, accuracy
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM per_label GROUP BY run_id, accuracy"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-label precision, recall, F1 and support, plus averages and accuracy."""
    return metrics.classification_report(
        plant.holdout_scores(spark, data_dir), ["run_id"]
    )


# ROC AUC via the Mann-Whitney U statistic. Expects a ``mid_rank`` column in which tied scores
# share their average rank.
_AUC_EXPR_SQL = """
    (sum(mid_rank * failure) - sum(failure) * (sum(failure) + 1) / 2)
    / nullif(sum(failure) * sum(1 - failure), 0)"""

ROC_AUC_SQL = f"""
SELECT run_id, count(*) FILTER (failure = 1) AS positives,
       count(*) FILTER (failure = 0) AS negatives, {_AUC_EXPR_SQL} AS roc_auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
      FROM ({VALID_SCORES_SQL}) WINDOW by_score AS (PARTITION BY run_id ORDER BY score))
GROUP BY run_id"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    run_metrics = metrics.evaluate_scores(
        plant.holdout_scores(spark, data_dir), ["run_id"]
    )
    return run_metrics.select("run_id", "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.002, for very large holdout sets."""
    return metrics.approximate_roc_auc(
        plant.holdout_scores(spark, data_dir), ["run_id"]
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT DISTINCT run_id, score AS threshold,
       (sum(failure) OVER alarms)::BIGINT AS true_alarms,
       (sum(1 - failure) OVER alarms)::BIGINT AS false_alarms,
       true_alarms / (true_alarms + false_alarms) AS precision,
       true_alarms / nullif(sum(failure) OVER run, 0) AS recall,
       false_alarms / nullif(sum(1 - failure) OVER run, 0) AS false_alarm_rate
FROM ({VALID_SCORES_SQL})
WINDOW run AS (PARTITION BY run_id), alarms AS (PARTITION BY run_id ORDER BY score DESC)"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves for alarm threshold tuning."""
    return metrics.threshold_sweep(plant.holdout_scores(spark, data_dir), ["run_id"])


BEST_THRESHOLDS_SQL = f"""
SELECT run_id, 2 * true_alarms / (true_alarms + false_alarms + failures) AS f1,
       * EXCLUDE (run_id, failures)
FROM (SELECT *, max(true_alarms) OVER (PARTITION BY run_id) AS failures
      FROM ({THRESHOLD_SWEEP_SQL}))
WHERE failures > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1"""


def best_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm threshold that maximizes F1, and its metrics, for each run with failures."""
    return metrics.best_thresholds(plant.holdout_scores(spark, data_dir), ["run_id"])


SCORE_CALIBRATION_SQL = f"""
SELECT run_id, least(floor(score * 10) + 1, 10)::BIGINT AS band, count(*) AS readings,
       avg(score) AS mean_score, avg(failure) AS failure_rate
FROM ({VALID_SCORES_SQL}) GROUP BY run_id, band"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's observed failure rate in ten equal-width score bins."""
    return metrics.calibration_curve(plant.holdout_scores(spark, data_dir), ["run_id"])


MACHINE_MODEL_QUALITY_SQL = f"""
SELECT run_id, machine_id,
       count(*) FILTER (failure = 1 AND prediction = 1) AS tp,
       count(*) FILTER (failure = 0 AND prediction = 1) AS fp,
       count(*) FILTER (failure = 1 AND prediction = 0) AS fn,
       count(*) FILTER (failure = 0 AND prediction = 0) AS tn, {_AUC_EXPR_SQL} AS roc_auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
      FROM ({VALID_SCORES_SQL}) WHERE machine_id IS NOT NULL
      WINDOW by_score AS (PARTITION BY run_id, machine_id ORDER BY score))
GROUP BY run_id, machine_id"""


def machine_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and ROC AUC per run and machine."""
    scores = drop_null_machine_ids(plant.holdout_scores(spark, data_dir))
    return metrics.evaluate_scores(scores, ["run_id", "machine_id"]).drop(
        "positives", "negatives"
    )
