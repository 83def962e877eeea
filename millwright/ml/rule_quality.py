"""Evaluation of the baseline rule as a classifier, the benchmark a trained model must meet."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.ml.metrics import accuracy, confusion_counts, label_metrics
from millwright.operators.cleaning import (
    filter_binary_labels,
    clean_readings,
    count_failures,
)
from millwright.operators.rule import DEFAULT_RULE, ExcursionRule, apply_rule


def evaluate_rule(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row of classification metrics for excursions as a predictor of failures.

    Readings with a null ``excursion`` are counted in ``unknown_rows`` and otherwise ignored.
    """
    normal_metrics = label_metrics(0)
    failure_metrics = label_metrics(1)
    has_both_labels = (normal_metrics["support"] > 0) & (failure_metrics["support"] > 0)
    return (
        apply_rule(filter_binary_labels(clean_readings(readings)), baselines, rule)
        .agg(
            F.count_if(F.isnull("excursion")).alias("unknown_rows"),
            *confusion_counts(F.col("excursion")),
        )
        .select(
            "*",
            *(
                failure_metrics[name].alias(name)
                for name in ("precision", "recall", "f1")
            ),
            accuracy().alias("accuracy"),
            F.when(
                has_both_labels,
                (normal_metrics["recall"] + failure_metrics["recall"]) / 2,
            ).alias("roc_auc"),
        )
    )


def compute_rule_calibration(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Compare the observed failure rate with the rule's assumed risk, grouped by high sensor.

    Only machines with a baseline for every monitored sensor are included.
    """
    num_high_sensors = reduce(
        operator.add, (F.col(flag).cast("int") for flag in rule.flags())
    )
    cause = (
        F.when(num_high_sensors == 0, "none")
        .when(num_high_sensors == 1, rule.high_sensors())
        .otherwise("several")
    )
    return (
        apply_rule(filter_binary_labels(clean_readings(readings)), baselines, rule)
        .filter(num_high_sensors.isNotNull())
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("readings"),
            count_failures().alias("failures"),
            F.count_distinct("machine_id").alias("machines"),
        )
        .withColumns(
            {
                "failure_rate": F.col("failures") / F.col("readings"),
                "rule_risk": rule.risk(F.col("cause") != "none"),
            }
        )
    )
