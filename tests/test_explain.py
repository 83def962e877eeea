"""Tests for per-sensor alarm explanations."""

from dataclasses import replace
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from millwright.ml import explain
from millwright.ml.explain import explain_alarms
from millwright.ml.forest import fit_with_holdout
from millwright.operators.features import compute_machine_features
from millwright.schema import SENSORS
from millwright.settings import MAX_SORT_ROWS
from millwright.sources.scratch import materialize
from tests.made_up import SMALL_FOREST, make_learnable_readings, create_readings_df
from tests.support import assert_same_rows, configured


@pytest.fixture(scope="module")
def features(spark):
    return materialize(
        compute_machine_features(
            create_readings_df(spark, make_learnable_readings(201, 1))
        )
    )


@pytest.fixture(scope="module")
def model(features):
    return fit_with_holdout(features, SMALL_FOREST).model


def test_sensor_causing_failures_has_largest_contribution(features, model):
    explanations = explain_alarms(features, model).collect()
    alarms = model.score(features).filter("prediction = 1").collect()
    assert len(alarms) >= 35
    assert_same_rows(
        [
            (row.timestamp, row.probability, row.sensor, row.value)
            for row in explanations
        ],
        [
            (row.timestamp, row.probability, sensor, row[sensor])
            for row in alarms
            for sensor in SENSORS
        ],
    )
    temperature_contributions = [
        row.contribution for row in explanations if row.sensor == "temperature"
    ]
    assert min(temperature_contributions) > max(
        row.contribution for row in explanations if row.sensor != "temperature"
    )


def test_contribution_equals_probability_drop_after_median_substitution(
    features, model
):
    rows = features.collect()
    feature_names = ("temperature", "temp_mean_5", "temp_std_5")
    medians = {
        name: F.lit(median_low(row[name] for row in rows)) for name in feature_names
    }
    ablated_scores = model.score(features.withColumns(medians)).collect()
    expected = {row.timestamp: row.probability for row in ablated_scores}
    explanations = (
        explain_alarms(features, model).filter("sensor = 'temperature'").collect()
    )
    assert explanations
    for row in explanations:
        assert row.probability - row.contribution == pytest.approx(
            expected[row.timestamp]
        )


def test_empty_input_returns_no_explanations(features, model):
    assert explain_alarms(features.limit(0), model).collect() == []


def test_plan_scores_original_and_ablated_rows_once_each(features):
    model = fit_with_holdout(features, replace(SMALL_FOREST, binned_above=0)).model
    plan = (
        explain_alarms(features, model)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("ArrowEvalPython") == plan.count("vote(") == 2


@pytest.mark.parametrize("band", [[0.49, 0.51], [0.1, 0.2]])
def test_large_table_medians_are_independent_of_quantile_band(spark, monkeypatch, band):
    monkeypatch.setattr(explain, "_BAND", band)
    df = spark.range(5_001).selectExpr(
        "double(id * id) AS skewed",
        "double(id % 3) AS tied",
        "if(id <= 100, double(id), NULL) AS sparse",
        "double(NULL) AS absent",
    )
    with configured(spark, {MAX_SORT_ROWS.name: "1000"}):
        medians = explain.approximate_medians(df, df.columns)
    assert medians == {"skewed": 2_500**2, "tied": 1, "sparse": 50, "absent": None}
