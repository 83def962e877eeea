import random

import pyarrow.parquet as pq
import pytest
from millwright.operators.features import compute_machine_features
from millwright.settings import MAX_BROADCAST_BYTES, MAX_SORT_ROWS, MIN_SPLIT_ROWS
from millwright.sources import versions
from millwright.sources.scratch import materialize
from tests import by_hand
from tests.made_up import make_edge_case_readings, make_reading, create_readings_df
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("window_rows", [1, 5, 12])
def test_features_match_reference_implementation(spark, either_plan, window_rows):
    rows = make_edge_case_readings(200, seed=window_rows)
    result_df = compute_machine_features(
        create_readings_df(spark, rows).repartition(3), window_rows
    )
    assert_same_rows(result_df, by_hand.features(rows, window_rows))


def test_stuck_sensor_has_exact_mean_and_zero_stddev(spark):
    features_df = compute_machine_features(
        create_readings_df(spark, [make_reading(hour, "m", 0.1) for hour in range(7)])
    )
    assert set(collect_tuples(features_df.select("temp_mean_5", "temp_std_5"))) == {
        (0.1, 0.0)
    }


def test_plan_without_skew_has_one_shuffle_sort_and_window(spark):
    result_df = compute_machine_features(
        create_readings_df(spark, make_edge_case_readings(50, seed=1))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(operator) for operator in ("Exchange ", "Sort ", "Window ")] == [
        1,
        1,
        1,
    ]
