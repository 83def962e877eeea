"""Tests for the excursion rule and baseline estimation."""

import random
from statistics import mean

from millwright.jobs.baselines import upsert_missing_baselines
from millwright.operators.baselines import refit_baselines, compute_median_levels
from millwright.operators.fleet import rank_machines_by_risk
from millwright.operators.rule import ExcursionRule, compute_risk_scores
from millwright.plans import fleet
from millwright.sources import plant
from millwright.sources.literals import create_small_df
from millwright.sources.versions import VersionedTable
from tests import by_hand
from tests.made_up import make_edge_case_readings, make_reading, create_readings_df
from tests.support import INF, NAN, assert_same_rows, collect_tuples


def create_baselines_df(spark, *rows):
    return create_small_df(spark, rows, plant.BASELINE_SCHEMA)


def test_rule_uses_strict_upper_limits_and_returns_null_without_baseline(spark):
    baselines_df = create_baselines_df(
        spark, ("m", 60.0, 0.7, 1.0, 5.0, 0.0), ("gap", NAN, 0.7, 1.0, 5.0, 0.0)
    )
    risk_by_reading = {
        make_reading(0, "m", 66.0): 0.001,
        make_reading(1, "m", 66.001): 0.25,
        make_reading(2, "m", -40.0, pressure=99.0): 0.001,
        make_reading(3, "m", vibration=1.3): 0.25,
        make_reading(4, "m", INF): 0.25,
        make_reading(5, "gap", 99.0): None,
        make_reading(6, "gap", current=7.1): 0.25,
        make_reading(7, "M", 99.0): None,
    }
    readings_df = create_readings_df(spark, risk_by_reading)
    expected = [(*row[:8], risk) for row, risk in risk_by_reading.items()]
    assert_same_rows(compute_risk_scores(readings_df, baselines_df), expected)
    pressure_risk_df = compute_risk_scores(
        readings_df, baselines_df, ExcursionRule({"pressure": 1.0}, excursion_risk=0.9)
    )
    assert collect_tuples(pressure_risk_df.filter("risk = 0.9").select("pressure")) == [
        (99.0,)
    ]


def test_risk_ranking_breaks_ties_by_machine_id(spark):
    rows = [
        make_reading(0, "a", 70.0),
        *[make_reading(0, "a")] * 39,
        *[make_reading(0, "b")] * 289,
    ]
    rows += [
        make_reading(0, "c", 70.0),
        *[make_reading(0, "c")] * 39,
        make_reading(0, "d"),
    ]
    baselines_df = create_baselines_df(
        spark, *((machine_id, 60.0, 0.5, 1.0, 5.0, 0.0) for machine_id in "abcd")
    )
    ranking_df = rank_machines_by_risk(
        create_readings_df(spark, rows), baselines_df, count=3
    )
    assert collect_tuples(
        ranking_df.select("place", "machine_id", "expected_failures")
    ) == [
        (1, "a", 0.289),
        (2, "b", 0.289),
        (3, "c", 0.289),
    ]


def compute_expected_refit(readings) -> list[tuple]:
    result = []
    for machine_id, series in by_hand.build_clean_series(readings).items():
        remaining, iterations = [row[2:6] for row in series], 0
        while remaining:
            means = [mean(column) for column in zip(*remaining, strict=True)]
            limits = [
                m + margin + 1e-9
                for m, margin in zip(means, (6, 0.6, INF, 2), strict=True)
            ]
            inliers = [
                row
                for row in remaining
                if all(value <= limit for value, limit in zip(row, limits, strict=True))
            ]
            if inliers == remaining:
                break
            remaining, iterations, means = inliers, iterations + 1, [None] * 4
        result.append(
            (
                machine_id,
                *means,
                len(remaining),
                len(series) - len(remaining),
                iterations,
            )
        )
    return result


def test_refit_iterates_until_no_excursions_remain(spark, either_plan):
    rows = make_edge_case_readings(150, seed=8)
    # Repeat the rows so these machines become hot keys when the split threshold is low.
    rows += [make_reading(0, "ladder", 10.0**exponent) for exponent in range(6)] * 20
    rows += [
        make_reading(0, "crossed", 90.0),
        make_reading(0, "crossed", current=20.0),
    ] * 60
    rows += [
        make_reading(0, "on the margin", 60.0),
        make_reading(0, "on the margin", 72.0),
    ] * 60
    expected = compute_expected_refit(rows)
    assert ("ladder", 5.5, 0.5, 1.0, 5.0, 40, 80, 4) in expected
    assert ("crossed", None, None, None, None, 0, 120, 1) in expected
    assert_same_rows(refit_baselines(create_readings_df(spark, rows)), expected)


def test_refit_converges_after_100_iterations(spark):
    rows = [make_reading(0, "m", 1000.0**exponent) for exponent in range(101)]
    assert collect_tuples(refit_baselines(create_readings_df(spark, rows)))[0][5:] == (
        1,
        100,
        100,
    )


def test_refit_handles_sample_data_and_empty_input(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = compute_expected_refit(
        collect_tuples(plant.sensor_readings(spark, data_dir))
    )
    assert_same_rows(fleet.refit_baselines(spark, data_dir), expected)
    assert collect_tuples(refit_baselines(create_readings_df(spark, []))) == []


def test_median_levels_are_within_tolerance_for_any_series_length(spark):
    rng = random.Random(2)
    values_by_machine = {
        f"m{length}": [round(rng.lognormvariate(4, 1), 1) for _ in range(length)]
        for length in [*range(1, 60), 999, 1000, 1001, 20_000]
    }
    rows = [
        make_reading(0, machine_id, value)
        for machine_id, series in values_by_machine.items()
        for value in series
    ]
    baselines_df = create_baselines_df(
        spark, ("m1", 60.0, *[NAN] * 4), ("m2", *[NAN] * 5)
    )
    levels_df = compute_median_levels(
        create_readings_df(spark, rows).repartition(7), baselines_df
    )
    temperatures = collect_tuples(levels_df.filter("sensor = 'temperature'"))
    assert len(temperatures) == len(values_by_machine)
    for machine_id, _, count, median, baseline, deviation in temperatures:
        assert (
            count == len(values_by_machine[machine_id])
            and median in values_by_machine[machine_id]
        )
        assert (
            sum(value <= median for value in values_by_machine[machine_id])
            >= 0.49 * count
        )
        assert (
            sum(value < median for value in values_by_machine[machine_id])
            <= 0.51 * count
        )
        assert (baseline, deviation) == (
            (60, median - 60) if machine_id == "m1" else (None, None)
        )


def test_upsert_preserves_existing_values_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(create_baselines_df(spark, ("gap", 50.0, NAN, None, 4.0, 7.0)))
    rows = [
        make_reading(0, "gap"),
        make_reading(0, "new", 62.0),
        make_reading(1, "new", 99.0, failure=1),
    ]
    for expected_actions in ({"updated", "inserted"}, {"unchanged"}):
        report_df = upsert_missing_baselines(table, create_readings_df(spark, rows))
        assert {row.action for row in report_df.collect()} == expected_actions
        assert_same_rows(
            table.read(),
            [("gap", 50.0, 0.5, 1.0, 4.0, 7.0), ("new", 62.0, 0.5, 1.0, 5.0, None)],
        )
        rows.append(make_reading(2, "new", 10.0))
