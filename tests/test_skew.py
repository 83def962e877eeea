"""Tests that skew handling keeps results exact and spreads hot keys across partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millwright import settings
from millwright.operators.series import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    WindowAggregate,
    TrailingWindow,
    get_last_rows,
    with_window_columns,
    row_position,
)
from millwright.operators.skew import HotKeys, lookup_join
from millwright.sources.csv_lines import ParsedCsv
from millwright.sources.literals import create_small_df
from tests.by_hand import nulls_last
from tests.made_up import to_csv_text, make_reading
from tests.support import assert_same_rows, configured, collect_tuples

SCHEMA = "key string, time bigint, value bigint"
SKEW_SPLIT_CONF = {
    settings.MIN_SPLIT_ROWS.name: "100",
    settings.MAX_BROADCAST_BYTES.name: "0",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_random_rows(count: int, seed: int) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = ["hot"] * 8 + [None] * 5 + ["", "a", "b", "c"]
    times = [None, 1, 1, 1, 2, 3, 9]
    values = [None, 1, 5, 7]
    return [(choice(keys), choice(times), choice(values)) for _ in range(count)]


def group_and_sort_rows(rows, num_key_columns: int = 1):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_key_columns]].append(row)
    return [sorted(group, key=nulls_last) for group in groups.values()]


def aggregate_non_null(agg_func, rows):
    values = [row[2] for row in rows if row[2] is not None]
    return agg_func(values) if values else None


def largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_window_results(
    spark, rows: list[tuple], keys: list[str], hot_keys: HotKeys | None = None
) -> None:
    value_col = F.col("value")
    result_df = with_window_columns(
        create_small_df(spark, rows, SCHEMA).repartition(5),
        keys,
        ["key", "time", "value"][len(keys) :],
        {
            "position": row_position(),
            "total": WindowAggregate("sum", value_col),
            "highest_before": WindowAggregate("max", value_col, PRECEDING_FRAME),
            "lowest_of_all": WindowAggregate("min", value_col, UNBOUNDED_FRAME),
        },
        TrailingWindow(
            3,
            lambda window: {"recent": F.sum(value_col).over(window.rowsBetween(-3, 0))},
        ),
        hot_keys,
    )
    expected = [
        (
            *row,
            aggregate_non_null(sum, group[max(0, i - 3) : i + 1]),
            i + 1,
            aggregate_non_null(sum, group[: i + 1]),
            aggregate_non_null(max, group[:i]),
            aggregate_non_null(min, group),
        )
        for group in group_and_sort_rows(rows, len(keys))
        for i, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 14, 400])
def test_window_columns_match_reference_implementation(spark, either_plan, keys, count):
    assert_window_results(spark, generate_random_rows(count, seed=count), keys)


def test_hot_keys_spread_over_time_are_not_materialized(spark, monkeypatch):
    monkeypatch.delattr("millwright.operators.series._over_pieces")
    rng = random.Random(1)
    rows = [
        (key, rng.randrange(300) or None, value)
        for key, _, value in generate_random_rows(600, 1)
    ]
    key_hashes_df = (
        create_small_df(spark, rows, SCHEMA).select(F.xxhash64("key")).distinct()
    )
    assert_window_results(
        spark,
        rows,
        ["key"],
        HotKeys(["key"], [key_hash for key_hash, in collect_tuples(key_hashes_df)], 24),
    )


def test_get_last_rows_returns_tail_of_each_sorted_group(spark, either_plan):
    rows = generate_random_rows(400, seed=3)
    result_df = get_last_rows(
        create_small_df(spark, rows, SCHEMA), ["key"], ["time", "value"], 30
    )
    expected = [
        (*row, recency)
        for group in group_and_sort_rows(rows)
        for recency, row in enumerate(group[::-1][:30], start=1)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "hot_time", ["id", "7", "NULL"], ids=["spread", "copies", "untimed"]
)
def test_hot_key_is_split_across_partitions(spark, hot_time):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {hot_time}, id) AS time",
    )
    with configured(spark, SKEW_SPLIT_CONF):
        numbered_df = with_window_columns(
            df, ["key"], ["time"], {"position": row_position()}
        )
        assert largest_partition_share(numbered_df.filter("position > 0")) < 0.12
        position_stats_df = numbered_df.filter("key = -1").agg(
            F.count_distinct("position"), F.max("position")
        )
        assert collect_tuples(position_stats_df) == [(10_000, 10_000)]


def test_duplicates_from_one_partition_are_spread_and_not_coalesced(spark, at_scale):
    duplicates_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "'m' AS key", "7 AS time"
    )
    numbered_df = with_window_columns(
        duplicates_df, ["key"], ["time"], {"position": row_position()}
    )
    assert largest_partition_share(numbered_df.filter("position > 0")) < 0.2


def test_large_csv_is_parsed_across_partitions(spark):
    texts = [
        ("huge.csv", to_csv_text([make_reading(1)] * 100_000)),
        ("small.csv", to_csv_text([make_reading(2)])),
    ]
    parsed = ParsedCsv.of_texts(
        create_small_df(spark, texts, "file_name string, content string")
    )
    assert largest_partition_share(parsed.readings()) < 0.3
    assert parsed.readings().count() == 100_001


def test_large_groups_that_fit_a_shuffle_partition_are_not_hot_keys(spark):
    with configured(spark, SKEW_SPLIT_CONF):
        assert not HotKeys.measure(
            spark.range(100_000).selectExpr("id % 100 AS key"), ["key"]
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = create_small_df(spark, generate_random_rows(200, seed=4), SCHEMA)
    lookup_df = create_small_df(
        spark, [("hot", 1), ("", 2), ("a", 3), ("z", 4)], "key string, found int"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_does_not_broadcast_tables_above_size_limit(spark):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id AS found")
    with configured(spark, SKEW_SPLIT_CONF):
        assert (
            largest_partition_share(lookup_join(df, lookup_df, ["key"], "inner")) < 0.12
        )
        plan = (
            lookup_join(lookup_df.select("key"), lookup_df, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert "Broadcast" not in plan.toString()


@pytest.mark.parametrize("hot_rows", [0, 12_000])
def test_sort_partitions_scale_with_row_count_not_session_default(spark, hot_rows):
    df = spark.range(24_000).selectExpr(
        "id", f"if(id < {hot_rows}, -1, id div 10) AS key"
    )
    conf = {settings.MAX_SORT_ROWS.name: "500", settings.MIN_SPLIT_ROWS.name: "100"}
    with configured(spark, conf):
        numbered_df = with_window_columns(
            df, ["key"], ["id"], {"place": row_position()}
        )
        actual = collect_tuples(
            numbered_df.select("id", "place", F.spark_partition_id())
        )
    expected = [
        (row_id, (row_id if row_id < hot_rows else row_id % 10) + 1)
        for row_id in range(24_000)
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1_000
