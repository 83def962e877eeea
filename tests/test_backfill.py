import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millwright.operators.backfill import compute_retraining_times
from millwright.sources.literals import create_small_df
from tests.support import START_TIME, assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    ("threshold", "poll_seconds"), [(3, 15), (1, 15), (7, 1), (3, 3600)]
)
def test_retraining_schedule_matches_simulated_polling(spark, threshold, poll_seconds):
    choice = random.Random(threshold).choice
    arrival_offsets = [0.0]
    for _ in range(300):
        arrival_offsets.append(
            arrival_offsets[-1] + choice([0, 0, 0.5, 7, 15, 600, 86_400, 500_000])
        )
    files = [
        (f"{i}.csv", START_TIME + timedelta(seconds=offset))
        for i, offset in enumerate(arrival_offsets)
    ]

    expected, trained_count = [], 0
    for poll_time in sorted(
        {-(-offset // poll_seconds) * poll_seconds for offset in arrival_offsets}
    ):
        arrived_count = sum(offset <= poll_time for offset in arrival_offsets)
        if arrived_count - trained_count >= threshold:
            expected.append(
                (
                    len(expected) + 1,
                    START_TIME + timedelta(seconds=poll_time),
                    arrived_count - trained_count,
                    arrived_count,
                )
            )
            trained_count = arrived_count

    arrivals_df = create_small_df(
        spark, files, "file_name string, arrived_at timestamp"
    )
    assert_same_rows(
        compute_retraining_times(arrivals_df, threshold, poll_seconds), expected
    )


def test_retraining_schedule_scales_to_three_months_of_arrivals(spark):
    arrivals_df = spark.range(90 * 8640).select(
        F.concat("id", F.lit(".csv")).alias("file_name"),
        F.timestamp_seconds(F.col("id") * 10).alias("arrived_at"),
    )
    runs_df = compute_retraining_times(arrivals_df).withColumn(
        "due_at", F.unix_seconds("due_at")
    )
    expected, trained_count = [], 0
    for poll_time in range(0, 90 * 86_400 + 1, 15):
        if (arrived_count := min(poll_time // 10 + 1, 90 * 8640)) - trained_count >= 3:
            expected.append(
                (
                    len(expected) + 1,
                    poll_time,
                    arrived_count - trained_count,
                    arrived_count,
                )
            )
            trained_count = arrived_count
    result = collect_tuples(runs_df.withColumn("task", F.spark_partition_id()))
    assert (
        sorted(row[:4] for row in result) == expected
        and len({row[4] for row in result}) > 1
    )
