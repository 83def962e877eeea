import random
from datetime import UTC, datetime

import pytest

from millwright.functions import times
from millwright.functions.numbers import round_thousandths
from millwright.sources.literals import create_small_df
from tests.support import INF, configured, collect_tuples


def test_rounding_matches_python_on_ties_and_near_ties(spark):
    rng = random.Random(1)
    values = [
        0.0625,
        0.1875,
        2.0005,
        0.0005,
        -0.0005,
        1e-320,
        4.6e12 + 0.0005,
        1e300,
        INF,
        -INF,
    ]
    values += [numerator / 2000 for numerator in range(-4001, 4001, 2)]
    values += [round(rng.uniform(0, 1200), 4) for _ in range(20_000)]
    values += [
        rng.uniform(1, 10) * 10**exponent
        for exponent in range(-5, 18)
        for _ in range(200)
    ]
    df = create_small_df(spark, ([value] for value in values), "value double")
    rounded = collect_tuples(df.select("value", round_thousandths("value")))
    assert [pair for pair in rounded if pair[1] != round(pair[0], 3)] == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_formatted_and_truncated_in_utc_for_any_session_time_zone(
    spark, zone
):
    timestamps = [
        datetime(2025, 3, 3, 7, 5, 9, 120, UTC),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(2025, 11, 2, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    functions = times.iso_text, times.batch_stamp, times.utc_day, times.utc_hour
    columns = [function("time") for function in functions]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        df = create_small_df(
            spark, ([timestamp] for timestamp in [*timestamps, None]), "time timestamp"
        )
        assert collect_tuples(df.select(*columns)) == [
            *(
                (
                    timestamp.isoformat(),
                    timestamp.strftime("%Y%m%dT%H%M%SZ"),
                    timestamp.date(),
                    timestamp.replace(minute=0, second=0, microsecond=0),
                )
                for timestamp in timestamps
            ),
            (None, None, None, None),
        ]
