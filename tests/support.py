"""Shared test helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from millwright import settings

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
NAN, INF = math.nan, math.inf

# Force small test data through the code paths for hot keys and large lookup tables.
LARGE_SCALE_CONF = {
    settings.MIN_SPLIT_ROWS.name: "2",
    settings.MAX_BROADCAST_BYTES.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at_hour(hours: float | None) -> datetime | None:
    return None if hours is None else START_TIME + timedelta(hours=hours)


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the DataFrame with an accumulator that counts the rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was processed but before it was committed."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def collect_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual, expected = (
        sorted(collect_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    # Nearly equal doubles can sort differently, so rematch any pairs that did not line up.
    mismatches = [
        pair for pair in zip(actual, expected, strict=True) if not _rows_match(*pair)
    ]
    unmatched_expected = [row for _, row in mismatches]
    for row, expected_row in mismatches:
        match_index = next(
            (
                i
                for i, candidate in enumerate(unmatched_expected)
                if _rows_match(row, candidate)
            ),
            None,
        )
        assert (
            match_index is not None
        ), f"unexpected row\n{row}\nin place of\n{expected_row}"
        del unmatched_expected[match_index]


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def _sort_key(row: tuple) -> list:
    return [_cell_key(cell) for cell in row]


def _cell_key(cell) -> tuple:
    if cell is None:
        return (0,)
    if isinstance(cell, float):
        return (1,) if math.isnan(cell) else (2, round(cell + 1.234e-8, 6))
    return (2, cell)


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or all(
        _cells_match(*cells) for cells in zip(left, right, strict=True)
    )


def _cells_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
