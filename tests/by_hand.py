"""Naive pure-Python reference implementations used to verify the Spark results."""

import csv
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from fractions import Fraction

from millwright.schema import READING_FIELDS


def nulls_last(values: Iterable) -> list:
    return [(value is None, 0 if value is None else value) for value in values]


def build_clean_series(readings: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Return each machine's valid readings, sorted in time series order."""
    series = defaultdict(list)
    for row in readings:
        if row[1] is not None and all(
            x is not None and not math.isnan(x) for x in row[2:7]
        ):
            series[row[1]].append(row[:8])
    return {
        machine_id: sorted(rows, key=nulls_last) for machine_id, rows in series.items()
    }


def features(readings: Iterable[tuple], window_rows: int = 5) -> list[tuple]:
    result = []
    for series in build_clean_series(readings).values():
        for i, row in enumerate(series):
            window = series[max(0, i + 1 - window_rows) : i + 1]
            rolling_stats = []
            for col_idx in (2, 3, 5):
                values = [window_row[col_idx] for window_row in window]
                stddev = statistics.stdev(values) if len(values) > 1 else 0.0
                rolling_stats += [statistics.mean(values), stddev]
            observed_hours = row[0] and (row[0] - series[0][0]).total_seconds() / 3600
            result.append((*row, *rolling_stats, observed_hours))
    return result


def roc_auc(labels_and_scores: Iterable[tuple]) -> float | None:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = defaultdict(list)
    for label, score in labels_and_scores:
        scores[label].append(score)
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[1] for neg in scores[0]
    )
    return (
        concordant / (len(scores[0]) * len(scores[1]))
        if scores[0] and scores[1]
        else None
    )


def parse_csv(file_name: str, content: str | None) -> tuple[list[tuple], list[tuple]]:
    """Parse one CSV file into readings and rejected lines."""
    numbered_lines = enumerate(re.split("\r?\n", content or ""), 1)
    lines = [(line_no, line) for line_no, line in numbered_lines if line]
    header = _split_fields(lines[0][1]) if lines else []
    if any(header.count(field) != 1 for field in READING_FIELDS):
        return [], [(file_name, line_no, "header", line) for line_no, line in lines]
    readings, rejected = [], []
    for line_no, line in lines[1:]:
        reason = "fields"
        try:
            record = dict(zip(header, _split_fields(line), strict=True))
            timestamp, machine_id, *sensors, label = (
                _parse_text(record[field]) for field in READING_FIELDS
            )
            reason = "timestamp"
            timestamp = timestamp and _parse_timestamp(timestamp)
            reason = "sensor"
            sensors = [text and _parse_number(text) for text in sensors]
            reason = "label"
            readings.append(
                (
                    timestamp,
                    machine_id,
                    *sensors,
                    label and _parse_bigint(label),
                    file_name,
                )
            )
        except ValueError:
            rejected.append((file_name, line_no, reason, line))
    return readings, rejected


def _split_fields(line: str) -> list[str]:
    try:
        fields = next(csv.reader([line.replace("\r", "\a")], strict=True))
    except csv.Error:
        return []
    return [field.replace("\a", "\r") for field in fields]


def _parse_text(field: str) -> str | None:
    return (
        None
        if field in ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")
        else field
    )


def _parse_timestamp(text: str) -> datetime:
    if not re.fullmatch(
        r"9999-99-99[T ]99:99:99(\.9{1,6})?(Z|[+-]99:99)?", _mask_digits(text)
    ):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_number(text: str) -> float:
    if set(_mask_digits(text)) - set("9 +-.eE"):
        raise ValueError(text)
    return float(text)


def _parse_bigint(text: str) -> int:
    _parse_number(text)
    number = Fraction(text)
    if number.denominator != 1 or not -(2**63) <= number < 2**63:
        raise ValueError(text)
    return int(number)


def _mask_digits(text: str) -> str:
    return re.sub("[0-9]", "9", text)
