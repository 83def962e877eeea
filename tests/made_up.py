"""Synthetic sensor readings, raw files and plant datasets for tests, including malformed data."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.ml.forest import ForestSettings
from millwright.schema import BASELINE_COLUMNS, READING_WITH_FILE_SCHEMA, READING_FIELDS
from millwright.sources.literals import create_small_df
from tests.support import NAN, START_TIME, timestamp_at_hour

SMALL_FOREST = ForestSettings(trees=20, max_depth=3)
HEADER = ",".join(READING_FIELDS)
EDGE_CASE_IDS = ["rig"] * 6 + [
    "Rig",
    "rig ",
    "",
    'saw 9", bay 2',
    "kühler",
    "unlisted",
    None,
]


def make_reading(
    hour,
    machine_id="m",
    temperature=60.0,
    *,
    failure=0,
    file_name="a.parquet",
    **sensors,
):
    values = {
        "vibration": 0.5,
        "pressure": 1.0,
        "current": 5.0,
        "usage_hours": 100.0,
    } | sensors
    return (
        timestamp_at_hour(hour),
        machine_id,
        temperature,
        *values.values(),
        failure,
        file_name,
    )


def create_readings_df(spark, rows: Iterable[tuple]):
    return create_small_df(spark, rows, READING_WITH_FILE_SCHEMA)


def make_learnable_readings(
    count: int, seed: int, start_hour: float = 0
) -> list[tuple]:
    """Generate readings for three machines, where every fifth is a high-temperature failure."""
    rng = random.Random(seed)
    return [
        make_reading(
            start_hour + i / 4,
            f"m{i % 3}",
            round(rng.gauss(75 if i % 5 == 0 else 60, 1), 3),
            vibration=round(rng.uniform(0.3, 0.7), 3),
            failure=int(i % 5 == 0),
        )
        for i in range(count)
    ]


def make_edge_case_readings(count: int, seed: int) -> list[tuple]:
    """Generate low-cardinality readings so that ties and exact duplicates are common."""
    choice = random.Random(seed).choice
    rows = [
        make_reading(
            choice([None, -0.25, 0, 0, 1.5, 23.999, 24, 30, 47, 72, 73, 120]),
            choice(EDGE_CASE_IDS),
            choice(
                [
                    60.0,
                    60.1,
                    60.0625,
                    66.0,
                    66.001,
                    71.0,
                    90.0,
                    -40.0,
                    2.0005,
                    None,
                    NAN,
                ]
            ),
            vibration=choice([0.5, 0.5, 0.7, 1.3, 1.31]),
            pressure=choice([1.0] * 12 + [1.1, NAN]),
            current=choice([5.0, 5.0, 5.5, 7.0, 7.5]),
            usage_hours=choice([0.0, 100.0, 100.5, 250.0]),
            failure=choice([0, 0, 0, 0, 1, 1, 2, None]),
            file_name=f"batch{choice(range(9))}.parquet",
        )
        for _ in range(count)
    ]
    return rows + rows[: count // 10] + [make_reading(30, "rig", 70.0)] * (count // 5)


def to_csv_text(rows: Iterable[tuple]) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(READING_FIELDS)
    writer.writerows((row[0] and row[0].isoformat(), *row[1:8]) for row in rows)
    return buffer.getvalue()


def write_files(directory: Path, contents: Mapping[str, str | None]) -> Path:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        temp_path = directory / ".draft"
        temp_path.write_bytes((content or "").encode())
        temp_path.replace(directory / name)
    return directory


_VALID_LINE = "2025-03-03T00:00:00Z,rig,60,0.5,1,5,100,0"
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-03-03 01:02:03",
        "2025-03-03T01:02:03.5-07:30",
        "2024-02-29T23:59:59.999999+14:00",
    ),
    *(
        "2025-03-09T02:30:00",
        "2025-02-29T00:00:00",
        "2025-03-03T24:00:00",
        "2025-03-03T00:00:60",
    ),
    *(
        "2025-03-03",
        "2025-03-03T01:02:03.1234567",
        " 2025-03-03T01:02:03",
        "2025-3-3T1:2:3",
    ),
    *("2025-03-03T01:02:03+0100", "2025-03-03T01:02:03.Z", "clock not set", "NA", ""),
]
_EDGE_CASE_NUMBERS = [
    *(
        " 1.0 ",
        "+1",
        "-0",
        "1e0",
        ".5e1",
        "1.",
        '"1"',
        "0.5",
        "2",
        "nan",
        "None",
        '""',
        '"N/A"',
    ),
    *(
        "1d",
        "0x1F",
        "inf",
        "Infinity",
        "1_0",
        "1.2.3",
        "--",
        ".",
        " NA",
        " ",
        "\t1",
        "١",
        '"1,5"',
    ),
]
_EDGE_CASE_ID_FIELDS = [
    *(
        '"a,b"',
        '"a""b"',
        'a"b',
        " a ",
        '""""',
        "null",
        "旋盤",
        "a\rb",
        "a\\",
        "x" * 20_000,
    ),
    *('"open', '"a"b', '"a""', "a,b"),
]
_IGNORED_FILE_NAMES = [".hidden.csv", "loud.CSV", "half.csv.tmp", "csv"]

EDGE_CASE_FILES = {
    "plain.csv": to_csv_text(make_edge_case_readings(40, seed=1)),
    "times.csv": "\n".join(
        [
            HEADER,
            *(f"{time},rig,60,0.5,1,5,100,0" for time in _EDGE_CASE_TIMESTAMPS),
            "",
        ]
    ),
    "sensors.csv": "\n".join(
        [HEADER, *(f",rig,60,0.5,1,{n},100,0" for n in _EDGE_CASE_NUMBERS), ""]
    ),
    "labels.csv": "\n".join(
        [HEADER, *(f",rig,60,0.5,1,5,100,{n}" for n in _EDGE_CASE_NUMBERS), ""]
    ),
    "ids.csv": "\n".join(
        [HEADER, *(f",{id_},60,0.5,1,5,100,0" for id_ in _EDGE_CASE_ID_FIELDS), ""]
    ),
    "several faults.csv": f"{HEADER}\nsoon,rig,hot,0.5,1,5,100,yes\n,rig,hot,0.5,1,5,100,yes\n \n",
    "crlf+blank%20.csv": f"\r\n\r\n{HEADER}\r\n\r\n{_VALID_LINE}\r\n{HEADER}\r\n",
    "reordered[1].csv": 'failure,"current",note,usage_hours,pressure,vibration,temperature,'
    'machine_id,timestamp\n1,7,"x,y",9,1,0.5,61,rig,2025-03-04 00:00:00\n',
    "cut.csv": f"{HEADER}\n{_VALID_LINE}\n{_VALID_LINE[:30]}",
    "_unterminated.csv": f"{HEADER}\n{_VALID_LINE}",
    "cut before the line feed.csv": f"{HEADER}\r\n{_VALID_LINE}\r\n{_VALID_LINE}\r",
    "sensor_10:00.csv": f"{HEADER}\n{_VALID_LINE}\n",
    "millwright-copy-of-z.csv": f"{HEADER}\n{_VALID_LINE}\n",
    "header_only.csv": f"{HEADER}\n",
    "no_header.csv": f"{_VALID_LINE}\n{_VALID_LINE}\n",
    "twice_named.csv": f"{HEADER},failure\n{_VALID_LINE},0\n",
    "open_header.csv": f'"{HEADER}\n{_VALID_LINE}\n',
    "blank.csv": "\n\r\n",
    "empty.csv": "",
    "binary.csv": None,
    **dict.fromkeys(_IGNORED_FILE_NAMES, f"{HEADER}\n{_VALID_LINE}\n"),
}


def write_edge_case_dataset(directory: Path) -> str:
    choice = random.Random(7).choice
    file_names = [
        *EDGE_CASE_FILES,
        *(f"batch{i}.parquet" for i in range(8)),
        "old.parquet.bak",
    ]
    delays = [0, 0, 1, 15, 15, 16, 45, 300, 86_390, 86_400, 86_415, 200_000, 900_000]
    scores = [None, NAN, *(tenths / 10 for tenths in range(11))]
    tables = {
        "sensor_readings": (
            READING_WITH_FILE_SCHEMA.names,
            make_edge_case_readings(400, seed=2),
        ),
        "raw_files": (
            ["file_name", "arrived_at", "content"],
            [
                (
                    n,
                    START_TIME + timedelta(seconds=choice(delays)),
                    EDGE_CASE_FILES.get(n),
                )
                for n in file_names
            ],
        ),
        "machine_baselines": (
            ["machine_id", *BASELINE_COLUMNS.values(), "start_hours"],
            [
                ("rig", 60.0, 0.7, 1.0, 5.0, 100.0),
                ("Rig", NAN, 0.5, 1.0, 5.0, NAN),
                ("", 60.0, None, None, 5.0, None),
                ('saw 9", bay 2', 84.0, 0.7, 1.0, 5.5, 0.0),
                ("kühler", 65.0, 0.71, NAN, 5.5, 7.5),
                ("silent", 60.0, None, 1.0, 5.0, 1.0),
            ],
        ),
        "usage_increments": (
            ["machine_id", "timestamp", "hours_added"],
            [
                (
                    choice(EDGE_CASE_IDS),
                    timestamp_at_hour(choice([None, 0, 1, 2])),
                    choice([0.1, 0.25, -1.0, NAN, None]),
                )
                for _ in range(120)
            ],
        ),
        "training_ledger": (
            ["file_name", "run_id", "trained_at"],
            [
                (name, run_id, timestamp_at_hour(run_id))
                for run_id, trained_files in {
                    2: ["plain.csv", "plain.csv", "batch0.parquet", "gone.csv"],
                    3: [
                        "plain.csv",
                        "batch1.parquet",
                        "batch2.parquet",
                        "TIMES.csv",
                        "cut.csv ",
                    ],
                    7: ["batch1.parquet"],
                }.items()
                for name in trained_files
            ],
        ),
        "holdout_scores": (
            ["run_id", "machine_id", "failure", "score"],
            [
                *(
                    (
                        1,
                        choice(EDGE_CASE_IDS),
                        choice([0, 0, 1, 2, None]),
                        choice(scores),
                    )
                    for _ in range(300)
                ),
                (2, "rig", 0, 0.1),
                (3, "rig", 1, 0.9),
                (4, "rig", 0, 0.9),
                (5, "rig", None, 0.5),
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows]
        )
        # Parquet statistics exclude NaN, which misleads DuckDB's optimizer.
        pq.write_table(table, directory / f"{name}.parquet", write_statistics=False)
    return str(directory)
