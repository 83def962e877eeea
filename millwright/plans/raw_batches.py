"""Queries that validate, consolidate and export raw batches."""

from pyspark.sql import DataFrame, SparkSession

from millwright.functions import times
from millwright.jobs import etl
from millwright.operators.arrivals import filter_csv_files
from millwright.plans.features import FEATURES_FROM_READINGS_SQL, FIELDS_SQL
from millwright.sources import csv_export, csv_lines, plant
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.versions import VersionedTable

CSV_FILES_SQL = (
    "SELECT * FROM raw_files WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '.%'"
)

# One row per non-empty line, excluding valid headers, with typed values and any rejection reason.
CSV_LINES_SQL = rf"""
WITH lines AS (
    SELECT file_name, generate_subscripts(parts, 1)::BIGINT AS line_no, unnest(parts) AS line
    FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS parts FROM ({CSV_FILES_SQL}))
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)
           ] END AS fields
    FROM lines WHERE line <> ''
), headed AS (
    SELECT *, first_value(fields) OVER file AS names, row_number() OVER file = 1 AS is_header,
           ['timestamp', 'machine_id', 'temperature', 'vibration', 'pressure', 'current',
            'usage_hours', 'failure'] AS wanted
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
), picked AS (
    SELECT *,
           coalesce(list_sort([name FOR name IN names IF list_contains(wanted, name)])
                    = list_sort(wanted), false) AS good_header,
           [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
                 THEN text END
            FOR text IN [fields[list_position(names, name)] FOR name IN wanted]] AS texts
    FROM headed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(texts[1],
                    '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?'
                    || '(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(texts[1] || if(regexp_matches(texts[1][20:], '[Z+-]'), '', 'Z')
                              AS TIMESTAMPTZ) END AS timestamp,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(trim(text) AS DOUBLE) END FOR text IN texts[3:]] AS numbers
    FROM picked WHERE NOT (is_header AND good_header)
)
SELECT file_name, line_no, line, texts[1] AS timestamp_text, timestamp, texts[2] AS machine_id,
       numbers[1] AS temperature, numbers[2] AS vibration, numbers[3] AS pressure,
       numbers[4] AS current, numbers[5] AS usage_hours,
       CASE WHEN numbers[6] = floor(numbers[6]) THEN try_cast(numbers[6] AS BIGINT) END AS failure,
       CASE WHEN NOT good_header THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'fields'
            WHEN texts[1] IS NOT NULL AND timestamp IS NULL THEN 'timestamp'
            WHEN list_count(texts[3:7]) > list_count(numbers[1:5]) THEN 'sensor'
            WHEN texts[8] IS NOT NULL AND failure IS NULL THEN 'label' END AS reason
FROM typed"""

CSV_READINGS_SQL = (
    f"SELECT {FIELDS_SQL}, file_name FROM ({CSV_LINES_SQL}) WHERE reason IS NULL"
)

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, reason, line FROM ({CSV_LINES_SQL}) WHERE reason IS NOT NULL"""


def _load_parsed_csv(spark: SparkSession, data_dir: str) -> csv_lines.ParsedCsv:
    return csv_lines.ParsedCsv.of_texts(
        filter_csv_files(plant.raw_files(spark, data_dir))
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their file name, line number and rejection reason."""
    quarantine_table = VersionedTable(spark, create_scratch_folder(spark).path)
    quarantine_table.replace(_load_parsed_csv(spark, data_dir).rejected())
    return quarantine_table.read()


FILE_STATUSES_SQL = f"""
SELECT file_name,
       CASE WHEN regexp_full_match(coalesce(content, ''), '(\\r?\\n)*') THEN 'empty'
            WHEN bad_header THEN 'bad_header'
            WHEN counts.accepted IS NULL THEN 'header_only'
            WHEN counts.rejected > 0 THEN 'damaged'
            ELSE 'ok' END AS status,
       coalesce(counts.accepted, 0) AS accepted, coalesce(counts.rejected, 0) AS rejected,
       coalesce(content <> '' AND NOT ends_with(content, chr(10)), false) AS unterminated,
       first_time, last_time
FROM ({CSV_FILES_SQL}) LEFT JOIN (
    SELECT file_name, bool_or(reason = 'header') AS bad_header,
           count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
           min(timestamp) FILTER (reason IS NULL) AS first_time,
           max(timestamp) FILTER (reason IS NULL) AS last_time
    FROM ({CSV_LINES_SQL}) GROUP BY file_name) counts USING (file_name)"""


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV batch's validation status: empty, bad_header, header_only, damaged or ok."""
    return _load_parsed_csv(spark, data_dir).verdicts()


PARSED_TIMES_SQL = f"""
SELECT file_name, line_no, timestamp_text, timestamp
FROM ({CSV_LINES_SQL}) WHERE timestamp_text IS NOT NULL AND reason IS DISTINCT FROM 'header'"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed value, which is null if parsing fails."""
    return csv_lines.parse_line_timestamps(
        filter_csv_files(plant.raw_files(spark, data_dir))
    )


ALL_BATCHES_SQL = f"""
SELECT *, 'csv' AS format FROM ({CSV_READINGS_SQL})
UNION ALL
SELECT {FIELDS_SQL}, file_name, 'parquet' FROM sensor_readings"""


def union_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all CSV and Parquet batches into one versioned table of uncleaned readings."""
    history_table = VersionedTable(spark, create_scratch_folder(spark).path)
    parsed_csv = _load_parsed_csv(spark, data_dir).materialized()
    etl.consolidate(history_table, parsed_csv, plant.sensor_readings(spark, data_dir))
    return history_table.read()


MIXED_FORMAT_FEATURES_SQL = f"""
WITH readings AS (SELECT *, 0 AS tie_break FROM ({ALL_BATCHES_SQL}))
SELECT * EXCLUDE (tie_break) FROM ({FEATURES_FROM_READINGS_SQL})"""


def etl_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one feature table from CSV and Parquet, with a single time series per machine."""
    feature_table = VersionedTable(spark, create_scratch_folder(spark).path)
    parsed_csv = _load_parsed_csv(spark, data_dir).materialized()
    etl.replace_features(
        feature_table, parsed_csv, plant.sensor_readings(spark, data_dir)
    )
    return feature_table.read()


ROUNDED_READINGS_SQL = """
SELECT timestamp, machine_id,
       nullif(printf('%.3f', COLUMNS('temperature|vibration|pressure|current|usage_hours'))::DOUBLE,
              'NaN'::DOUBLE) AS "\\0",
       failure, file_name
FROM sensor_readings"""


def round_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round sensor values to three decimal places to match the collectors' output."""
    return csv_export.round_readings(plant.sensor_readings(spark, data_dir))


_TIMESTAMP_STRINGS_SQL = """
    replace(strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS timestamp_text,
    strftime(timezone('UTC', timestamp), '%Y%m%dT%H%M%SZ') AS batch_stamp"""
FORMATTED_TIMES_SQL = (
    f"SELECT machine_id, timestamp, {_TIMESTAMP_STRINGS_SQL} FROM sensor_readings"
)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's timestamp as collectors write it in CSV lines and file names."""
    return plant.sensor_readings(spark, data_dir).select(
        "machine_id",
        "timestamp",
        times.iso_text("timestamp").alias("timestamp_text"),
        times.batch_stamp("timestamp").alias("batch_stamp"),
    )


EXPORTED_READINGS_SQL = f"""
SELECT {_TIMESTAMP_STRINGS_SQL}, nullif(machine_id, '') AS machine_id,
       temperature, vibration, pressure, current, usage_hours, failure
FROM ({ROUNDED_READINGS_SQL})"""


def export_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings as CSV batches in the collectors' format, and read them back."""
    raw_dir = create_scratch_folder(spark).path
    csv_export.export_batches(plant.sensor_readings(spark, data_dir), raw_dir)
    return csv_export.read_exported_batches(spark, raw_dir)
