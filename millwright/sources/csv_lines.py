"""Parse the text of CSV batches into typed readings and rejected lines.

Spark's CSV reader binds columns by position, converts malformed values to null and does not track
line numbers. Collectors reorder and add columns and leave partially written files, so this module
parses each file using its own header and classifies every non-empty line as a header, a reading or
a rejected line.
"""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from millwright.functions import parsing
from millwright.schema import READING_WITH_FILE_SCHEMA, LABEL, READING_FIELDS, SENSORS
from millwright.settings import get_shuffle_partitions
from millwright.sources.folders import Folder, read_parquet
from millwright.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

RECORD_KINDS = ("file", "reading", "rejected")

# Rejection reasons for lines with the correct field count, in order of precedence.
_VALUE_CHECKS = {
    "timestamp": (["timestamp"], parsing.parse_time),
    "sensor": (SENSORS, parsing.parse_number),
    "label": ([LABEL], parsing.parse_whole_number),
}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FILE_METADATA_COLUMNS = ("file_name", "unterminated", "header_no", "width", "layout")
# Below this size, shuffling the text takes longer than parsing it.
_MIN_REPARTITION_BYTES = 4 * 2**20
_RECORD_SCHEMA = StructType(
    [
        *READING_WITH_FILE_SCHEMA,
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("line", StringType()),
        StructField("unterminated", BooleanType()),
    ]
)


def extract_lines_from_texts(texts: DataFrame) -> DataFrame:
    """Explode whole files (``file_name``, ``content``) into numbered lines without a shuffle.

    Each line includes its file's header metadata. A synthetic line 0 represents the file itself and
    holds its header, so that even an empty file produces a row.
    """
    content = F.coalesce("content", F.lit(""))
    text = F.regexp_replace(content, f"^{_BYTE_ORDER_MARK}", "")
    files = texts.select(
        "file_name",
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n").alias("lines"),
        ((content != "") & ~content.endswith("\n")).alias("unterminated"),
    )
    files_with_header = files.withColumn(
        "header", F.get(F.array_remove("lines", ""), 0)
    ).withColumn("header_no", F.array_position("lines", F.col("header")))
    return _with_header_layout(files_with_header).select(
        *_FILE_METADATA_COLUMNS,
        F.posexplode_outer(F.array_prepend("lines", F.col("header"))).alias(
            "line_no", "line"
        ),
    )


def extract_lines_from_splits(scan_df: DataFrame) -> DataFrame:
    """Extract numbered lines like ``extract_lines_from_texts``, for files read in parallel splits.

    ``scan_df`` has ``file_name``, ``split``, ``unterminated``, the ``line`` and its ``row_id``
    within the split. One summary row per split provides the header and the line number offset.
    """
    split_keys = ["file_name", "split"]
    lines = materialize(scan_df)
    non_empty_row_id = F.when(F.col("line") != "", F.col("row_id"))
    split_summaries = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"),
        F.bool_or("unterminated").alias("unterminated"),
        F.max("row_id").alias("last_id"),
        F.min(non_empty_row_id).alias("text_id"),
        F.min_by("line", non_empty_row_id).alias("text"),
    )
    file_window = Window.partitionBy("file_name")
    line_offset = F.sum("lines").over(file_window.orderBy("split")) - F.col("last_id")
    first_non_empty_line_no = F.col("text_id") + F.col("shift")
    splits = split_summaries.withColumn("shift", line_offset).select(
        *split_keys,
        "shift",
        F.min_by("text", first_non_empty_line_no).over(file_window).alias("header"),
        F.min(first_non_empty_line_no).over(file_window).alias("header_no"),
        F.bool_or("unterminated").over(file_window).alias("unterminated"),
    )
    splits = _with_header_layout(materialize(splits))
    files = splits.filter(F.col("split") == 0).select(
        *_FILE_METADATA_COLUMNS,
        F.lit(0).alias("line_no"),
        F.col("header").alias("line"),
    )
    return files.unionByName(
        lines.drop("unterminated")
        .join(splits, split_keys)
        .select(
            *_FILE_METADATA_COLUMNS,
            (F.col("row_id") + F.col("shift")).alias("line_no"),
            "line",
        )
    )


def parse_line_timestamps(texts: DataFrame) -> DataFrame:
    """Return the raw and parsed timestamp (null if invalid) of each line that has one."""
    # Drop nulls with explode, since a filter would be pushed down and split each line again.
    timestamp_text = F.explode(F.array_compact(F.array("timestamp_text"))).alias(
        "timestamp_text"
    )
    return (
        _extract_raw_fields(
            extract_lines_from_texts(texts).filter(F.col("line_no") > 0)
        )
        .select("file_name", F.col("line_no").cast("bigint"), timestamp_text)
        .withColumn("timestamp", parsing.parse_time(F.col("timestamp_text")))
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add the header's column count (``width``) and the index of each reading field (``layout``).

    ``layout`` is null unless every reading field appears exactly once in the header.
    """
    header_names = F.col("names")
    is_valid_header = reduce(
        operator.and_,
        (
            F.size(F.array_remove(header_names, field)) == F.size(header_names) - 1
            for field in READING_FIELDS
        ),
    )
    field_indexes = F.array(
        *(
            F.array_position(header_names, field).cast("int") - 1
            for field in READING_FIELDS
        )
    )
    return files.withColumn(
        "names", F.transform(parsing.split_fields(F.col("header")), parsing.unquote)
    ).withColumns(
        {
            "width": F.size(header_names),
            "layout": F.when(is_valid_header, field_indexes),
        }
    )


def _extract_raw_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and valid headers, and add each reading field's text as ``<field>_text``."""
    is_valid_header = (F.col("line_no") == F.col("header_no")) & F.isnotnull("layout")
    text_columns = [f"{field}_text" for field in READING_FIELDS]
    return (
        lines.filter(
            (F.col("line_no") == 0) | ((F.col("line") != "") & ~is_valid_header)
        )
        .withColumn("fields", parsing.split_fields(F.col("line")))
        .withColumns(
            {
                name: F.get("fields", F.get("layout", i))
                for i, name in enumerate(text_columns)
            }
        )
        .withColumns({name: parsing.unquote(F.col(name)) for name in text_columns})
        .withColumns(
            {name: parsing.null_if_missing(F.col(name)) for name in text_columns}
        )
    )


def _rejection_reason() -> Column:
    reason = F.when(F.isnull("layout"), "header").when(
        ~F.array_size("fields").eqNullSafe(F.col("width")), "fields"
    )
    for check_name, (fields, _) in _VALUE_CHECKS.items():
        parse_failures = (
            F.isnotnull(f"{field}_text") & F.isnull(field) for field in fields
        )
        reason = reason.when(reduce(operator.or_, parse_failures), check_name)
    return reason


@dataclass(frozen=True)
class ParsedCsv:
    """Parsed CSV batches, with one record per file, per reading and per rejected line."""

    records: DataFrame

    @classmethod
    def of_texts(cls, texts: DataFrame) -> "ParsedCsv":
        """Parse a DataFrame of whole files with ``file_name`` and ``content`` columns.

        Lines are repartitioned only if the input partitions are heavily skewed.
        """
        lines = extract_lines_from_texts(texts)
        shuffle_partitions = get_shuffle_partitions(texts.sparkSession)
        partition_sizes = texts.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("content")).alias("bytes")
        )
        max_bytes, total_bytes = partition_sizes.agg(
            F.max("bytes"), F.sum("bytes")
        ).first()
        if total_bytes and max_bytes > max(
            _MIN_REPARTITION_BYTES, 2 * total_bytes / shuffle_partitions
        ):
            num_partitions = min(
                shuffle_partitions, 4 * total_bytes // _MIN_REPARTITION_BYTES
            )
            lines = lines.repartition(num_partitions, "file_name", "line_no")
        return cls.of_lines(lines)

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "ParsedCsv":
        """Parse the output of ``extract_lines_from_texts`` or ``extract_lines_from_splits``."""
        parsed_columns = {
            field: parse(F.col(f"{field}_text"))
            for fields, parse in _VALUE_CHECKS.values()
            for field in fields
        }
        is_file = F.col("line_no") == 0
        is_rejected = F.isnotnull("reason")
        record = F.struct(
            *READING_FIELDS,
            F.col("line_no").cast("bigint").alias("line_no"),
            "reason",
            F.when(is_file | is_rejected, F.col("line")).alias("line"),
            "unterminated",
            F.when(is_file, "file")
            .when(is_rejected, "rejected")
            .otherwise("reading")
            .name("kind"),
        )
        raw_fields_df = _extract_raw_fields(lines).drop("header_no")
        return cls(
            # Split Spark's generated code in two; otherwise it is too large for the JVM to compile.
            raw_fields_df.select(
                F.inline_outer(F.array(F.struct(*raw_fields_df.columns)))
            )
            .withColumns({**parsed_columns, "machine_id": F.col("machine_id_text")})
            .withColumn("reason", F.when(~is_file, _rejection_reason()))
            # Block predicate pushdown, which would repeat the parsing for each filtered column.
            .select("file_name", F.inline_outer(F.array(record)))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, paths_by_kind: Mapping[str, Sequence[str]]
    ) -> "ParsedCsv":
        """Load saved records from each kind's folders or files, with the path in ``stored_in``."""

        def read_kind(kind: str) -> DataFrame:
            file_path = (
                F.col("_metadata.file_path") if paths_by_kind.get(kind) else F.lit("")
            )
            df = read_parquet(spark, _RECORD_SCHEMA, *paths_by_kind.get(kind, ()))
            return df.withColumns({"kind": F.lit(kind), "stored_in": file_path})

        return cls(reduce(DataFrame.unionByName, map(read_kind, RECORD_KINDS)))

    def with_readings(self, files: DataFrame, readings: DataFrame) -> "ParsedCsv":
        """Add files whose readings need no parsing, such as Parquet batches."""
        records = self.records
        for kind, df in (("file", files.select("file_name")), ("reading", readings)):
            df = df.withColumns({"kind": F.lit(kind), "unterminated": F.lit(False)})
            records = records.unionByName(df, allowMissingColumns=True)
        return ParsedCsv(records)

    def save(self, path: str) -> "ParsedCsv":
        """Write all records in a single pass, log any rejections and return the saved records."""
        spark = self.records.sparkSession
        self.records.write.partitionBy("kind").parquet(path)
        for kind in RECORD_KINDS:
            Folder(spark, f"{path}/kind={kind}").make()
        saved = self.load(
            spark, {kind: [f"{path}/kind={kind}"] for kind in RECORD_KINDS}
        )
        if rejection_counts := dict(
            saved.rejected().groupBy("reason").count().collect()
        ):
            log.warning("Rejected CSV lines, by reason: %s", rejection_counts)
        return saved

    def materialized(self) -> "ParsedCsv":
        """Materialize the records in scratch storage so that they are parsed only once."""
        return self.save(create_scratch_folder(self.records.sparkSession) / "records")

    def files(self) -> DataFrame:
        """Return the name of each file, including empty files."""
        return self._of_kind("file").select("file_name")

    def readings(self, *extra_columns: str) -> DataFrame:
        """Return one uncleaned reading per accepted line, with its ``file_name``."""
        return self._of_kind("reading").select(
            *READING_WITH_FILE_SCHEMA.names, *extra_columns
        )

    def rejected(self) -> DataFrame:
        """Return each rejected line with its file name, line number and first matching reason."""
        return self._of_kind("rejected").select(
            "file_name", "line_no", "reason", "line"
        )

    def verdicts(self) -> DataFrame:
        """Summarize each file's status, line counts, time range and possible truncation."""
        accepted_count = F.count_if(F.col("kind") == "reading")
        rejected_count = F.count("reason")
        accepted_timestamp = F.when(F.col("kind") == "reading", F.col("timestamp"))
        status = (
            F.when(F.count("line") == 0, "empty")
            .when(F.bool_or(F.col("reason") == "header"), "bad_header")
            .when(rejected_count > 0, "damaged")
            .when(accepted_count == 0, "header_only")
            .otherwise("ok")
        )
        return self.records.groupBy("file_name").agg(
            status.alias("status"),
            accepted_count.alias("accepted"),
            rejected_count.alias("rejected"),
            F.bool_or("unterminated").alias("unterminated"),
            F.min(accepted_timestamp).alias("first_time"),
            F.max(accepted_timestamp).alias("last_time"),
        )

    def suspect_files(self) -> DataFrame:
        """Return files to quarantine and the ``reason``, 'infinite' ahead of 'unterminated'."""
        has_infinite_value = reduce(
            operator.or_, (F.abs(sensor) == float("inf") for sensor in SENSORS)
        )
        reason = F.when(has_infinite_value, "infinite").when(
            F.col("unterminated"), "unterminated"
        )
        flagged_df = self.records.select("file_name", reason.alias("reason")).dropna()
        return flagged_df.groupBy("file_name").agg(F.min("reason").alias("reason"))

    def _of_kind(self, kind: str) -> DataFrame:
        return self.records.filter(F.col("kind") == kind)
