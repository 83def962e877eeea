"""Export readings in the collectors' CSV format."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millwright.functions.numbers import nan_to_null, round_thousandths
from millwright.functions.times import batch_stamp, iso_text
from millwright.schema import LABEL, READING_SCHEMA, SENSORS
from millwright.sources.folders import StrPath, literal_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def round_readings(readings: DataFrame) -> DataFrame:
    """Round sensor values to three decimal places and replace NaN with null."""
    return readings.withColumns(
        {name: nan_to_null(name) for name in SENSORS}
    ).withColumns({name: round_thousandths(name) for name in SENSORS})


def export_batches(
    readings: DataFrame, raw_dir: StrPath, rows_per_file: int = 100_000
) -> None:
    """Append the readings to a raw folder as uniquely named CSV files with a header row."""
    export_df = round_readings(readings).select(
        iso_text("timestamp").alias("timestamp"), "machine_id", *SENSORS, LABEL
    )
    writer = export_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    )
    writer.csv(os.fspath(raw_dir), mode="append")


def read_exported_batches(spark: SparkSession, raw_dir: StrPath) -> DataFrame:
    """Read the output of ``export_batches``, with each timestamp as raw text and as a batch stamp.

    Only empty fields are treated as null, so a machine ID such as ``NA`` is preserved.
    """
    schema = StructType(
        [StructField("timestamp", StringType()), *READING_SCHEMA.fields[1:]]
    )
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True, pathGlobFilter="*.csv").csv(
        literal_path(raw_dir), schema, mode="FAILFAST"
    )
    return df.select(
        F.col("timestamp").alias("timestamp_text"),
        batch_stamp(F.col("timestamp").try_cast("timestamp")).alias("batch_stamp"),
        *schema.names[1:],
    )
