"""Column names and schemas shared by the readings and feature tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURED_SENSORS = ("temperature", "vibration", "pressure", "current")
SENSORS = (*MEASURED_SENSORS, "usage_hours")
LABEL = "failure"
READING_FIELDS = ("timestamp", "machine_id", *SENSORS, LABEL)

# Readings have no unique ID, so the remaining columns break timestamp ties.
SERIES_SORT_COLUMNS = ("timestamp", *SENSORS, LABEL)

# Maps each sensor with rolling statistics to its feature column prefix.
ROLLING_PREFIXES = {"temperature": "temp", "vibration": "vib", "current": "current"}
ROLLING_WINDOW_ROWS = 5


def rolling_column_name(
    sensor: str, statistic: str, window_size: int = ROLLING_WINDOW_ROWS
) -> str:
    """Return the name of a rolling feature column, such as ``temp_mean_5``."""
    return f"{ROLLING_PREFIXES[sensor]}_{statistic}_{window_size}"


ROLLING_FEATURES = tuple(
    rolling_column_name(sensor, statistic)
    for sensor in ROLLING_PREFIXES
    for statistic in ("mean", "std")
)
MODEL_FEATURES = (*SENSORS, *ROLLING_FEATURES)
FEATURE_TABLE_FIELDS = (*READING_FIELDS, *ROLLING_FEATURES, "ts_hours")

BASELINE_COLUMNS = {sensor: f"base_{sensor}" for sensor in MEASURED_SENSORS}

# File extensions of the reading batches that collectors upload.
BATCH_FORMATS = ("csv", "parquet")

READING_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("machine_id", StringType()),
        *(StructField(sensor, DoubleType()) for sensor in SENSORS),
        StructField(LABEL, LongType()),
    ]
)
READING_WITH_FILE_SCHEMA = StructType(
    [*READING_SCHEMA, StructField("file_name", StringType())]
)
FEATURE_TABLE_SCHEMA = StructType(
    [
        *READING_SCHEMA,
        *(StructField(name, DoubleType()) for name in (*ROLLING_FEATURES, "ts_hours")),
    ]
)
