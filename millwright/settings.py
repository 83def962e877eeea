"""Performance tuning options, set through the Spark configuration. None of them affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark configuration option with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Groups with at most this many rows are too small to be worth splitting.
MIN_SPLIT_ROWS = IntSetting("spark.millwright.minSplitRows", 200_000)
# Approximate maximum rows per task in a window sort, regardless of the session's partition count.
MAX_SORT_ROWS = IntSetting("spark.millwright.maxSortRows", 500_000)
# Maximum measured size of a lookup table that can be broadcast.
MAX_BROADCAST_BYTES = IntSetting("spark.millwright.maxBroadcastBytes", 64 * 2**20)
# Number of salt buckets per key when a streaming query cannot broadcast.
STREAM_SALTS = IntSetting("spark.millwright.streamSalts", 16)
# CSV files above this size are read in parallel as multiple splits.
MAX_WHOLE_FILE_BYTES = IntSetting("spark.millwright.maxWholeFileBytes", 16 * 2**20)
# Maximum new files per micro-batch of a Parquet stream; the rest are deferred to the next one.
MAX_FILES_PER_BATCH = IntSetting("spark.millwright.maxFilesPerBatch", 100_000)
# Approximate maximum binned rows per task when computing a forest's split statistics.
MAX_TASK_EXAMPLES = IntSetting("spark.millwright.maxTaskExamples", 3_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
