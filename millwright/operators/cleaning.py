"""Filters for invalid readings, and a data quality audit of the rows they drop."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import is_missing
from millwright.operators.skew import HotKeys
from millwright.schema import LABEL, SENSORS


def is_complete() -> Column:
    """True if the reading has a value for every sensor."""
    return reduce(operator.and_, (~is_missing(sensor) for sensor in SENSORS))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop readings with a null or NaN sensor value."""
    return readings.filter(is_complete())


def drop_null_machine_ids(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``machine_id``. An empty string is a valid ID."""
    return readings.filter(F.isnotnull("machine_id"))


def drop_unlabeled(df: DataFrame) -> DataFrame:
    """Drop unlabeled rows. Call this after computing features, as rolling windows include them."""
    return df.filter(F.isnotnull(LABEL))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return complete readings that have a machine ID. Duplicates and null timestamps are kept."""
    return drop_null_machine_ids(drop_incomplete(readings))


def clean_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return clean readings with a non-null timestamp."""
    return clean_readings(readings).filter(F.isnotnull("timestamp"))


def find_hot_machines(readings: DataFrame, weight_col: str | None = None) -> HotKeys:
    """Find machines with too many rows for one task.

    Rows are counted before cleaning so that only the ID column is scanned. For pre-aggregated
    input, ``weight_col`` holds the number of readings that each row represents.
    """
    return HotKeys.measure(drop_null_machine_ids(readings), ["machine_id"], weight_col)


def filter_binary_labels(df: DataFrame) -> DataFrame:
    """Keep rows labeled 0 or 1."""
    return df.filter(F.col(LABEL).isin(0, 1))


def count_failures() -> Column:
    """Return an aggregate expression that counts rows labeled as failures."""
    return F.count_if(F.col(LABEL) == 1)


def build_cleaning_audit(readings: DataFrame) -> DataFrame:
    """Count missing sensor values and the readings dropped at each cleaning step, per machine."""
    complete = is_complete()
    has_machine_id = F.isnotnull("machine_id")
    has_label = F.isnotnull(LABEL)
    return readings.groupBy("machine_id").agg(
        F.count("*").alias("readings"),
        *(
            F.count_if(is_missing(sensor)).alias(f"missing_{sensor}")
            for sensor in SENSORS
        ),
        F.count_if(~complete).alias("incomplete"),
        F.count_if(complete & ~has_machine_id).alias("unkeyed"),
        F.count_if(complete & has_machine_id & ~has_label).alias("unlabeled"),
        F.count_if(complete & has_machine_id & has_label).alias("trainable"),
    )
