"""Threshold rule that scores failure risk by comparing sensor values with machine baselines."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import nan_to_null
from millwright.operators.cleaning import clean_readings
from millwright.operators.skew import lookup_join
from millwright.schema import BASELINE_COLUMNS, READING_FIELDS

# A reading is an excursion if any sensor exceeds its baseline by more than its margin.
EXCURSION_MARGINS = {"temperature": 6.0, "vibration": 0.6, "current": 2.0}


@dataclass(frozen=True)
class ExcursionRule:
    """The margins that define an excursion, and the failure probability with and without one."""

    margins: Mapping[str, float] = field(default_factory=EXCURSION_MARGINS.copy)
    excursion_risk: float = 0.25
    normal_risk: float = 0.001

    def limits(self, baselines: DataFrame) -> DataFrame:
        """Return each machine's upper threshold per sensor, or null if the baseline is missing."""
        return baselines.select(
            "machine_id",
            *(
                (nan_to_null(BASELINE_COLUMNS[sensor]) + margin).alias(
                    f"{sensor}_limit"
                )
                for sensor, margin in self.margins.items()
            ),
        )

    def flags(self) -> dict[str, Column]:
        """Return an over-threshold flag per sensor, for readings joined to ``limits``."""
        return {
            f"{sensor}_high": F.col(sensor) > F.col(f"{sensor}_limit")
            for sensor in self.margins
        }

    def excursion(self) -> Column:
        """Combine ``flags`` with OR: true if any is true, else null if any is null, else false."""
        return reduce(operator.or_, self.flags().values())

    def risk(self, excursion: Column) -> Column:
        """Return the failure probability, or null where ``excursion`` is null."""
        return F.when(excursion, self.excursion_risk).when(~excursion, self.normal_risk)

    def high_sensors(self) -> Column:
        """Return the comma-separated names of the flagged sensors in ``apply_rule`` output."""
        sensor_names = (
            F.when(F.col(f"{sensor}_high"), sensor) for sensor in self.margins
        )
        return F.concat_ws(",", *sensor_names)


DEFAULT_RULE = ExcursionRule()


def join_baselines(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Left join readings to their machine's baseline values; unmatched machines get nulls."""
    lookup_df = baselines.select("machine_id", *BASELINE_COLUMNS.values())
    return lookup_join(readings, lookup_df, ["machine_id"]).select(
        *READING_FIELDS, *BASELINE_COLUMNS.values()
    )


def apply_rule(
    df: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Add the rule's flags, ``excursion`` and ``risk`` to clean readings. Supports streaming."""
    rule_columns = {
        **rule.flags(),
        "excursion": rule.excursion(),
        "risk": rule.risk(rule.excursion()),
    }
    return (
        lookup_join(df, rule.limits(baselines), ["machine_id"])
        .withColumns(rule_columns)
        .select(*df.columns, *rule_columns)
    )


def flag_excursions(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Return clean readings with a flag per monitored sensor and an overall ``excursion`` flag."""
    return apply_rule(clean_readings(readings), baselines, rule).select(
        "machine_id", "timestamp", *rule.margins, *rule.flags(), "excursion"
    )


def compute_risk_scores(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Return clean readings with the rule's failure probability."""
    return apply_rule(clean_readings(readings), baselines, rule).select(
        *READING_FIELDS, "risk"
    )


def build_risk_alerts(
    readings: DataFrame, baselines: DataFrame, rule: ExcursionRule = DEFAULT_RULE
) -> DataFrame:
    """Return one alert per excursion, listing the sensors over threshold. Supports streaming."""
    return (
        apply_rule(clean_readings(readings), baselines, rule)
        .filter("excursion")
        .select(
            "machine_id",
            "timestamp",
            *rule.margins,
            rule.high_sensors().alias("sensors"),
        )
    )
