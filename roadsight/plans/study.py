"""The collision study's configuration and its four table stages.

    crashes --scoped--> one report per collision_id in the study year, 7 columns
            --binned--> borough filled; factor, vehicle, month, hour, time of day binned
            --clean---> complete rows with fractional hour and severity grade
            --weighted> binary injury label and inverse-frequency class weight

Every stage is a lazy DataFrame over the raw tables; nothing is collected
except the ten vehicle rules, which become one CASE expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadsight.functions import (
    bin_ranges,
    binary_label,
    clock_hour,
    date_part,
    fractional_hour,
    parse_date,
    recode_patterns,
    rule_order_of,
    severity_level,
)
from roadsight.functions.grading import NO_INJURY
from roadsight.operators.cleaning import drop_incomplete, fill_missing, filter_year, one_per_key, select_columns
from roadsight.operators.lookup import lookup_exact, ordered_rules
from roadsight.operators.sampling import attach_weights, class_weights
from roadsight.sources.readers import read_table


@dataclass(frozen=True)
class StudyConfig:
    """Names, year and thresholds of the study; defaults are the collision study's.

    Without a ``year`` the study takes every report with a valid date. Raw columns added to
    ``columns`` are carried along, for breakdowns that need more of a report.
    """

    year: int | None = 2022
    borough_fill: str = "other"
    excluded_borough: str = "other"
    date_format: str = "M/d/yyyy"
    max_moderate: int = 4
    negative_level: str = NO_INJURY
    vehicle_default: str = "other"
    # Periods of the day as half-open hour ranges; any other hour is the default.
    day_periods: tuple[tuple[int, int, str], ...] = (
        (6, 12, "morning"),
        (12, 18, "afternoon"),
        (18, 24, "evening"),
    )
    day_period_default: str = "midnight"
    # Raw report column -> study column.
    columns: dict[str, str] = field(
        default_factory=lambda: {
            "collision_id": "collision_id",
            "crash_date": "crash_date",
            "crash_time": "crash_time",
            "borough": "borough",
            "number_of_persons_injured": "injured",
            "number_of_persons_killed": "killed",
            "contributing_factor_vehicle_1": "factor",
            "vehicle_type_code_1": "vehicle",
        }
    )


DEFAULT = StudyConfig()

SCOPED_COLUMNS = ["collision_id", "crash_date", "crash_time", "borough", "injured", "killed", "factor", "vehicle"]
BINNED_COLUMNS = SCOPED_COLUMNS + ["contributing_factor_binned", "vehicle_type", "month", "crash_hour", "time_of_day"]
# Columns that must all be present for a row to be clean.
COMPLETE_COLUMNS = BINNED_COLUMNS[1:]
CLEAN_COLUMNS = BINNED_COLUMNS + ["time_continuous", "severity_level"]
WEIGHTED_COLUMNS = CLEAN_COLUMNS + ["level_index", "weight"]


class StudyInputs:
    """The raw report table and the two rule tables, each opened when it is first needed."""

    def __init__(self, spark: SparkSession, source: str, reports: DataFrame | None = None):
        self._spark, self._source, self._reports = spark, source, reports

    @cached_property
    def crashes(self) -> DataFrame:
        return self._reports if self._reports is not None else read_table(self._spark, self._source, "crashes")

    @cached_property
    def factor_groups(self) -> DataFrame:
        return read_table(self._spark, self._source, "factor_groups")

    @cached_property
    def vehicle_rules(self) -> DataFrame:
        return read_table(self._spark, self._source, "vehicle_rules")


def load_inputs(spark: SparkSession, source: str, reports: DataFrame | None = None) -> StudyInputs:
    """The study's tables in a folder of Parquet tables.

    ``reports`` replaces the ``crashes`` table, e.g. with the amended
    current reports, while the rule tables still come from ``source``.
    """
    return StudyInputs(spark, source, reports)


def study_columns(crashes: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """The seven study columns and the report key, renamed, with the date still as text."""
    return select_columns(crashes, config.columns)


def dated(crashes: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Study columns with ``crash_date`` parsed; invalid or NULL dates become NULL."""
    return study_columns(crashes, config).withColumn("crash_date", parse_date("crash_date", config.date_format))


def scoped(inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """One row per collision_id whose valid date lies in the study year.

    The year filter runs before the de-duplication shuffle (copies are
    exact, so the order does not change the result), so only the year's
    rows are shuffled.
    """
    rows = dated(inputs.crashes, config)
    rows = filter_year(rows, "crash_date", config.year)
    return one_per_key(rows, "collision_id", exact_copies=True)


def vehicle_rule_list(vehicle_rules: DataFrame) -> list[tuple[int, str, str]]:
    """The ordered vehicle rules as ``(rule_order, pattern, vehicle_group)``."""
    rows = ordered_rules(vehicle_rules, "rule_order", ["pattern", "vehicle_group"])
    return [(r["rule_order"], r["pattern"], r["vehicle_group"]) for r in rows]


def with_factor_group(rows: DataFrame, inputs: StudyInputs) -> DataFrame:
    """Add the group of the first vehicle's factor by exact lookup."""
    return lookup_exact(rows, inputs.factor_groups, "factor", "factor", "factor_group", "contributing_factor_binned")


def with_vehicle_group(rows: DataFrame, inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """Add the group of the first vehicle by the ordered rules."""
    rules = [(pattern, group) for _, pattern, group in vehicle_rule_list(inputs.vehicle_rules)]
    return rows.withColumn("vehicle_type", recode_patterns("vehicle", rules, config.vehicle_default))


def with_time_of_day(rows: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Add the clock hour and the period of the day."""
    rows = rows.withColumn("crash_hour", clock_hour("crash_time"))
    return rows.withColumn("time_of_day", bin_ranges("crash_hour", config.day_periods, config.day_period_default))


def with_bins(rows: DataFrame, inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """Fill the borough and add the five binned columns to scoped-shaped rows."""
    filled = with_factor_group(fill_missing(rows, {"borough": config.borough_fill}), inputs)
    binned_rows = with_time_of_day(with_vehicle_group(filled, inputs, config), config)
    return binned_rows.withColumn("month", date_part("crash_date", "month"))


def binned(inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """Scoped rows with the borough filled and factor, vehicle, month, hour and time of day binned."""
    return with_bins(scoped(inputs, config), inputs, config).select(*BINNED_COLUMNS)


def vehicle_rule_order(inputs: StudyInputs):
    """Column: the number of the first vehicle rule matching ``vehicle``, NULL when none."""
    rules = vehicle_rule_list(inputs.vehicle_rules)
    return rule_order_of("vehicle", [(p, o) for o, p, _ in rules])


def completed(binned_rows: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Complete binned rows plus fractional clock hour and severity grade."""
    complete = drop_incomplete(binned_rows, COMPLETE_COLUMNS)
    return complete.withColumns(
        {
            "time_continuous": fractional_hour("crash_time"),
            "severity_level": severity_level("injured", "killed", config.max_moderate),
        }
    )


def clean(inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """The clean study table: complete binned rows with ``time_continuous`` and ``severity_level``."""
    return completed(binned(inputs, config), config).select(*CLEAN_COLUMNS)


def clean_copies(inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """Clean rows of the study year without collapsing repeated reports (no shuffle at all).

    For estimators that count distinct collision_ids themselves, such as
    sketches, which makes the de-duplication shuffle unnecessary.
    """
    rows = filter_year(dated(inputs.crashes, config), "crash_date", config.year)
    carried = [name for name in config.columns.values() if name not in SCOPED_COLUMNS]
    return completed(with_bins(rows, inputs, config), config).select(*CLEAN_COLUMNS, *carried)


def clean_values(inputs: StudyInputs, columns: Sequence[str], config: StudyConfig = DEFAULT) -> DataFrame:
    """The given columns of the clean table, one row per report, with its ``collision_id``.

    Reports are binned before their copies collapse, so that only the id and
    these columns are shuffled, not the texts they come from.
    """
    names = list(dict.fromkeys(["collision_id", *columns]))
    return one_per_key(clean_copies(inputs, config).select(*names), "collision_id", exact_copies=True)


def every_year(config: StudyConfig = DEFAULT) -> StudyConfig:
    """The same study over every report with a valid date."""
    return replace(config, year=None)


def clean_all_years(inputs: StudyInputs, config: StudyConfig = DEFAULT) -> DataFrame:
    """The clean table over every report with a valid date, whatever its year, plus ``year``."""
    rows = clean(inputs, every_year(config)).withColumn("year", date_part("crash_date", "year"))
    return rows.select("collision_id", "year", *CLEAN_COLUMNS[1:])


def labelled(clean_rows: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Clean rows with ``level_index``: 0 for the negative grade, else 1."""
    return clean_rows.withColumn("level_index", binary_label("severity_level", config.negative_level))


def weighted(clean_rows: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Labelled clean rows with the inverse-frequency ``weight`` of their class."""
    rows = labelled(clean_rows, config)
    weights = class_weights(rows, "level_index")
    return attach_weights(rows, weights, "level_index", max_classes=2).select(*WEIGHTED_COLUMNS)
