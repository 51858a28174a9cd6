"""Frequencies and severity breakdowns of the study tables.

Each job takes a session and a folder of Parquet tables and returns a
DataFrame. A breakdown is one grouped count over the clean table, with
partial aggregation before its single small shuffle; the only other
shuffle is the de-duplication of the year's reports, by id and the columns
that the breakdown needs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.functions import bare_name, recode_patterns
from roadsight.functions.grading import MODERATE, NO_INJURY, SERIOUS
from roadsight.functions.positions import is_known_position, rounded_degrees
from roadsight.operators.cleaning import exclude_value
from roadsight.operators.lookup import lookup_exact
from roadsight.operators.profiling import contingency, count_order, null_counts, top_counts, top_per_group, value_counts
from roadsight.plans import study
from roadsight.sources.sinks import output_dir, write_and_read, write_table


def _clean(spark: SparkSession, source: str, config: study.StudyConfig, columns: list[str]) -> DataFrame:
    return study.clean_values(study.load_inputs(spark, source), columns, config)


def _binned(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    return study.binned(study.load_inputs(spark, source), config)


def _scoped(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    return study.scoped(study.load_inputs(spark, source), config)


def sorted_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Grouped counts by ``keys``, ordered by count descending then keys ascending (NULLs last)."""
    return contingency(df, keys).orderBy(*count_order(keys))


def clean_incidents(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Build the clean study table, write it and return the written table."""
    return write_and_read(
        study.clean(study.load_inputs(spark, source), config), output_dir(spark, source, "clean_incidents", str(config.year))
    )


def scoped_incidents(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Reports of the study year with the seven study columns and a parsed date."""
    return _scoped(spark, source, config)


def binned_incidents(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Scoped reports with the borough filled and the five binned columns."""
    return _binned(spark, source, config)


def raw_factor_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Frequency of every raw first-vehicle factor text of the year, before cleaning."""
    return sorted_counts(_scoped(spark, source, config), ["factor"])


def raw_vehicle_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Frequency of every raw first-vehicle type text of the year, before binning."""
    return sorted_counts(_scoped(spark, source, config), ["vehicle"])


def factor_bin_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Frequency of each factor group; unmatched and missing factors form the NULL group."""
    return sorted_counts(
        study.with_factor_group(_scoped(spark, source, config), study.load_inputs(spark, source)), ["contributing_factor_binned"]
    )


def vehicle_bin_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Frequency of each vehicle group after the ordered substring rules."""
    return sorted_counts(
        study.with_vehicle_group(_scoped(spark, source, config), study.load_inputs(spark, source), config), ["vehicle_type"]
    )


def time_of_day_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """How the year's reports spread over the four periods of the day."""
    return sorted_counts(study.with_time_of_day(_scoped(spark, source, config), config), ["time_of_day"])


def binned_null_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """NULLs in each of the 12 binned columns, the check before incomplete rows drop."""
    return null_counts(_binned(spark, source, config), study.COMPLETE_COLUMNS)


def severity_counts(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows at each severity grade."""
    return value_counts(_clean(spark, source, config, ["severity_level"]), "severity_level").orderBy(*count_order(["severity_level"]))


def borough_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by borough and severity, without the filled unknown borough."""
    rows = exclude_value(_clean(spark, source, config, ["borough", "severity_level"]), "borough", config.excluded_borough)
    return sorted_counts(rows, ["borough", "severity_level"])


def time_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by period of the day and severity."""
    return sorted_counts(_clean(spark, source, config, ["time_of_day", "severity_level"]), ["time_of_day", "severity_level"])


def month_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by calendar month and severity."""
    return sorted_counts(_clean(spark, source, config, ["month", "severity_level"]), ["month", "severity_level"])


def borough_time_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by borough, period of the day and severity, without the unknown borough."""
    rows = exclude_value(_clean(spark, source, config, ["borough", "time_of_day", "severity_level"]), "borough", config.excluded_borough)
    return sorted_counts(rows, ["borough", "time_of_day", "severity_level"])


def factor_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by factor group and severity."""
    return sorted_counts(_clean(spark, source, config, ["contributing_factor_binned", "severity_level"]), ["contributing_factor_binned", "severity_level"])


def vehicle_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by vehicle group and severity."""
    return sorted_counts(_clean(spark, source, config, ["vehicle_type", "severity_level"]), ["vehicle_type", "severity_level"])


def hour_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by clock hour and severity, a finer view than the periods of the day."""
    return sorted_counts(_clean(spark, source, config, ["crash_hour", "severity_level"]), ["crash_hour", "severity_level"])


def factor_vehicle_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by factor group, vehicle group and severity together."""
    return sorted_counts(_clean(spark, source, config, ["contributing_factor_binned", "vehicle_type", "severity_level"]), ["contributing_factor_binned", "vehicle_type", "severity_level"])


def time_vehicle_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by period of the day, vehicle group and severity."""
    return sorted_counts(_clean(spark, source, config, ["time_of_day", "vehicle_type", "severity_level"]), ["time_of_day", "vehicle_type", "severity_level"])


# Day names in the order of ISO day numbers 1 (Monday) to 7 (Sunday).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _iso_weekday(date: str) -> Column:
    return (F.weekday(date) + F.lit(1)).cast("int")


def weekday_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by day of the week and severity, with the ISO day number (1 is Monday)."""
    iso_day = _iso_weekday("crash_date")
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), iso_day)
    rows = _clean(spark, source, config, ["crash_date", "severity_level"]).select(iso_day.alias("weekday_number"), names.alias("weekday"), "severity_level")
    return contingency(rows, ["weekday_number", "weekday", "severity_level"]).orderBy("weekday_number", "severity_level")


def weekday_hour_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean rows by ISO day of the week, clock hour and severity: weekday rush hours against weekend nights."""
    rows = _clean(spark, source, config, ["crash_date", "crash_hour", "severity_level"])
    return contingency(rows.withColumn("weekday", _iso_weekday("crash_date")), ["weekday", "crash_hour", "severity_level"])


def top_severity_groups(spark: SparkSession, source: str, n: int = 20, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """The ``n`` largest borough / time-of-day / severity groups, ranked 1..n."""
    keys = ["borough", "time_of_day", "severity_level"]
    rows = exclude_value(_clean(spark, source, config, keys), "borough", config.excluded_borough)
    ranked = top_counts(contingency(rows, keys), keys, n=n, rank="rank")
    return ranked.select("rank", *keys, "count")


def casualties_by_borough_month(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Persons injured and killed, crashes and serious crashes, by borough and month."""
    return (
        _clean(spark, source, config, ["borough", "month", "injured", "killed", "severity_level"])
        .groupBy("borough", "month")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.sum("injured").cast("bigint").alias("injured"),
            F.sum("killed").cast("bigint").alias("killed"),
            F.count_if(F.col("severity_level") == SERIOUS).alias("serious_crashes"),
        )
        .orderBy("borough", "month")
    )


def injury_share_by_borough(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Per borough: crashes, crashes with anyone hurt or killed, casualties and the injury share."""
    return (
        _clean(spark, source, config, ["borough", "injured", "killed", "severity_level"])
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_if(F.col("severity_level") != NO_INJURY).alias("injury_crashes"),
            F.sum("injured").cast("bigint").alias("injured"),
            F.sum("killed").cast("bigint").alias("killed"),
        )
        .withColumn("injury_share", F.col("injury_crashes").cast("double") / F.col("crashes").cast("double"))
        .orderBy("borough")
    )


def vehicle_injury_rates(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Per vehicle group: crashes, the share with anyone hurt and the mean persons injured."""
    return (
        _clean(spark, source, config, ["vehicle_type", "injured", "severity_level"])
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_if(F.col("severity_level") != NO_INJURY).alias("injury_crashes"),
            F.avg(F.col("injured").cast("double")).alias("mean_injured"),
        )
        .withColumn("injury_share", F.col("injury_crashes").cast("double") / F.col("crashes").cast("double"))
        .select("vehicle_type", "crashes", "injury_crashes", "injury_share", "mean_injured")
        .orderBy("vehicle_type")
    )


def top_factor_groups_per_borough(spark: SparkSession, source: str, n: int = 3, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """The ``n`` most frequent factor groups of each borough, ranked 1..n."""
    counts = contingency(_clean(spark, source, config, ["borough", "contributing_factor_binned"]), ["borough", "contributing_factor_binned"])
    ranked = top_per_group(counts, ["borough"], ["contributing_factor_binned"], n)
    return ranked.select("borough", "rank", "contributing_factor_binned", "count").orderBy("borough", "rank")


def _with_report_columns(spark: SparkSession, source: str, config: study.StudyConfig, clean: list[str], raw: list[str]) -> DataFrame:
    """Columns of the clean table with further columns of the same reports."""
    config = replace(config, columns=config.columns | {name: name for name in raw})
    return _clean(spark, source, config, [*clean, *raw])


def street_hotspots(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean reports and casualties per street, ranked within each borough, to find dangerous corridors.

    Case and outer white space of street names don't count; reports without a street are left out.
    """
    rows = _with_report_columns(spark, source, config, ["borough", "injured", "killed"], ["on_street_name"])
    streets = (
        rows.withColumn("street", bare_name("on_street_name"))
        .where(F.col("street") != "")
        .groupBy("borough", "street")
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.sum("injured").cast("bigint").alias("injured"),
            F.sum("killed").cast("bigint").alias("killed"),
        )
    )
    order = Window.partitionBy("borough").orderBy(F.desc("collisions"), "street")
    ranked = streets.withColumn("rank", F.row_number().over(order))
    return ranked.select("borough", "street", "rank", "collisions", "injured", "killed")


ROAD_USERS = {"pedestrians": "pedestrians", "cyclists": "cyclist", "motorists": "motorist"}


def road_user_casualties(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Pedestrians, cyclists and motorists hurt in clean reports, per borough and vehicle group.

    `mismatches` counts the reports whose parts don't add up to their totals; those reports are
    also written, with parts and totals, to the table `casualty_mismatches` in the workspace.
    """
    parts = {f"{user}_{harm}": f"number_of_{raw}_{harm}" for harm in ("injured", "killed") for user, raw in ROAD_USERS.items()}
    rows = _with_report_columns(spark, source, config, ["borough", "vehicle_type", "injured", "killed"], list(parts.values()))
    rows = rows.select(
        "collision_id", "borough", "vehicle_type", "injured", "killed",
        *[F.coalesce(F.col(raw), F.lit(0)).alias(name) for name, raw in parts.items()],
    )
    differs = F.lit(False)
    for harm in ("injured", "killed"):
        differs = differs | (sum(F.col(f"{user}_{harm}") for user in ROAD_USERS) != F.col(harm))
    rows = rows.withColumn("differs", differs)
    write_table(rows.where("differs").drop("differs"), output_dir(spark, source, "casualty_mismatches", str(config.year)))
    order = [f"{user}_{harm}" for user in ROAD_USERS for harm in ("injured", "killed")]
    return rows.groupBy("borough", "vehicle_type").agg(
        F.count(F.lit(1)).alias("collisions"),
        *[F.sum(name).cast("bigint").alias(name) for name in order],
        F.sum("injured").cast("bigint").alias("persons_injured"),
        F.sum("killed").cast("bigint").alias("persons_killed"),
        F.count_if("differs").alias("mismatches"),
    )


def geo_cells(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean reports per map cell of a thousandth of a degree; missing and zero positions are counted apart."""
    rows = _with_report_columns(spark, source, config, [], ["latitude", "longitude"])
    zero = (F.col("latitude") == 0) | (F.col("longitude") == 0)
    position = F.when(~is_known_position("latitude", "longitude"), "missing").when(zero, "zero").otherwise("cell")
    rows = rows.withColumn("position", position)

    def cell(degrees: str) -> Column:
        return F.when(F.col("position") == "cell", rounded_degrees(degrees, 3))

    cells = rows.groupBy("position", cell("latitude").alias("cell_latitude"), cell("longitude").alias("cell_longitude"))
    return cells.agg(F.count(F.lit(1)).alias("collisions"))


def second_factor_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean reports by the factor groups of the first and the second vehicle and severity.

    A second factor that is missing or in no group counts as NULL, a group of its own.
    """
    second = "contributing_factor_vehicle_2"
    rows = _with_report_columns(spark, source, config, ["contributing_factor_binned", "severity_level"], [second])
    groups = study.load_inputs(spark, source).factor_groups
    rows = lookup_exact(rows, groups, second, "factor", "factor_group", "second_factor_group")
    rows = rows.withColumnRenamed("contributing_factor_binned", "first_factor_group")
    return contingency(rows, ["first_factor_group", "second_factor_group", "severity_level"])


def vehicle_pair_severity(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Which vehicle groups meet in clean reports, and how severely, over all three recorded vehicles.

    A pair has no order, and a report counts once for each different pair of groups it has.
    """
    others = ["vehicle_type_code_2", "vehicle_type_code_3"]
    rows = _with_report_columns(spark, source, config, ["vehicle_type", "severity_level"], others)
    rules = [(pattern, group) for _, pattern, group in study.vehicle_rule_list(study.load_inputs(spark, source).vehicle_rules)]
    groups = {name: F.when(F.col(name).isNotNull(), recode_patterns(name, rules, config.vehicle_default)) for name in others}
    rows = rows.withColumns(groups)
    pairs = [
        F.when(
            F.col(one).isNotNull() & F.col(other).isNotNull(),
            F.struct(F.least(one, other).alias("vehicle_a"), F.greatest(one, other).alias("vehicle_b")),
        )
        for one, other in (("vehicle_type", others[0]), ("vehicle_type", others[1]), (others[0], others[1]))
    ]
    met = rows.select("severity_level", F.inline(F.array_distinct(F.array_compact(F.array(*pairs)))))
    return met.groupBy("vehicle_a", "vehicle_b", "severity_level").agg(F.count(F.lit(1)).alias("collisions"))


def severity_cube(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Clean reports for every combination of the study's five attributes, with all subtotals.

    An attribute is NULL where a row counts all of its values; clean reports have no NULL themselves.
    Reports are counted by all five attributes first, so that subtotals add up a few thousand groups
    and not the reports.
    """
    attributes = ["borough", "time_of_day", "month", "contributing_factor_binned", "vehicle_type"]
    grades = {"no_injury": NO_INJURY, "moderate": MODERATE, "serious": SERIOUS}
    rows = _clean(spark, source, config, [*attributes, "severity_level", "injured", "killed"])
    finest = rows.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("collisions"),
        *[F.count_if(F.col("severity_level") == grade).alias(name) for name, grade in grades.items()],
        *[F.sum(name).cast("bigint").alias(name) for name in ("injured", "killed")],
    )
    return finest.cube(*attributes).agg(*[F.sum(name).alias(name) for name in ("collisions", *grades, "injured", "killed")])
