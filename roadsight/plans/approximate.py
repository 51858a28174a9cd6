"""Cheap approximate profiles and dashboards for very large report sets.

Sketches replace the exact jobs' shuffles of values: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged
as fixed-size partial aggregates.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.positions import has_position, rounded_degrees
from roadsight.operators.cleaning import exclude_value, one_per_key
from roadsight.operators.profiling import approx_distinct_profile as distinct_profile
from roadsight.operators.sketches import distinct_sketches, estimates, joined_ranges
from roadsight.plans import study
from roadsight.plans.places import COORDINATES
from roadsight.sources.readers import read_table
from roadsight.sources.sinks import output_dir, write_and_read

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Quantile summaries answer within 1 / QUANTILE_ACCURACY of the rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct non-NULL values of every raw report column, in one pass."""
    return distinct_profile(read_table(spark, source, "crashes"), rsd=DISTINCT_RSD)


def approx_clock_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Row count and approximate quartiles of the fractional crash hour per borough and severity."""
    clean = study.clean(study.load_inputs(spark, source))
    q = F.percentile_approx("time_continuous", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        clean.groupBy("borough", "severity_level")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select(
            "borough",
            "severity_level",
            "rows",
            F.col("__q")[0].alias("q1"),
            F.col("__q")[1].alias("median"),
            F.col("__q")[2].alias("q3"),
        )
        .orderBy("borough", "severity_level")
    )


def approx_top_vehicle_texts(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Vehicle texts carried by at least ``share`` of all distinct reports, with their counts.

    The bound asked of an estimate (0.1% of all reports) is tighter than a
    sketch of affordable size gives for the heaviest texts, so counts are
    exact: only (collision_id, text) pairs are de-duplicated, then counted
    per text; the number of reports is counted beforehand.
    """
    crashes = read_table(spark, source, "crashes")
    pairs = one_per_key(
        crashes.select("collision_id", F.col("vehicle_type_code_1").alias("vehicle")), "collision_id", exact_copies=True
    )
    counts = pairs.groupBy("vehicle").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = crashes.agg(F.count_distinct("collision_id")).first()[0]
    return (
        counts.where(F.col("vehicle").isNotNull() & (F.col("count_estimate") >= F.lit(share * total)))
        .select("vehicle", "count_estimate")
        .orderBy(F.col("count_estimate").desc(), "vehicle")
    )


def approx_borough_severity(spark: SparkSession, source: str) -> DataFrame:
    """Estimated clean reports per borough and severity, without the unknown borough.

    Repeated reports are not shuffled away: each group counts its distinct
    collision_ids with a HyperLogLog++ sketch, so the only shuffle carries
    one small sketch per group and task.
    """
    rows = exclude_value(study.clean_copies(study.load_inputs(spark, source)), "borough", study.DEFAULT.excluded_borough)
    return (
        rows.groupBy("borough", "severity_level")
        .agg(F.approx_count_distinct("collision_id", DISTINCT_RSD).alias("count_estimate"))
        .orderBy(F.col("count_estimate").desc(), "borough", "severity_level")
    )


def daily_sketches(
    spark: SparkSession, source: str, lengths: tuple[int, ...] = (7, 28, 365), config: study.StudyConfig = study.DEFAULT
) -> DataFrame:
    """Estimated number of different places with collisions in the days up to each day of the study year.

    A place is a map cell of a thousandth of a degree. A small summary of the places of every day, of all
    years, is written to the table `daily_places` in the workspace; the ranges are answered from it alone.
    """
    every_year = replace(study.every_year(config), columns=config.columns | {name: name for name in COORDINATES})
    reports = study.clean_copies(study.load_inputs(spark, source), every_year).where(has_position(*COORDINATES))
    daily = distinct_sketches(reports.withColumnRenamed("crash_date", "day"), ["day"], [rounded_degrees(name, 3) for name in COORDINATES])
    sketches, covered = write_and_read(daily, output_dir(spark, source, "daily_places")), 1

    first, last = (F.make_date(F.lit(config.year), F.lit(month), F.lit(day)) for month, day in ((1, 1), (12, 31)))
    year = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    answers = []
    for days in sorted(lengths):
        sketches, covered = joined_ranges(sketches, "day", covered, days), days
        found = year.join(estimates(sketches, ["day"], "places_estimate"), "day", "left")
        answers.append(found.select("day", F.lit(days).alias("days"), F.coalesce("places_estimate", F.lit(0)).alias("places_estimate")))
    return reduce(DataFrame.union, answers)
