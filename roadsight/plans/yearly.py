"""The study's clean table and breakdowns over every year, not only the study year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.functions import date_part
from roadsight.operators.cleaning import exclude_value
from roadsight.operators.profiling import contingency
from roadsight.plans import study
from roadsight.sources.sinks import output_dir, write_and_read


def _values(spark: SparkSession, source: str, columns: list[str]) -> DataFrame:
    """The given columns of the clean reports of every year, with ``crash_date`` and ``year``."""
    rows = study.clean_values(study.load_inputs(spark, source), ["crash_date", *columns], study.every_year())
    return rows.withColumn("year", date_part("crash_date", "year"))


def clean_incidents_all_years(spark: SparkSession, source: str) -> DataFrame:
    """Write the clean table of every year partitioned by year and return the written table.

    The whole table is replaced: a year that has left the source leaves the table.
    """
    path = output_dir(spark, source, "clean_incidents_all_years")
    return write_and_read(study.clean_all_years(study.load_inputs(spark, source)), path, partition_by=["year"])


def yearly_borough_severity(spark: SparkSession, source: str) -> DataFrame:
    """Clean rows by year, borough and severity, without the unknown borough."""
    rows = exclude_value(_values(spark, source, ["borough", "severity_level"]), "borough", study.DEFAULT.excluded_borough)
    keys = ["year", "borough", "severity_level"]
    return contingency(rows, keys).orderBy("year", F.col("count").desc(), "borough", "severity_level")


def monthly_severity_trend(spark: SparkSession, source: str) -> DataFrame:
    """Clean rows per year, month and severity, with each grade's share of the month.

    The month totals are a window over the aggregated counts (at most
    three rows per month), not over the rows themselves.
    """
    counts = contingency(_values(spark, source, ["month", "severity_level"]), ["year", "month", "severity_level"])
    month_total = F.sum("count").over(Window.partitionBy("year", "month"))
    return (
        counts.withColumn("month_total", month_total)
        .withColumn("share", F.col("count").cast("double") / F.col("month_total").cast("double"))
        .orderBy("year", "month", "severity_level")
    )


PAST_DAYS = 28


def daily_borough_anomalies(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """How far each borough's reports on every day of the study year lie from the four weeks before.

    Days without reports count as 0. `score` is the distance from the mean of those weeks in
    standard deviations, NULL when all their days are alike. Reports are counted by day first,
    so that the windows hold about 400 rows per borough however many reports there are.
    """
    rows = exclude_value(_values(spark, source, ["borough"]), "borough", config.excluded_borough)
    first, last = F.make_date(F.lit(config.year), F.lit(1), F.lit(1)), F.make_date(F.lit(config.year), F.lit(12), F.lit(31))
    start = F.date_sub(first, PAST_DAYS)
    counts = rows.where(F.col("crash_date").between(start, last)).groupBy("borough", F.col("crash_date").alias("day"))
    counts = counts.agg(F.count(F.lit(1)).alias("collisions"))
    boroughs = counts.where(F.col("day") >= first).select("borough").distinct()
    days = boroughs.select("borough", F.explode(F.sequence(start, last)).alias("day"))
    daily = days.join(counts, ["borough", "day"], "left").fillna(0, ["collisions"])
    past = Window.partitionBy("borough").orderBy("day").rowsBetween(-PAST_DAYS, -1)
    daily = daily.withColumns({"expected": F.avg("collisions").over(past), "deviation": F.stddev_pop("collisions").over(past)})
    score = F.when(F.col("deviation") > 0, (F.col("collisions") - F.col("expected")) / F.col("deviation"))
    return daily.where(F.col("day") >= first).withColumn("score", score)
