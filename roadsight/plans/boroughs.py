"""Boroughs of reports that lack one, recovered from other reports at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.positions import hundredths
from roadsight.operators.cleaning import exclude_value
from roadsight.operators.lookup import bounded_broadcast
from roadsight.operators.profiling import contingency
from roadsight.plans import study
from roadsight.sources.readers import read_table
from roadsight.sources.sinks import materialized, output_dir, write_and_read, write_table

BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")


def _commonest(reports: DataFrame, place: list[str], name: str) -> DataFrame:
    """The commonest borough of the reports at each place, ties to the first by alphabet."""
    known = reports.where(F.col("own").isNotNull()).dropna(subset=place)
    counts = known.groupBy(*place, "own").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*place).agg(F.min(F.struct(-F.col("n"), F.col("own").alias("own")))["own"].alias(name))


def recovered_boroughs(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """The borough of every report and what it was taken from: the report, its zip code or its map cell.

    Only boroughs that reports name themselves are counted, so a recovered one never
    influences another. Writes the boroughs, and the severity of clean reports by recovered
    borough as `recovered_borough_severity`, to the workspace.
    """
    reports = read_table(spark, source, "crashes").select("collision_id", "borough", "zip_code", "latitude", "longitude").distinct()
    text = F.upper(F.regexp_replace("borough", r"^\s+|\s+$", ""))
    reports = reports.select(
        "collision_id",
        F.when(text.isin(*BOROUGHS), text).alias("own"),
        F.when(F.col("zip_code").rlike(r"\S"), F.col("zip_code")).alias("zip"),
        hundredths("latitude").alias("north"),
        hundredths("longitude").alias("east"),
    )
    reports = materialized(reports)
    by_zip = materialized(_commonest(reports, ["zip"], "of_zip"))
    by_cell = materialized(_commonest(reports, ["north", "east"], "of_cell"))
    placed = reports.join(bounded_broadcast(by_zip), "zip", "left").join(bounded_broadcast(by_cell), ["north", "east"], "left")
    found = placed.select(
        "collision_id",
        F.coalesce("own", "of_zip", "of_cell", F.lit(config.borough_fill)).alias("borough"),
        F.when(F.col("own").isNotNull(), "report")
        .when(F.col("of_zip").isNotNull(), "zip")
        .when(F.col("of_cell").isNotNull(), "cell")
        .otherwise("none")
        .alias("source"),
    )
    found = write_and_read(found, output_dir(spark, source, "recovered_boroughs"))
    grades = study.clean_values(study.load_inputs(spark, source), ["severity_level"], config).join(found, "collision_id")
    counts = contingency(exclude_value(grades, "borough", config.excluded_borough), ["borough", "severity_level"])
    write_table(counts, output_dir(spark, source, "recovered_borough_severity", str(config.year)))
    return found
