"""What the breakdowns and histories promise each other: equal sums, one current version, no lost report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadsight.plans import amendments, boroughs, breakdowns, study, yearly
from roadsight.sources.readers import read_table
from roadsight.sources.schemas import RECORD_COLUMNS
from tests.conftest import sf

SCALES = ["sf0.001", "odd"]


def total(df, column="count"):
    return df.agg(F.sum(column)).first()[0]


def summed(df, keys):
    return {tuple(row)[:-1]: row[-1] for row in df.groupBy(*keys).agg(F.sum("count")).collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_breakdowns_count_every_clean_report(spark, scale):
    source = sf(scale)
    clean = study.clean(study.load_inputs(spark, source)).cache()
    reports = clean.count()
    weekdays = breakdowns.weekday_hour_severity(spark, source)
    assert total(weekdays) == total(breakdowns.geo_cells(spark, source), "collisions") == reports
    assert summed(weekdays, ["crash_hour", "severity_level"]) == summed(breakdowns.hour_severity(spark, source), ["crash_hour", "severity_level"])
    causes = breakdowns.second_factor_severity(spark, source).withColumnRenamed("first_factor_group", "contributing_factor_binned")
    keys = ["contributing_factor_binned", "severity_level"]
    assert summed(causes, keys) == summed(breakdowns.factor_severity(spark, source), keys)
    hurt = breakdowns.road_user_casualties(spark, source).collect()
    assert sum(row["collisions"] for row in hurt) == reports
    for end in ("injured", "killed"):
        for row in hurt:
            parts = sum(row[f"{who}_{end}"] for who in ("pedestrians", "cyclists", "motorists"))
            assert row["mismatches"] or parts == row[f"persons_{end}"]
    days = yearly.daily_borough_anomalies(spark, source)
    assert total(days, "collisions") == clean.where("borough <> 'other'").count()
    assert {row["count"] for row in days.groupBy("borough").count().collect()} == {365}
    clean.unpersist()


@pytest.mark.parametrize("scale", SCALES)
def test_versions_end_in_the_current_reports(spark, scale):
    versions = amendments.report_versions(spark, sf(scale))
    columns = ["collision_id", *RECORD_COLUMNS]
    current = amendments.current_crashes(spark, sf(scale)).select(*columns)
    last = versions.where("is_current").select(*columns)
    assert last.exceptAll(current).count() == 0 and current.exceptAll(last).count() == 0
    numbers = versions.groupBy("collision_id").agg(F.max("version").alias("last"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("valid_to").isNull()).alias("open"))
    assert numbers.where("last <> n or open <> 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_every_report_gets_one_borough(spark, scale):
    found = boroughs.recovered_boroughs(spark, sf(scale))
    ids = read_table(spark, sf(scale), "crashes").select("collision_id").distinct()
    assert found.count() == ids.count() == found.select("collision_id").distinct().count()
    assert found.where("(source = 'none') <> (borough = 'other')").count() == 0


def test_states_of_reports_are_shuffled_once_and_counted_once(spark):
    crashes, updates = (read_table(spark, sf("sf0.001"), name) for name in ("crashes", "crash_updates"))
    states = amendments.report_states(crashes.union(crashes), updates.union(updates))
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert states.count() == crashes.distinct().count() + updates.distinct().count()
