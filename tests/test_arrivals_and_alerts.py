"""Streams that publish hourly figures and street alerts, tables kept by batch, and sketches of places."""

from __future__ import annotations

import os
import random
import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadsight.operators.sketches import distinct_sketches, estimates, joined_ranges
from roadsight.plans import approximate
from roadsight.plans.reference import reference_sql
from roadsight.sources.batches import folders_between, read_batches, write_batch
from roadsight.sources.readers import read_table
from roadsight.sources.schemas import CRASH_UPDATES_SCHEMA
from roadsight.streaming import alert_stream, arrival_stream, severity_stream
from roadsight.streaming.common import stream_dirs
from tests.conftest import assert_same_rows, duck, sf


def test_few_folders_hold_every_batch_once(spark, tmp_path):
    assert all(len(folders_between(0, last)) <= 7 * 4 for last in range(4000))
    table = str(tmp_path / "sums")

    def summed(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    for epoch in [*range(17), 16]:  # the last batch is replayed
        write_batch(spark.createDataFrame([(epoch % 3, 1)], "key int, n long"), table, epoch, summed)
    assert len(folders_between(0, 16)) == 3
    assert dict(map(tuple, summed(read_batches(spark, table, "key int, n long")).collect())) == {0: 6, 1: 6, 2: 5}


def updates(spark, rows):
    """Made-up updates (update_id, hours after the start of 2022)."""
    start = datetime(2022, 1, 1)
    values = [(number, number, "amend", start + timedelta(hours=hour)) + (None,) * (len(CRASH_UPDATES_SCHEMA) - 4) for number, hour in rows]
    return spark.createDataFrame(values, CRASH_UPDATES_SCHEMA)


def test_published_hours_never_change_and_late_updates_are_kept(spark, tmp_path):
    feed = f"{tmp_path}/crash_updates.parquet"
    found = []
    for rows in (
        [(1, 0.0), (2, 0.5), (2, 0.5), (3, 24.9)],  # the first hour ends at 1 and stays open until 25 is read
        [(4, 0.9), (5, 25.0), (1, 0.0)],
        [(6, 0.1), (7, 1.5), (8, 60.0)],
        [(9, 1.6), (10, 36.0)],
    ):
        updates(spark, rows).coalesce(1).write.mode("append").parquet(feed)
        hours = arrival_stream.hourly_arrivals(spark, str(tmp_path)).collect()
        found.append({int((r["hour_start"] - datetime(2022, 1, 1)).total_seconds()) // 3600: (r["updates"], r["on_time"], r["late"]) for r in hours})
    assert found[0] == {0: (2, 2, 0), 24: (1, 1, 0)}
    assert found[1] == {0: (3, 3, 0), 24: (1, 1, 0), 25: (1, 1, 0)}
    assert found[2] == {0: (4, 3, 1), 1: (1, 1, 0), 24: (1, 1, 0), 25: (1, 1, 0), 60: (1, 1, 0)}
    assert found[3] == found[2] | {1: (2, 1, 1), 36: (1, 1, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hours_add_up_to_the_feed(spark, scale):
    hours = arrival_stream.hourly_arrivals(spark, sf(scale))
    expected = duck(sf(scale)).execute(
        "SELECT date_trunc('hour', received_at)::TIMESTAMP AS hour_start, count(DISTINCT update_id) AS updates FROM crash_updates GROUP BY 1"
    )
    assert_same_rows(hours.select("hour_start", "updates"), expected)
    assert hours.where("on_time + late <> updates").count() == 0


def test_alerts_do_not_depend_on_order_and_restarts(spark, tmp_path):
    crashes = read_table(spark, sf("sf0.01"), "crashes")
    for name in ("factor_groups", "vehicle_rules"):
        read_table(spark, sf("sf0.01"), name).write.parquet(f"{tmp_path}/{name}.parquet")
    for part in crashes.randomSplit([0.3, 0.3, 0.4], seed=5):
        part.unionByName(crashes.limit(50)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/crashes.parquet")
        alerts = alert_stream.street_alerts(spark, str(tmp_path))
    assert_same_rows(alerts, duck(sf("sf0.01")).execute(reference_sql("street_alerts")))


def test_alerts_of_one_street(spark):
    start = date(2022, 3, 1)
    hits = {0: 2, 6: 1, 12: 1, 13: 3, 40: 2, 47: 1}  # day: collisions; the last three lie too far apart
    rows = [("Q", "BROADWAY", start + timedelta(days=day), n) for day, n in hits.items()]
    found = alert_stream.alerts_of(spark.createDataFrame(rows, alert_stream.STREET_DAYS), 3, 7).collect()
    days = sorted(((r["first_day"] - start).days, (r["last_day"] - start).days, r["collisions"]) for r in found)
    assert days == [(6, 6, 3), (13, 19, 4)]


def test_sketches_are_close_at_every_size_however_they_are_joined(spark):
    for n in (0, 1, 90, 20_000, 2_000_000):
        rows = spark.range(n).select(F.lit(1).alias("key"), "id").unionByName(spark.range(n // 2).select(F.lit(1).alias("key"), "id"))
        found = estimates(distinct_sketches(rows, ["key"], [F.col("id")]), ["key"], "n").collect()
        assert (found[0]["n"] if found else 0) == pytest.approx(n, rel=0.04, abs=2)
    dice = random.Random(2)
    seen = [(date(2022, 1, 1) + timedelta(days=dice.randrange(60)), dice.randrange(5000)) for _ in range(20_000)]
    daily = distinct_sketches(spark.createDataFrame(seen, "day date, place int"), ["day"], [F.col("place")])
    at_once = joined_ranges(daily, "day", 1, 28)
    in_steps = joined_ranges(joined_ranges(daily, "day", 1, 5), "day", 5, 28)
    assert at_once.exceptAll(in_steps).count() == 0 and in_steps.exceptAll(at_once).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_places_in_ranges_of_days(spark, scale):
    found = approximate.daily_sketches(spark, sf(scale)).collect()
    assert len(found) == 1095
    con = duck(sf(scale))
    con.execute(f"CREATE TABLE clean AS {reference_sql('clean_incidents_all_years')}")
    con.execute("""
        CREATE TABLE places AS SELECT DISTINCT i.crash_date AS day, round(c.latitude::VARCHAR::DECIMAL(38, 18), 3) AS north,
            round(c.longitude::VARCHAR::DECIMAL(38, 18), 3) AS east
        FROM clean i JOIN crashes c USING (collision_id)
        WHERE c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180 AND c.latitude <> 0 AND c.longitude <> 0""")
    for row in random.Random(4).sample(found, 60):
        first = row["day"] - timedelta(days=row["days"] - 1)
        n = con.execute("SELECT count(DISTINCT (north, east)) FROM places WHERE day BETWEEN ? AND ?", [first, row["day"]]).fetchone()[0]
        assert abs(row["places_estimate"] - n) <= (5 if n < 100 else 0.05 * n)


def test_many_small_files_are_one_batch(spark, tmp_path):
    for name in ("factor_groups", "vehicle_rules"):
        shutil.copy(f"{sf('sf0.001')}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{sf('sf0.001')}/crashes.parquet").repartition(20).write.parquet(f"{tmp_path}/crashes.parquet")
    counts = severity_stream.streaming_severity_counts(spark, str(tmp_path))
    assert counts.agg(F.sum("count")).first()[0] > 0
    _, checkpoint = stream_dirs(spark, str(tmp_path), "severity_counts")
    assert len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()]) == 1
