"""Danger zones, secondary collisions, past severity counts and the choice of a penalty, on small made-up inputs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from roadsight.operators.components import connected_groups
from roadsight.plans import amendments, breakdowns, modeling, study
from roadsight.sources.readers import read_table
from roadsight.sources.schemas import SCHEMAS
from roadsight.sources.sinks import materialized
from tests.conftest import sf


def reports_at(spark, tmp_path, rows):
    """A folder with the study's rules and made-up injury reports (id, date, time, latitude, longitude)."""
    names = ["collision_id", "crash_date", "crash_time", "latitude", "longitude"]
    fixed = {
        "number_of_persons_injured": 1,
        "number_of_persons_killed": 0,
        "contributing_factor_vehicle_1": "Glare",
        "vehicle_type_code_1": "Sedan",
    }
    made = spark.createDataFrame(rows, "collision_id long, crash_date string, crash_time string, latitude double, longitude double")
    kinds = {field.name: field.dataType for field in SCHEMAS["crashes"]}
    columns = [F.col(n) if n in names else F.lit(fixed.get(n)).cast(kind).alias(n) for n, kind in kinds.items()]
    made.select(*columns).write.parquet(str(tmp_path / "crashes.parquet"))
    for name in ("factor_groups", "vehicle_rules"):
        read_table(spark, sf("sf0.001"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_groups_of_long_ways_and_single_nodes(spark):
    ways = [(i, i + 1) for i in range(60)] + [(200, 150), (150, 170), (170, 199)]
    links = spark.createDataFrame(ways + [(b, a) for a, b in ways], "node long, other long")
    nodes = links.select("node").distinct().union(spark.createDataFrame([(999,)], "node long"))
    found = dict(map(tuple, connected_groups(nodes, links, materialized).select("node", "group").collect()))
    assert found == {**{i: 0 for i in range(61)}, 150: 150, 170: 150, 199: 150, 200: 150, 999: 999}


def test_past_counts_are_those_of_the_feed_up_to_that_day(spark):
    source = sf("sf0.001")
    crashes, updates = read_table(spark, source, "crashes"), read_table(spark, source, "crash_updates")
    counts = {}
    for row in amendments.severity_as_known(spark, source).collect():
        counts.setdefault(row["day"], {})[row["severity_level"]] = row["count"]
    assert sorted(counts) == sorted(r[0] for r in updates.select(F.to_date("received_at")).distinct().collect())
    days = sorted(counts)
    for day in (days[0], days[len(days) // 2], days[-1]):
        then = amendments.merge_feed(crashes, updates.where(F.to_date("received_at") <= F.lit(day)))
        grades = study.clean_values(study.load_inputs(spark, source, then), ["severity_level"])
        assert counts[day] == dict(map(tuple, grades.groupBy("severity_level").count().collect()))
    assert counts[days[-1]] == dict(map(tuple, amendments.current_severity_counts(spark, source).collect()))


def test_subtotals_agree_with_the_breakdown_by_borough(spark):
    cube = breakdowns.severity_cube(spark, sf("sf0.001")).where(
        "time_of_day is null and month is null and contributing_factor_binned is null and vehicle_type is null and borough <> 'other'"
    )
    found = {(r["borough"], grade): r[name] for r in cube.collect() for name, grade in
             {"no_injury": "no injury crash", "moderate": "moderate crash", "serious": "serious crash"}.items() if r[name]}
    assert found == {(r[0], r[1]): r[2] for r in breakdowns.borough_severity(spark, sf("sf0.001")).collect()}


def test_one_penalty_is_chosen_and_its_model_kept(spark):
    source = sf("sf0.001")
    found = modeling.penalty_selection(spark, source, penalties=(1.0, 100.0), folds=2).collect()
    chosen = [r for r in found if r["chosen"]]
    assert len(found) == 2 and len(chosen) == 1 and chosen[0]["mean_auc"] == max(r["mean_auc"] for r in found)
    assert 0 <= chosen[0]["test_auc"] <= 1 and [r["test_auc"] for r in found if not r["chosen"]] == [None]
