"""Laws the jobs promise: sums, splits, error bounds of estimates, idempotent merges and plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from roadsight.functions import DATE_PATTERN, parse_date
from roadsight.operators.merge import latest_versions
from roadsight.plans import amendments, approximate, breakdowns, modeling, study
from roadsight.sources.readers import read_table
from roadsight.streaming import current_stream
from tests.conftest import sf

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_weights_and_split(spark, scale):
    weighted = modeling.materialized(modeling.weighted_rows(spark, sf(scale)))
    n = weighted.count()
    for r in weighted.groupBy("level_index").agg(F.sum("weight").alias("s"), F.min("weight").alias("w")).collect():
        assert r["s"] == pytest.approx(n)
        assert r["w"] >= 1.0
    parts = modeling.split_parts(weighted)
    by = {r["part"]: r["n"] for r in parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by["train"] + by["test"] == n
    assert abs(by["test"] / n - 0.2) < 0.015
    for r in parts.groupBy("level_index").agg(F.avg((F.col("part") == "test").cast("double")).alias("t")).collect():
        assert abs(r["t"] - 0.2) < 0.02
    again = modeling.split_parts(weighted.repartition(3))
    assert again.where("part = 'test'").select("collision_id").exceptAll(parts.where("part = 'test'").select("collision_id")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_borough_severity_is_within_bounds(spark, scale):
    exact = {(r["borough"], r["severity_level"]): r["count"] for r in breakdowns.borough_severity(spark, sf(scale)).collect()}
    approx = {(r["borough"], r["severity_level"]): r["count_estimate"] for r in approximate.approx_borough_severity(spark, sf(scale)).collect()}
    total = sum(exact.values())
    for key, count in exact.items():
        if count >= 0.01 * total:
            assert key in approx
            bound = 10 if count < 200 else 0.05 * count
            assert abs(approx[key] - count) <= bound
    assert all(v >= 0 for v in approx.values())


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quartiles_are_close_in_rank(spark, scale):
    clean = study.clean(study.load_inputs(spark, sf(scale)))
    values = {}
    for r in clean.select("borough", "severity_level", "time_continuous").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in approximate.approx_clock_quartiles(spark, sf(scale)).collect():
        group = sorted(values[(r["borough"], r["severity_level"])])
        assert r["rows"] == len(group)
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo = sum(1 for x in group if x < v)
            hi = sum(1 for x in group if x <= v)
            target = p * len(group)
            assert v in group
            assert lo - 0.01 * len(group) - 1 <= target <= hi + 0.01 * len(group) + 1


def test_feed_applied_twice_changes_nothing(spark):
    source = sf("odd")
    crashes = read_table(spark, source, "crashes")
    updates = read_table(spark, source, "crash_updates")
    once = amendments.merge_feed(crashes, updates)
    twice = amendments.merge_feed(once.drop("last_update_id"), updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_streamed_feed_equals_the_batch_merge(spark, tmp_path):
    source, table = sf("odd"), str(tmp_path / "table")
    crashes = read_table(spark, source, "crashes")
    batch = amendments.current_reports(spark, source)
    updates = read_table(spark, source, "crash_updates")
    # The later half arrives first and is replayed at the end.
    first, second = updates.randomSplit([0.5, 0.5], seed=7)
    for epoch, part in ((0, second), (1, first), (0, second)):
        current_stream.write_changes(part, table, epoch)
    streamed = current_stream.current_view(crashes, table)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_merge_sorts_only_the_feed(spark):
    crashes = spark.range(20).selectExpr("id % 10 as k", "'a' as v")
    changes = spark.createDataFrame([(1, 1, "amend", 1, "b"), (1, 2, "retract", 2, None), (20, 3, "new", 1, "c")], "k long, n long, kind string, at int, v string")
    merged = latest_versions(crashes, changes, "k", ["v"], ["at", "n"], "kind", ["retract"], "n")
    assert sorted(map(tuple, merged.collect())) == sorted([(k, "a", None) for k in range(10) if k != 1] + [(20, "c", 3)], key=lambda r: r[0])
    source = sf("sf0.001")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        amendments.current_reports(spark, source).explain()
    unchanged, winners = buffer.getvalue().split("change_kind", 1)
    assert "ShuffledHashJoin" in unchanged and "Sort" not in unchanged.split("__w")[0] and "Sort" in winners


def test_streaming_rerun_adds_nothing(spark):
    from roadsight.streaming.clean_stream import streaming_clean_incidents

    source = sf("sf0.001")
    first = streaming_clean_incidents(spark, source).count()
    second = streaming_clean_incidents(spark, source).count()
    assert first == second == study.clean(study.load_inputs(spark, source)).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_broadcast_small_sides(spark):
    source = sf("sf0.01")
    weighted = modeling.weighted_rows(spark, source)
    plan = _plan(weighted)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    scan = _plan(breakdowns.borough_severity(spark, source))
    assert "ReadSchema: struct<collision_id:bigint,crash_date:string,crash_time:string,borough:string" in scan
    assert "zip_code" not in scan


def test_dates_are_those_of_the_date_format(spark):
    texts = ["1/2/2022", "01/02/2022", "13/1/2022", "0/1/2022", "00/10/2022", "2/29/2022", "2/29/2020", "2/29/0000", "1/1/0001", "02/29/1900"]
    texts += ["12/31/9999", "2/30/2022", "1/32/2022", "1/0/2022", " 1/2/2022", "1/2/2022 ", "1/2/2022\n", "1/2/22", "2022-01-02", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    by_format = F.when(F.col("text").rlike(DATE_PATTERN), F.try_to_date("text", "M/d/yyyy"))
    found = rows.select("text", F.unix_date(parse_date("text")), F.unix_date(by_format)).collect()
    assert [row[0] for row in found if row[1] != row[2]] == [] and sum(row[1] is not None for row in found) == 6
