"""The study stages on a hand-written CSV that covers boundaries, rule order and NULL paths."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from roadsight.plans import study
from roadsight.sources.readers import read_csv, read_report_export
from tests.conftest import sf

# Made-up reports for the test: rows 9-11 fail the year filter, rows 12-16 are incomplete.
EDGE_CSV = """incident_id,CRASH DATE,CRASH TIME,BOROUGH,NUMBER OF PERSONS INJURED,NUMBER OF PERSONS KILLED,CONTRIBUTING FACTOR VEHICLE 1,VEHICLE TYPE CODE 1
1,1/1/2022,0:00,BRONX,0,0,Unspecified,Sedan
2,12/31/2022,5:59,QUEENS,1,0,Illnes,Motorbike
3,03/07/2022,06:00,,4,0,Glare,Motorscooter
4,6/15/2022,11:59,BROOKLYN,5,0,Unsafe Speed,SUV
5,6/15/2022,12:00,MANHATTAN,0,1,Alcohol Involvement,Pedicab
6,7/4/2022,17:59,STATEN ISLAND,0,0,Brakes Defective,VAN TRUCK
7,7/4/2022,18:00,BRONX,2,0,Passenger Distraction,"Station Wagon, ""4 dr"", red"
8,9/9/2022,23:30,BRONX,0,0,Animals Action,E-Scooter
9,12/31/2021,8:00,BRONX,0,0,Glare,Bus
10,1/1/2023,8:00,BRONX,0,0,Glare,Bus
11,2/30/2022,8:00,BRONX,0,0,Glare,Bus
12,5/5/2022,8:00,BRONX,0,0,Illness,Bus
13,5/5/2022,8:00,BRONX,0,0,glare,Bus
14,5/5/2022,8:00,BRONX,0,0,Glare,
15,5/5/2022,24:00,BRONX,0,0,Glare,Bus
16,5/5/2022,8:00,BRONX,,0,Glare,Bus
"""

EXPECTED = {
    1: ("BRONX", "other", "sedan", 1, "midnight", 0.0, "no injury crash"),
    2: ("QUEENS", "health issue", "bike", 12, "midnight", 5.983333, "moderate crash"),
    3: ("other", "road issue", "motorcycle", 3, "morning", 6.0, "moderate crash"),
    4: ("BROOKLYN", "driver's improper operation", "other", 6, "morning", 11.983333, "serious crash"),
    5: ("MANHATTAN", "illegal behavior", "taxi", 6, "afternoon", 12.0, "serious crash"),
    6: ("STATEN ISLAND", "vehicle defection", "truck", 7, "afternoon", 17.983333, "no injury crash"),
    7: ("BRONX", "distraction", "SUV", 7, "evening", 18.0, "moderate crash"),
    8: ("BRONX", "third party issue", "scooter", 9, "evening", 23.5, "no injury crash"),
}


@pytest.fixture(scope="module")
def edge_inputs(spark):
    folder = tempfile.mkdtemp(prefix="roadsight-edge-")
    path = os.path.join(folder, "edge.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    crashes = read_report_export(spark, path).cache()
    crashes.count()
    source = sf("sf0.001")
    inputs = study.load_inputs(spark, source, crashes)
    yield inputs
    crashes.unpersist()
    shutil.rmtree(folder)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows_give_the_eight_clean_rows(spark, edge_inputs, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = study.clean(edge_inputs).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    got = {
        r["collision_id"]: (
            r["borough"],
            r["contributing_factor_binned"],
            r["vehicle_type"],
            r["month"],
            r["time_of_day"],
            round(r["time_continuous"], 6),
            r["severity_level"],
        )
        for r in rows
    }
    assert got == EXPECTED


def test_binned_rows_before_the_drop(spark, edge_inputs):
    binned = {r["collision_id"]: r for r in study.binned(edge_inputs).collect()}
    assert sorted(binned) == list(range(1, 9)) + list(range(12, 17))
    assert binned[14]["vehicle_type"] == "other"
    assert binned[15]["time_of_day"] == "midnight" and binned[15]["crash_hour"] is None
    assert binned[12]["contributing_factor_binned"] is None
    assert binned[13]["contributing_factor_binned"] is None


def test_class_weights_of_the_edge_rows(spark, edge_inputs):
    weighted = study.weighted(study.clean(edge_inputs))
    weights = {r["level_index"]: r["weight"] for r in weighted.select("level_index", "weight").distinct().collect()}
    assert weights == pytest.approx({0: 8 / 3, 1: 8 / 5})


def test_clock_text_is_never_inferred_as_a_timestamp(spark, edge_inputs):
    folder = tempfile.mkdtemp(prefix="roadsight-edge-")
    try:
        path = os.path.join(folder, "valid.csv")
        with open(path, "w") as f:
            f.write("\n".join(EDGE_CSV.splitlines()[:9]) + "\n")
        raw = read_csv(spark, path)
        assert dict(raw.dtypes)["CRASH TIME"] == "string"
    finally:
        shutil.rmtree(folder)
