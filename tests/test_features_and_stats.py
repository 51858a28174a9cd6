"""Codes, indicators, expansion, chi-square and metric cases with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from roadsight.operators import features as feat
from roadsight.operators.stats import chi_square
from roadsight.plans import modeling, study
from tests.conftest import sf


def test_codes_order_by_frequency_then_text(spark):
    df = spark.createDataFrame([(1, 2), (2, 10), (3, 1), (4, 1)], "id int, v int")
    codes = {r["level"]: r["code"] for r in feat.category_codes(df, ["v"]).collect()}
    assert codes == {"1": 0, "10": 1, "2": 2}


def test_indicators_drop_the_last_code(spark):
    df = spark.createDataFrame([(1, 2), (2, 10), (3, 1), (4, 1)], "id int, v int")
    spec = feat.FeatureSpec((("category", "v"),), degree=1)
    model = feat.fit_feature_stages(df, spec)
    got = {r["v"]: r["features"].toArray().tolist() for r in model.transform(df).collect()}
    assert got == {1: [1.0, 0.0], 10: [0.0, 1.0], 2: [0.0, 0.0]}


def test_unseen_level_gets_no_indicator(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "v string")
    spec = feat.FeatureSpec((("category", "v"),), degree=1)
    model = feat.fit_feature_stages(train, spec)
    new = spark.createDataFrame([("z",), ("a",), ("c",)], "v string")
    got = {r["v"]: r["features"].toArray().tolist() for r in model.transform(new).collect()}
    assert got == {"z": [0.0, 0.0], "a": [1.0, 0.0], "c": [0.0, 0.0]}


def test_expansion_of_two_values(spark):
    entries = spark.createDataFrame(
        [(1, [(0, 2.0), (1, 3.0)])], "id int, entries array<struct<slot:int,value:double>>"
    )
    got = sorted((r["slot"], r["value"]) for r in feat.expanded_entries(entries, "id", 3).collect())
    assert [v for _, v in got] == [2.0, 4.0, 8.0, 3.0, 6.0, 12.0, 9.0, 18.0, 27.0]
    assert [s for s, _ in got] == list(range(9))


def test_long_form_expansion_equals_polynomial_expansion(spark):
    """The relational expansion matches MLlib's on every row of a real table."""
    weighted = modeling.materialized(modeling.weighted_rows(spark, sf("sf0.001")))
    codes = modeling.materialized(feat.category_codes(weighted, modeling.CATEGORICAL))
    entries = feat.feature_entries(weighted, "collision_id", modeling.SPEC, codes)
    width = sum(w for _, w in feat.slot_offsets(codes, modeling.SPEC).values())
    mine = {}
    for r in feat.expanded_entries(entries, "collision_id", 3).collect():
        mine.setdefault(r["collision_id"], {})[r["slot"]] = r["value"]
    rows = entries.collect()
    vectors = spark.createDataFrame(
        [(r["collision_id"], Vectors.sparse(width, [(e["slot"], e["value"]) for e in r["entries"]])) for r in rows],
        ["collision_id", "v"],
    )
    expanded = PolynomialExpansion(degree=3, inputCol="v", outputCol="x").transform(vectors)
    for r in expanded.collect():
        x = r["x"]
        theirs = {int(i): float(v) for i, v in zip(x.indices, x.values) if v != 0.0}
        assert mine.get(r["collision_id"], {}) == pytest.approx(theirs)


def test_long_form_vectors_equal_the_fitted_pipeline(spark):
    """Slots of the relational feature vectors equal the MLlib stages fitted on the same rows."""
    weighted = modeling.materialized(modeling.weighted_rows(spark, sf("sf0.001")))
    codes = modeling.materialized(feat.category_codes(weighted, modeling.CATEGORICAL))
    entries = {r["collision_id"]: {e["slot"]: e["value"] for e in r["entries"]} for r in feat.feature_entries(weighted, "collision_id", modeling.SPEC, codes).collect()}
    spec = feat.FeatureSpec(modeling.SPEC.items, degree=1)
    stages = feat.fit_feature_stages(weighted, spec)
    for r in stages.transform(weighted).select("collision_id", "features").collect():
        v = r["features"]
        dense = {i: float(x) for i, x in enumerate(v.toArray()) if x != 0.0}
        assert entries[r["collision_id"]] == pytest.approx(dense)


def test_chi_square_of_a_two_by_two_table(spark):
    rows = [(Vectors.dense([0.0, 5.0]), 0.0)] * 3 + [(Vectors.dense([0.0, 5.0]), 1.0)]
    rows += [(Vectors.dense([1.0, 5.0]), 0.0)] + [(Vectors.dense([1.0, 5.0]), 1.0)] * 3
    df = spark.createDataFrame(rows, ["features", "label"])
    got = {r["slot"]: (r["statistic"], r["dof"], r["p_value"]) for r in chi_square(df, "features", "label").collect()}
    stat, dof, p = got[0]
    assert stat == pytest.approx(2.0) and dof == 1
    assert p == pytest.approx(math.erfc(math.sqrt(stat / 2)), abs=1e-9)
    assert p == pytest.approx(0.157299, abs=1e-6)
    assert got[1] == (0.0, 0, 1.0)


def test_variable_independence_matches_a_hand_computed_table(spark):
    from roadsight.plans.modeling import variable_independence

    result = {r["variable"]: r for r in variable_independence(spark, sf("sf0.001")).collect()}
    clean = study.clean(study.load_inputs(spark, sf("sf0.001")))
    cells = {(r["time_of_day"], r["severity_level"]): r["n"] for r in clean.groupBy("time_of_day", "severity_level").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows_ = sorted({a for a, _ in cells}); cols = sorted({b for _, b in cells})
    n = sum(cells.values())
    rt = {a: sum(cells.get((a, b), 0) for b in cols) for a in rows_}
    ct = {b: sum(cells.get((a, b), 0) for a in rows_) for b in cols}
    stat = sum((cells.get((a, b), 0) - rt[a] * ct[b] / n) ** 2 / (rt[a] * ct[b] / n) for a in rows_ for b in cols)
    r = result["time_of_day"]
    assert r["statistic"] == pytest.approx(stat)
    assert r["dof"] == (len(rows_) - 1) * (len(cols) - 1)
    assert r["levels"] == len(rows_)
