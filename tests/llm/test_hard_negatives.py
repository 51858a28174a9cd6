"""Hard negatives of made-up vectors, compared with all inner products, ties and odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsight.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, id string, slot string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)


def expected(rows, step):
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 1))
    numbers = np.floor(np.array([row[2] for row in rows]) * 256).astype(int)
    found = []
    for anchor in np.flatnonzero(ids % step == 0):
        scores = numbers @ numbers[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            near = [i for i in order if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            found += [
                tuple(map(int, (ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i])))
                for rank, i in enumerate(near[:3], 1)
            ]
    return sorted(found)


def mined(vectors, step):
    found = hn.hard_negatives(vectors, F.col("vec_id") % step == 0)
    return sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()))


@pytest.mark.parametrize("size, scale", [(64, 1), (5, 1000)], ids=["usual", "few dimensions, large numbers"])
def test_negatives_match_all_inner_products(spark, monkeypatch, size, scale):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 20)
    random = np.random.default_rng(3)
    vectors = random.normal(0.3, 0.5, (400, size)) * scale
    vectors[100:250] = vectors[100]  # many equal vectors, so many equal scores
    rows = [(i, int(i * 7 % 4), vector.tolist()) for i, vector in enumerate(vectors)]
    assert mined(table(spark, rows), 9) == expected(rows, 9)


def test_rows_that_take_no_part(spark):
    random = np.random.default_rng(4)
    rows = [(i, i % 2, vector.tolist()) for i, vector in enumerate(random.normal(1, 1, (40, 8)))]
    unusable = [(None, 1, [1.0] * 8), (50, None, [1.0] * 8), (51, 1, None), (52, 1, [1.0, None]), (55, 0, [float("nan")] * 8), (60, 0, [float("inf")])]
    assert mined(table(spark, rows + unusable + rows[:7]), 5) == expected(rows, 5)
    assert mined(table(spark, []), 5) == [] and mined(table(spark, rows[:1]), 5) == []


def test_scores_by_tables_are_exact():
    random = np.random.default_rng(5)
    for largest in (1, 300, 1 << 27):
        one, other = random.integers(-largest, largest + 1, (30, 16)), random.integers(-largest, largest + 1, (20, 16))
        assert (hn.scores(hn.bit_planes(one), hn.subset_sums(other)) == one @ other.T).all()
