"""Feature importance, injury odds and the random dealing out of values."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsight.operators.sampling import dealt_out, numbered


def test_values_are_dealt_out_over_all_rows(spark):
    rows = spark.range(0, 30_000, 3).select("id", (F.col("id") % 7).alias("a"), (F.col("id") % 7 * 2).alias("b"), F.col("id").alias("same"))
    numbers = sorted(r["n"] for r in numbered(rows, "id", 1, "n").select("n").collect())
    assert numbers == list(range(10_000))
    dealt = dealt_out(rows, "id", ["a", "b"], 42)
    assert dealt.columns == rows.columns and dealt.where("b <> 2 * a or same <> id").count() == 0
    for name in ("a", "same"):
        assert dealt.groupBy(name).count().exceptAll(rows.groupBy(name).count()).count() == 0
    assert 0.1 < dealt.where("a = id % 7").count() / 10_000 < 0.19  # one in seven stays by chance
    assert dealt.exceptAll(dealt_out(rows.repartition(5), "id", ["a", "b"], 42)).count() == 0
