"""Shards of made-up records: sizes, slots, groups that stay together, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadsight.llm.sharding import balanced_shards, write_shards

SCHEMA = "id long, size long, copy string, place string, `range` string, record string, shard string"


def records(spark, rows):
    """Records (id, size, copy) beside columns with names that the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


@pytest.mark.parametrize("hot", [0, 700], ids=["no large group", "a group of a third"])
def test_sizes_are_near_equal_and_slots_gapless(spark, hot):
    dice = random.Random(1)
    rows = [(i, dice.choice([8, 100, 5000]), "hot" if i < hot else f"t{i // 2}") for i in range(2000)]
    found = balanced_shards(records(spark, rows), 7, "size", ["copy"], ["id"]).collect()
    assert sorted((r["id"], r["size"], r["copy"]) for r in found) == sorted(rows)
    sizes = [sum(r["size"] for r in found if r["shard"] == shard) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 5000
    for shard in range(7):
        own = [r["slot"] for r in found if r["shard"] == shard]
        assert sorted(own) == list(range(len(own)))
    shards = {}
    for r in found:
        shards.setdefault(r["copy"], set()).add(r["shard"])
    assert sum(len(own) > 1 for own in shards.values()) <= 6  # only where a boundary falls into a group


def test_result_does_not_depend_on_ranges(spark):
    rows = [(i, 10 + i % 50, f"t{i // 3}") for i in range(600)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in (3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            found = balanced_shards(records(spark, rows), 5, "size", ["copy"], ["id"])
            results.append(sorted(map(tuple, found.select("id", "shard", "slot").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_odd_records(spark):
    assert balanced_shards(records(spark, []), 4, "size", ["copy"], ["id"]).count() == 0
    rows = [(None, None, None), (1, 0, None), (1, 5, "a"), (1, 5, "a"), (2, 10**12, "b")]
    found = balanced_shards(records(spark, rows), 4, "size", ["copy"], ["id"]).collect()
    assert len(found) == 5 and len({(r["shard"], r["slot"]) for r in found}) == 5


def test_written_shards_read_back_whole(spark, tmp_path):
    rows = [(i, 10, f"t{i}") for i in range(100)]
    write_shards(balanced_shards(records(spark, rows), 4, "size", ["copy"], ["id"]), str(tmp_path / "shards"))
    found = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(F.count("*").alias("n")).collect()
    assert sorted(r["shard"] for r in found) == [0, 1, 2, 3] and sum(r["n"] for r in found) == 100
