"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.llm.scratch import keep


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With `larger_only` the larger neighbours are linked, otherwise the smaller ones and the
    node itself. Both keep the components as they are; in turns they make them stars.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger_only else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    linked = around.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def components(edges: DataFrame) -> DataFrame:
    """For every node of `edges` (a, b: long) but the smallest of each component: node, root.

    Every round is written to the shared folder; only the number of edges and a sum of
    their hashes reach the driver, which stops when a round changes nothing.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = keep(_towards_smallest(_towards_smallest(edges, True), False).distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
