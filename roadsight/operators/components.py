"""Connected groups of a graph whose nodes need not fit on one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(nodes: DataFrame, links: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node (`group`) that each node of `nodes` (node) is linked to, directly or over others.

    `links` has both directions of every link (node, other). Every node points to a smaller one of
    its group. In each round it takes the smallest that its neighbours point to, and so does the node
    it pointed to, after which all pointers skip a step; so the rounds grow with the logarithm of the
    longest way, not with its length. `written` stores each round's table and reads it back.
    """
    groups = written(nodes.select("node", F.col("node").alias("group")))
    while True:
        ahead = groups.select(F.col("node").alias("group"), F.col("group").alias("next"))
        skipped = written(groups.join(ahead, "group").select("node", "group", "next"))
        offered = links.join(skipped.select(F.col("node").alias("other"), F.col("next").alias("offer")), "other")
        offered = offered.groupBy("node").agg(F.min("offer").alias("offer")).join(skipped, "node")
        offers = offered.select(F.inline(F.array(F.struct("node", "offer"), F.struct(F.col("group").alias("node"), "offer"))))
        offers = offers.union(skipped.select("node", "next"))
        found = offers.groupBy("node").agg(F.min("offer").alias("group"))
        before, groups = groups, written(found)
        if groups.join(before, ["node", "group"], "left_anti").isEmpty():
            return groups
