"""Lookups against small rule and dictionary tables, with checked sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; beyond it a shuffle join is used.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    The count is one cheap job over the lookup table only. Above the bound
    the join falls back to the planner's choice (sort-merge or shuffle hash,
    or a runtime broadcast by adaptive execution).
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_exact(
    df: DataFrame,
    lookup: DataFrame,
    col: str,
    key: str,
    value: str,
    out: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``out``: the ``value`` of the lookup row whose ``key`` equals ``col`` exactly.

    Case and blanks count; no match or a NULL gives NULL. Keys of the lookup
    must be unique, so the join never multiplies rows.
    """
    right = lookup.select(F.col(key).alias("__lookup_key"), F.col(value).alias(out)).where(
        F.col("__lookup_key").isNotNull()
    )
    joined = df.join(bounded_broadcast(right, max_broadcast_rows), F.col(col) == F.col("__lookup_key"), "left")
    return joined.drop("__lookup_key")


def ordered_rules(rules: DataFrame, order: str, cols: Sequence[str]) -> list[Row]:
    """Rows of a hand-kept rule table sorted by ``order``, for compiling into one expression.

    Every rule is tried on every text until one fits, so a longer table takes longer.
    """
    return rules.select(order, *cols).orderBy(order).collect()
