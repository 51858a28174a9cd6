"""Counting operators: row, NULL and distinct profiles, frequencies and contingency tables.

All are single aggregations with partial (map-side) aggregation, so a hot
key costs one partial row per task rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long_form(wide: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide row of ``<field>__<i>`` values into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*entries)))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, null_count``; an empty table gives 0, not NULL."""
    cols = list(cols) if cols is not None else df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count__{i}") for i, c in enumerate(cols)])
    return _long_form(wide, cols, ["null_count"])


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, row_count, null_count, distinct_count``.

    Distinct counts are exact and ignore NULL; text compares exactly and
    doubles by value. All columns are profiled in one aggregation (Spark
    expands the rows once per distinct column and de-duplicates map-side).
    """
    cols = list(cols) if cols is not None else df.columns
    aggs: list[Column] = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count__{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"distinct_count__{i}"))
    wide = df.agg(*aggs)
    for i in range(len(cols)):
        wide = wide.withColumn(f"row_count__{i}", F.col("row_count"))
    return _long_form(wide, cols, ["row_count", "null_count", "distinct_count"])


def _value_hash(df: DataFrame, c: str) -> Column:
    """64-bit hash of a column's value; doubles are compared by value (-0.0 is 0.0)."""
    col = F.col(f"`{c}`")
    if df.schema[c].dataType.typeName() in ("double", "float"):
        col = F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)
    return F.when(col.isNotNull(), F.xxhash64(col))


def approx_distinct_profile(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """One row per column: ``column_name, distinct_estimate`` from HyperLogLog++ sketches.

    One pass: each row is stacked into (column, value hash) pairs and every
    column gets one sketch, merged map-side, so only one small sketch per
    column and task is shuffled. ``rsd`` is the relative standard deviation
    of each estimate; NULLs are not counted and an all-NULL column gives 0.
    """
    cols = list(cols) if cols is not None else df.columns
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _value_hash(df, c).alias("h")) for c in cols]))
    )
    sketches = pairs.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("distinct_estimate"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "position int, column_name string")
    return (
        F.broadcast(names)
        .join(sketches, "column_name", "left")
        .select("column_name", F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate"), "position")
        .orderBy("position")
        .drop("position")
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each value of ``col``; NULL forms a group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def contingency(df: DataFrame, dims: Sequence[str], name: str = "count") -> DataFrame:
    """Counts by two or more keys in long form; empty cells are absent."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def count_order(keys: Sequence[str], count: str = "count") -> list[Column]:
    """Descending count, then each key ascending with NULLs last: a repeatable order."""
    return [F.col(count).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_counts(
    counts: DataFrame,
    keys: Sequence[str],
    n: int | None = None,
    count: str = "count",
    rank: str | None = None,
) -> DataFrame:
    """Groups ordered by descending count, ties broken by the keys; the first ``n`` when given.

    With ``n`` the planner uses a bounded top-k (``TakeOrderedAndProject``);
    ``rank`` adds the 1-based position, computed over those ``n`` rows only.
    """
    order = count_order(keys, count)
    ordered = counts.orderBy(*order)
    if n is not None:
        ordered = ordered.limit(n)
    if rank is not None:
        if n is None:
            raise ValueError("a rank needs a bound n, so the ranking window stays small")
        ordered = ordered.withColumn(rank, F.row_number().over(Window.orderBy(*order))).orderBy(rank)
    return ordered


def top_per_group(
    counts: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    n: int,
    count: str = "count",
    rank: str = "rank",
) -> DataFrame:
    """The ``n`` largest rows of each group, ranked 1..n by count then keys.

    Meant for already-aggregated counts, so each window partition holds one
    group's distinct keys rather than raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*count_order(keys, count))
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
