"""Projections, filters, NULL handling and key de-duplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep the named columns; a mapping renames ``source -> target`` (names may hold spaces)."""
    if isinstance(names, Mapping):
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in names.items()])
    return df.select(*[F.col(f"`{n}`") for n in names])


def filter_year(df: DataFrame, col: str, year: int | None) -> DataFrame:
    """Keep rows whose date lies in ``year`` (None: any year); NULL dates drop out.

    Expressed as a half-open range on the date, which Parquet can push down
    when the column is stored as a date.
    """
    c = F.col(col)
    if year is None:
        return df.where(c.isNotNull())
    return df.where((c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1))))


def exclude_value(df: DataFrame, col: str, value: object) -> DataFrame:
    """Remove rows equal to a sentinel value; NULLs drop out too."""
    return df.where(F.col(col) != F.lit(value))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column."""
    return df.fillna(dict(values))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL (or, in floating columns, NaN) in any of ``cols`` (default: all).

    Written as a conjunction of per-column tests rather than one
    ``dropna`` predicate, so Catalyst can push each test on an input column
    below joins and de-duplication, ahead of the shuffle.
    """
    cols = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        test = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            test = test & ~F.isnan(F.col(c))
        cond = cond & test
    return df.where(cond)


def first_null(cols: Sequence[str], names: Mapping[str, str] | None = None) -> Column:
    """Name of the first column in ``cols`` that is NULL, or NULL when none is."""
    names = names or {}
    expr = None
    for c in cols:
        cond = F.col(c).isNull()
        label = F.lit(names.get(c, c))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr if expr is not None else F.lit(None).cast("string")


def one_per_key(df: DataFrame, key: str | Sequence[str], exact_copies: bool = False) -> DataFrame:
    """One row per key.

    With ``exact_copies`` (the table promises that rows with equal keys are
    equal in every column) this is a hash aggregate over the projected
    columns: copies collapse map-side before the shuffle, so even a key
    holding a large share of the rows costs one row per task, and no sort is
    needed. Otherwise an arbitrary row per key is kept (``dropDuplicates``,
    which Spark plans as a sort aggregate for text columns). Apply narrow
    filters and projections first; for exact copies they commute with this
    step and shrink the shuffle.
    """
    if exact_copies:
        return df.distinct()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
