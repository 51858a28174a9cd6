"""Rule-based recoding of free text and numbers into a few categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bare_name(col: Column | str) -> Column:
    """A name in upper case, without outer white space."""
    return F.upper(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))


def recode_patterns(col: Column | str, rules: Sequence[tuple[str, str]], default: str | None = "other") -> Column:
    """Category of the first rule whose substring occurs in the text, ignoring case.

    ``rules`` is an ordered sequence of ``(substring, category)``; order
    matters, so with ``[("bike", "bike"), ("motor", "motorcycle")]``
    ``Motorbike`` is ``bike``. Text matching no rule, and NULL text, gets
    ``default``. Substrings are literal (no wildcards).
    """
    text = F.lower(_c(col))
    expr = None
    for pattern, category in rules:
        cond = text.contains(F.lit(pattern.lower()))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def rule_order_of(col: Column | str, rules: Sequence[tuple[str, int]]) -> Column:
    """Number of the first rule whose substring occurs in the text, ignoring case; NULL when none."""
    text = F.lower(_c(col))
    expr = None
    for pattern, order in rules:
        cond = text.contains(F.lit(pattern.lower()))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return F.lit(None).cast("int") if expr is None else expr.cast("int")


def bin_ranges(col: Column | str, ranges: Sequence[tuple[float, float, str]], default: str | None = None) -> Column:
    """Label of the first half-open range ``[lo, hi)`` containing the value, else ``default``.

    A NULL value falls to ``default``.
    """
    c = _c(col)
    expr = None
    for lo, hi, label in ranges:
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))
