"""Feature encoding: frequency codes, indicators, assembly and polynomial expansion.

Two representations of the same features are offered:

* MLlib stages (``fit_feature_stages``) that produce sparse vectors for
  training and scoring, saved and reloaded as one ``PipelineModel``;
* a long form (``category_codes``, ``feature_entries``, ``expanded_entries``)
  with one row per non-zero slot, built from DataFrame operations only, so
  that a degree-3 expansion of thousands of slots is never materialised
  densely.

Layout: a categorical column with k levels, coded 0..k-1 by descending
frequency (ties by ascending level text), gives k-1 indicator slots for
codes 0..k-2; the last, rarest code and any level unseen at fitting time
get none. Numeric columns take one slot each. Slots follow the order of
the spec's items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.operators.lookup import bounded_broadcast


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered feature items, each ``("category", column)`` or ``("number", column)``, and a degree."""

    items: tuple[tuple[str, str], ...]
    degree: int = 3

    @property
    def categorical(self) -> list[str]:
        return [c for kind, c in self.items if kind == "category"]

    @property
    def numeric(self) -> list[str]:
        return [c for kind, c in self.items if kind == "number"]


def level_text(col: str) -> Column:
    """The level of a categorical value as text; numbers use their decimal text."""
    return F.col(col).cast("string")


# ---------------------------------------------------------------- MLlib stages


def fit_feature_stages(
    train: DataFrame, spec: FeatureSpec, output: str = "features", expanded: str = "expanded_features"
) -> PipelineModel:
    """Fit the encoding on ``train``: codes, indicators, assembly, slot pruning and expansion.

    The indexer keeps unseen levels as an extra code, the encoder gives that
    code (and the rarest level) no slot after slicing, so a level unseen in
    training gets no indicator and the layout is k-1 slots per column.
    """
    cats = spec.categorical
    index_cols = [f"{c}__code" for c in cats]
    onehot_cols = [f"{c}__onehot" for c in cats]
    indexer = StringIndexer(
        inputCols=cats, outputCols=index_cols, stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(train)
    indexed = indexer.transform(train)
    # With the extra unseen code each column has k+1 categories; dropLast leaves k slots.
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True).fit(indexed)
    sizes = {c: len(labels) for c, labels in zip(cats, indexer.labelsArray)}
    assembled_inputs: list[str] = []
    keep: list[int] = []
    position = 0
    for kind, c in spec.items:
        if kind == "category":
            assembled_inputs.append(f"{c}__onehot")
            k = sizes[c]
            keep += list(range(position, position + k - 1))  # drop the slot of the last code
            position += k
        else:
            assembled_inputs.append(c)
            keep.append(position)
            position += 1
    assembler = VectorAssembler(inputCols=assembled_inputs, outputCol="__assembled", handleInvalid="error")
    slicer = VectorSlicer(inputCol="__assembled", outputCol=output, indices=keep)
    stages = [indexer, encoder, assembler, slicer]
    if spec.degree > 1:
        stages.append(PolynomialExpansion(degree=spec.degree, inputCol=output, outputCol=expanded))
    return PipelineModel(stages=stages)


def feature_width(model: PipelineModel, spec: FeatureSpec) -> int:
    """Number of unexpanded slots of a fitted feature pipeline."""
    indexer = model.stages[0]
    sizes = [len(labels) for labels in indexer.labelsArray]
    return sum(k - 1 for k in sizes) + len(spec.numeric)


def distinct_slots(model: PipelineModel, spec: FeatureSpec) -> list[int]:
    """Expanded slots without those that repeat an earlier one on every row.

    An indicator equals its own powers, so a product that holds one twice repeats the product
    that holds it once. For the order of slots see ``expanded_entries``.
    """
    levels = dict(zip(spec.categorical, map(len, model.stages[0].labelsArray), strict=True))
    indicator: list[bool] = []
    for kind, c in spec.items:
        indicator += [True] * (levels[c] - 1) if kind == "category" else [False]
    slots = []
    for factors in combinations_with_replacement(range(len(indicator) - 1, -2, -1), spec.degree):
        constant = factors[0] < 0
        if not constant and not any(a == b >= 0 and indicator[a] for a, b in pairwise(factors)):
            slots.append(sum(math.comb(s + spec.degree - k, spec.degree - k) for k, s in enumerate(factors)) - 1)
    return sorted(slots)


# ------------------------------------------------------------------- long form


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency codes of every level of each column: ``column_name, level, code, count``.

    One pass stacks the columns into (column, level) pairs and counts them
    with partial aggregation; the ranking window then runs over the distinct
    levels only.
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), level_text(c).alias("level")) for c in cols]))
    )
    counts = stacked.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("level").asc())
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int")).select(
        "column_name", "level", "code", "count"
    )


def slot_offsets(codes: DataFrame, spec: FeatureSpec) -> dict[str, tuple[int, int]]:
    """First slot and width of each feature item, ``{column: (first_slot, width)}``.

    Only the number of levels per categorical column reaches the driver:
    one small row per spec item, never the levels themselves.
    """
    levels = {r["column_name"]: r["k"] for r in codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()}
    offsets: dict[str, tuple[int, int]] = {}
    position = 0
    for kind, c in spec.items:
        width = max(levels.get(c, 0) - 1, 0) if kind == "category" else 1
        offsets[c] = (position, width)
        position += width
    return offsets


def feature_entries(df: DataFrame, key: str, spec: FeatureSpec, codes: DataFrame) -> DataFrame:
    """Each row's non-zero unexpanded slots as an array ``entries`` of ``struct(slot, value)``, by slot.

    ``codes`` comes from ``category_codes`` (ideally materialised). Each
    column's code table (one row per level) is joined by broadcast after a
    size check; everything else is per-row expressions, so the rows
    themselves are never shuffled.
    """
    offsets = slot_offsets(codes, spec)
    coded = df
    for c in spec.categorical:
        first, width = offsets[c]
        table = codes.where(F.col("column_name") == c).select(
            F.col("level").alias(f"{c}__level"),
            F.when(F.col("code") < F.lit(width), F.lit(first) + F.col("code")).alias(f"{c}__slot"),
        )
        coded = coded.withColumn(f"{c}__level", level_text(c)).join(bounded_broadcast(table), f"{c}__level", "left")
    parts = []
    for kind, c in spec.items:
        if kind == "category":
            parts.append(F.struct(F.col(f"{c}__slot").cast("int").alias("slot"), F.lit(1.0).alias("value")))
        else:
            parts.append(F.struct(F.lit(offsets[c][0]).cast("int").alias("slot"), F.col(c).cast("double").alias("value")))
    entries = F.filter(F.array(*parts), lambda e: e["slot"].isNotNull() & (e["value"] != F.lit(0.0)))
    return coded.select(key, F.array_sort(entries).alias("entries"))


def _choose(n: Column, r: int) -> Column:
    """Binomial coefficient C(n, r) as a bigint, for a small constant r."""
    out = F.lit(1).cast("bigint")
    for j in range(1, r + 1):
        out = ((out * (n - F.lit(r - j))) / F.lit(j)).cast("bigint")
    return out


def expanded_entries(entries: DataFrame, key: str, degree: int) -> DataFrame:
    """Every monomial of degree 1..``degree`` of each row's non-zero slots: ``key, slot, value``.

    Slots follow MLlib's ``PolynomialExpansion`` order (exponent tuples
    ordered by the last variable's exponent, then the one before, ...).
    With the factors of a monomial sorted by slot descending, s_0 >= s_1 >=
    ..., its position among all monomials including the constant is
    sum_k C(s_k + degree - k, degree - k), and its slot is that minus one.
    Only the products of non-zero inputs are generated, at most
    C(m + degree, degree) - 1 rows for m non-zero inputs. A constant input in
    slot -1, which adds 0 to the position, fills up products of lower degree.
    """
    constant = F.array(F.struct(F.lit(-1).alias("slot"), F.lit(1.0).alias("value")))
    products = entries.select(key, F.concat(constant, "entries").alias("entries"))
    for t in range(degree):
        products = products.select("*", F.posexplode("entries").alias(f"p{t}", f"e{t}"))
        if t:
            products = products.where(F.col(f"p{t}") >= F.col(f"p{t - 1}"))
    position, value = F.lit(0).cast("bigint"), F.lit(1.0)
    for t in range(degree):  # places in the arrays rise with t, and so do slots
        position = position + _choose(F.col(f"e{t}.slot").cast("bigint") + F.lit(t + 1), t + 1)
        value = value * F.col(f"e{t}.value")
    # The last input is the constant only if all are.
    return products.where(F.col(f"p{degree - 1}") > 0).select(key, (position - 1).alias("slot"), value.alias("value"))


def entries_long(entries: DataFrame, key: str) -> DataFrame:
    """One row per non-zero slot: ``key, slot, value``."""
    return entries.select(key, F.inline("entries"))
