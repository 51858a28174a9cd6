"""Pearson chi-square independence tests of feature slots and of categorical variables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.sources.cache import cached


def chi_square(df: DataFrame, features: str, label: str) -> DataFrame:
    """Test every slot of vector column ``features`` against ``label``: ``slot, statistic, dof, p_value``.

    Each distinct slot value is a category and the table includes empty
    cells; there is no continuity correction. A constant slot gives
    statistic 0, 0 degrees of freedom and p-value 1. Slots with more than
    10,000 distinct values are rejected by MLlib.
    """
    result = ChiSquareTest.test(df, features, label, flatten=True)
    return result.select(
        F.col("featureIndex").cast("int").alias("slot"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    ).orderBy("slot")


def upper_tail(statistic: float, dof: int) -> float:
    """The chance that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    if dof < 1 or statistic <= 0:
        return 1.0
    half = statistic / 2
    # The tail at 1 or 2 degrees of freedom, plus one positive term for every two more.
    terms = [math.erfc(math.sqrt(half)) if dof % 2 else math.exp(-half)]
    terms += [math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in (n / 2 for n in range(2 - dof % 2, dof - 1, 2))]
    return min(1.0, math.fsum(terms))


def independence(df: DataFrame, variables: Sequence[str], outcome: str) -> DataFrame:
    """Chi-square test of each categorical variable, unencoded, against a categorical ``outcome``.

    Values are compared exactly (text or number); NULL is a value of its own.
    Returns ``variable, levels, statistic, dof, p_value``; dof is (levels - 1) *
    (outcomes present - 1). A variable may have any number of values: the
    statistic is summed from the counts of occurring pairs, and one row per
    variable reaches the driver. Without rows, statistic and dof are 0.
    """
    pairs = [
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"), F.col(outcome).alias("outcome"))
        for v in variables
    ]
    cells = df.select(F.inline(F.array(*pairs))).groupBy("variable", "level", "outcome").agg(F.count(F.lit(1)).alias("n"))
    with cached(cells) as counted:
        outcomes = counted.where(F.col("variable") == variables[0]).groupBy(F.col("outcome").alias("o")).agg(F.sum("n").alias("total"))
        shares = counted.join(outcomes, F.col("outcome").eqNullSafe(F.col("o")))
        levels = shares.groupBy("variable", "level").agg(
            F.sum("n").alias("rows"), F.sum(F.col("n").cast("double") * F.col("n") / F.col("total")).alias("share")
        )
        sums = levels.groupBy("variable").agg(
            F.count(F.lit(1)).alias("levels"), F.sum("rows").alias("rows"), F.sum(F.col("share") / F.col("rows")).alias("excess")
        )
        found = {row["variable"]: row for row in sums.collect()}
        grades = outcomes.count()
    results = []
    for variable in sorted(variables):
        count, rows, excess = found[variable][1:] if variable in found else (0, 0, 1.0)
        dof = max(0, count - 1) * max(0, grades - 1)
        statistic = max(0.0, rows * (excess - 1)) if dof else 0.0
        results.append((variable, count, statistic, dof, upper_tail(statistic, dof)))
    schema = "variable string, levels int, statistic double, dof int, p_value double"
    return df.sparkSession.createDataFrame(results, schema)
