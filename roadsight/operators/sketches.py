"""Small summaries that count distinct values approximately and can be joined in any way.

A summary is a set of bitmaps. A value sets one bit of the first bitmap; a quarter of
all values also sets one in the second, a quarter of those in the third, and so on. The
share of bits set tells the number of values, from the first bitmap that is not too full.
Joining summaries is a bitwise OR, so neither order nor grouping changes an estimate,
and values that occur in several summaries count once. The standard error is about 1 %.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 32_768  # of one bitmap, as Spark's bitmap functions fix it
LEVELS = 12  # enough for 10^11 different values
FULL = BITS * (1 - math.exp(-4))  # about four values per bit; beyond it the error grows


def distinct_sketches(df: DataFrame, keys: Sequence[str], values: Sequence[Column]) -> DataFrame:
    """A summary of the different ``values`` per ``keys``: rows of keys, ``level`` and ``bits``."""
    hashed = df.select(*keys, F.xxhash64(*values).alias("hash"))
    rest = F.shiftrightunsigned("hash", 15)
    levels = F.array_compact(F.array(*[F.when(rest % 4**level == 0, F.lit(level)) for level in range(LEVELS)]))
    bits = hashed.select(*keys, F.explode(levels).alias("level"), F.col("hash").bitwiseAND(BITS - 1).alias("bit"))
    return bits.groupBy(*keys, "level").agg(F.bitmap_construct_agg("bit").alias("bits"))


def joined_ranges(sketches: DataFrame, day: str, days: int, longer: int) -> DataFrame:
    """Summaries of ``longer`` days from those of ``days`` days, each named by its last day.

    A range is covered by a few shorter ones, which may overlap.
    """
    shifts = [*range(0, longer - days, days), longer - days]
    later = F.explode(F.array(*[F.lit(shift) for shift in shifts])).alias("later")
    moved = sketches.select(F.col(day), "level", "bits", later).withColumn(day, F.date_add(day, F.col("later")))
    return moved.groupBy(day, "level").agg(F.bitmap_or_agg("bits").alias("bits"))


def estimates(sketches: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """The estimated number of different values per ``keys``, as the column ``name``."""
    ones = F.bitmap_count("bits")
    usable = (ones <= FULL) | (F.col("level") == LEVELS - 1)
    found = F.round(-BITS * F.log(1 - F.least(ones, F.lit(BITS - 1)) / BITS) * F.pow(F.lit(4.0), "level")).cast("bigint")
    return sketches.where(usable).groupBy(*keys).agg(F.min_by(found, "level").alias(name))
