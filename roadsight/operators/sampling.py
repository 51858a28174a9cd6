"""Class weights, weight attachment and reproducible train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.operators.lookup import bounded_broadcast

# Resolution of the hash split: a row's draw is one of this many equal steps.
SPLIT_BUCKETS = 1_000_000


def class_weights(df: DataFrame, label: str, count: str = "class_count", weight: str = "weight") -> DataFrame:
    """Inverse-frequency weight ``N / n`` per class, N the rows of ``df``, n those of the class.

    Not divided by the number of classes, so each class's weights sum to N.
    One grouped aggregation; the total comes from a window over the few
    class rows, never through the Python driver.
    """
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias(count))
    total = F.sum(count).over(Window.partitionBy())
    return per_class.withColumn(weight, total.cast("double") / F.col(count).cast("double"))


def attach_weights(
    df: DataFrame, weights: DataFrame, label: str, weight: str = "weight", max_classes: int | None = None
) -> DataFrame:
    """Left join giving each row its class weight; the weight table has one row per class.

    When the caller knows the label's value set (``max_classes``, e.g. 2 for
    a binary label) the table is broadcast outright; otherwise its size is
    counted first and a shuffle join is used above the broadcast bound.
    """
    small = weights.select(label, weight)
    side = F.broadcast(small) if max_classes is not None else bounded_broadcast(small)
    return df.join(side, label, "left")


def split_draw(key: Column | str, seed: int) -> Column:
    """A uniform draw in [0, 1) fixed by the row key and the seed.

    It depends on nothing else: not on partitioning, row order, or the
    row's other values, so reruns and recomputation after a lost executor
    put every row in the same part.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(SPLIT_BUCKETS)).cast("double") / F.lit(float(SPLIT_BUCKETS))


def assign_parts(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42, part: str = "part") -> DataFrame:
    """Add ``part``: ``train`` for about ``fraction`` of rows, else ``test``, drawn by key hash."""
    return df.withColumn(part, F.when(split_draw(key, seed) < F.lit(fraction), "train").otherwise("test"))


def train_test_split(
    df: DataFrame, fraction: float = 0.8, seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts of ``df``.

    With ``key`` the split is a hash of the key (stable under repartitioning
    and recomputation); without it, Spark's ``randomSplit``, whose membership
    depends on partitioning.
    """
    if key is None:
        train, test = df.randomSplit([fraction, 1.0 - fraction], seed=seed)
        return train, test
    draw = split_draw(key, seed)
    return df.where(draw < F.lit(fraction)), df.where(draw >= F.lit(fraction))


def numbered(df: DataFrame, key: str, seed: int, number: str) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... in a random order that the key and the seed fix.

    Rows are numbered within 4,096 slices of the order, so no task sorts them all.
    """
    df = df.withColumn("__order", F.xxhash64(F.lit(seed), key)).withColumn("__slice", F.shiftright("__order", 52))
    slices = df.groupBy("__slice").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__slice")) - F.col("__n")
    starts = F.broadcast(slices.select("__slice", before.alias("__start")))
    within = F.row_number().over(Window.partitionBy("__slice").orderBy("__order", key)) - 1
    placed = df.withColumn("__within", within).join(starts, "__slice")
    return placed.withColumn(number, F.col("__start") + F.col("__within")).drop("__order", "__slice", "__within", "__start")


def dealt_out(df: DataFrame, key: str, columns: list[str], seed: int) -> DataFrame:
    """``df`` with the values of ``columns``, kept together, dealt out at random over all rows.

    Every value occurs as often as before. ``key`` must be unique.
    """
    given = numbered(df.select(key, *columns), key, seed, "__place").drop(key)
    taken = numbered(df.drop(*columns), key, seed + 1, "__place")
    return taken.join(given, "__place").select(*df.columns)
