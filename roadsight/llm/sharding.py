"""Shards of nearly equal size by sampled splitters.

Records are put in one order, in which those of a group stand next to each other. A sample of
their places, in which a record's chance grows with its size, gives the boundaries of ranges
that hold about equally much; a range that turns out overfull is cut again. Sizes are then
summed within ranges, and each record goes to the shard in which the middle of it lies.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.llm.scratch import keep

SAMPLED_PLACES = 20_000
OVERFULL = 1.5  # times the fair share of a range


def _place(group: Sequence[str], key: Sequence[str]) -> Column:
    """A 63-bit number: 31 bits by the group and 32 by the record, so that even one large group can be cut."""
    own = F.xxhash64(*key).bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(*group), 33), 32).bitwiseOR(own)


def _boundaries_up_to(place: Column, boundaries: list[int]) -> Column:
    """How many of the sorted boundaries are not above a place, found in two steps of about the same length."""
    step = max(1, round(len(boundaries) ** 0.5))
    every = F.array(*[F.lit(one) for one in boundaries])
    coarse = F.array(*[F.lit(one) for one in boundaries[step - 1 :: step]])
    passed = F.size(F.filter(coarse, lambda one: one <= place)) * step
    return passed + F.size(F.filter(F.slice(every, passed + 1, F.lit(step)), lambda one: one <= place))


def _cut_further(boundaries: list[int], sizes: list[int], total: int) -> list[int]:
    """The boundaries with overfull ranges cut into pieces of equal width."""
    ends, fair, found = [0, *boundaries, 1 << 63], total / (len(boundaries) + 1), set(boundaries)
    for at, size in enumerate(sizes):
        pieces = round(size / fair) if size > OVERFULL * fair else 1
        first, last = ends[at], ends[at + 1]
        found.update(first + (last - first) * piece // pieces for piece in range(1, pieces))
    return sorted(found - {0})


def balanced_shards(records: DataFrame, shards: int, size: str, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Add `shard` (from 0) and `slot` (its place there, from 0 without gaps) to all records.

    The sum of `size` in a shard differs from the mean by less than the largest record. Records
    that are equal in the columns `group` share a shard, or neighbouring ones where a boundary
    falls into them. `key` orders the records of a group; repeated rows keep their own slots.
    Null sizes count as 0; columns named `shard` or `slot` are replaced. The records are
    read several times, so hand over a written table with few columns, and join the rest by key.
    """
    spark = records.sparkSession
    columns = [name for name in records.columns if name not in ("shard", "slot")]
    # only `record` has the caller's columns, whatever their names are
    rows = records.select(
        F.struct(*[F.col(f"`{name}`") for name in columns]).alias("record"),
        F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("size"),
        _place(group, key).alias("place"),
    )
    total = max(1, rows.agg(F.sum("size")).first()[0] or 0)
    ranges = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chance = F.pmod(F.xxhash64("place", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < F.col("size") * (SAMPLED_PLACES / total))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    boundaries = sorted(set(sample.agg(F.percentile_approx("place", shares, 10 * ranges)).first()[0] or [1 << 62]))

    def measured(boundaries: list[int]) -> tuple[DataFrame, list[int], list[int]]:
        dealt = rows.withColumn("range", _boundaries_up_to(F.col("place"), boundaries))
        found = dealt.groupBy("range").agg(F.sum("size"), F.count("*")).collect()  # as many rows as there are ranges
        sizes, counts = [0] * (len(boundaries) + 1), [0] * (len(boundaries) + 1)
        for at, size, count in found:
            sizes[at], counts[at] = size, count
        return dealt, sizes, counts

    dealt, sizes, counts = measured(_cut_further(boundaries, measured(boundaries)[1], total))

    def before(values: list[int]) -> Column:
        """The sum of what the ranges before a record's own hold."""
        sums = accumulate(values[:-1], initial=0)
        return F.element_at(F.array(*[F.lit(one).cast("long") for one in sums]), F.col("range") + 1)

    order = Window.partitionBy("range").orderBy("place", *[F.col(f"record.`{name}`") for name in key])
    up_to = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumns({"up_to": up_to, "number": F.row_number().over(order)})
    middle = (before(sizes) + F.col("up_to")) * 2 - F.col("size")
    shard = F.least(F.floor(middle.cast("decimal(38,0)") * shards / (2 * total)), F.lit(shards - 1)).cast("int")
    placed = placed.select("record", shard.alias("shard"), (before(counts) + F.col("number") - 1).alias("row"))
    firsts = dict(placed.groupBy("shard").agg(F.min("row")).collect())
    first = F.element_at(F.array(*[F.lit(firsts.get(shard, 0)).cast("long") for shard in range(shards)]), F.col("shard") + 1)
    return placed.select("record.*", "shard", (F.col("row") - first).alias("slot"))


def write_shards(records: DataFrame, path: str) -> None:
    """Write records with `shard` and `slot` as Parquet, a folder for each shard, files and rows in the order of their slots."""
    records.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Which shard and slot every document belongs to; copies of a text stay together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("copy"),
    )
    found = balanced_shards(keep(documents, "sizes"), shards, "size", ["copy"], ["doc_id"])
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
