"""Hard negatives: vectors of other labels that score almost as high as an anchor's positives.

Scores are exact inner products of whole numbers, found with tables instead of products. For
every eight dimensions of an anchor, a table holds the sums of all 256 subsets of its numbers.
A candidate's numbers are cut into bit planes, eight dimensions to a byte, so that each byte
picks its sum; the planes' sums, shifted and added, are the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.llm.scratch import keep

SCALE = 256
LARGEST = 1 << 20  # scores of components up to this size fit into 64 bits, for up to 64 dimensions
ANCHORS_AT_ONCE = 1 << 16  # anchors sent to all tasks together
TABLE_ANCHORS, TABLE_ROWS = 512, 256  # anchors and candidates scored together


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors' components times 256, rounded down; shorter vectors end in zeros, to a multiple of eight."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    width = -(-int(lengths.max(initial=1)) // 8) * 8
    numbers = np.zeros((len(vectors), width), np.int64)
    numbers[np.arange(width) < lengths[:, None]] = values
    return numbers


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and each byte, the sum of the dimensions whose bits are set: (groups, 256, anchors)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    small = np.abs(anchors).sum(axis=1).max(initial=0) < 1 << 15
    sums = np.zeros((len(groups), 256, len(anchors)), np.int16 if small else np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None].astype(sums.dtype)
    return sums


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """The bits of whole numbers in two's complement, the sign first: (planes, rows, groups of eight dimensions)."""
    count = int(np.abs(numbers).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((numbers >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(count)][::-1])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors (columns)."""
    groups = min(planes.shape[2], len(sums))  # where one side has no more dimensions, products are 0
    largest = int(np.abs(sums[:, 255]).max(initial=0)) if sums.dtype == np.int64 else 1 << 15
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int32 if largest << len(planes) < 1 << 31 else np.int64)
    part, picked = np.empty(total.shape, sums.dtype), np.empty(total.shape, sums.dtype)
    for at, plane in enumerate(planes):
        sums[0].take(plane[:, 0], axis=0, out=part, mode="clip")
        for group in range(1, groups):
            sums[group].take(plane[:, group], axis=0, out=picked, mode="clip")
            part += picked
        total <<= 1
        if at:
            total += part
        else:
            total -= part
    return total


@dataclass
class Wanted:
    """Anchors, and for each some ranges of scores (columns of `lowest` and `highest`) in which its best matches are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class Best:
    """The `most` best matches found so far for each anchor and range."""

    def __init__(self, wanted: Wanted, most: int):
        self._wanted, self._most = wanted, most
        self._ranges = wanted.lowest.shape[1]
        self.slots, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self._beaten = wanted.lowest - 1  # a match has to score higher; of equal ones the first come stay

    def add(self, anchors: np.ndarray, ids: np.ndarray, found: np.ndarray) -> None:
        """Take scores of candidates (rows, in ascending order of their ids) and of some anchors (columns)."""
        new = [(self.slots, self.ids, self.scores)]
        for at in range(self._ranges):
            rows, columns = np.nonzero((found > self._beaten[anchors, at]) & (found <= self._wanted.highest[anchors, at]))
            other = ids[rows] != self._wanted.ids[anchors[columns]]
            rows, columns = rows[other], columns[other]
            new.append((anchors[columns] * self._ranges + at, ids[rows], found[rows, columns].astype(np.int64)))
        if not any(len(part[0]) for part in new[1:]):
            return
        slots, ids, found = (np.concatenate(part) for part in zip(*new))
        order = np.lexsort((ids, -found, slots))
        slots = slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        best = rank < self._most
        self.slots, self.ids, self.scores = slots[best], ids[order][best], found[order][best]
        last = rank[best] == self._most - 1
        self._beaten.ravel()[self.slots[last]] = self.scores[last]


def best_matches(vectors: DataFrame, wanted: Wanted, same_label: bool, most: int) -> DataFrame:
    """The best rows of `vectors` (vec_id, label, embedding) for each anchor and range: slot, id, score, rank.

    A slot is an anchor's place times the number of ranges, plus that of the range. Every task
    keeps its own best matches, so that only those are shuffled.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        best, begun = Best(wanted, most), False
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            planes = bit_planes(whole_numbers(batch.column(2)))
            for label in np.unique(wanted.labels):
                anchors, rows = np.flatnonzero(wanted.labels == label), np.flatnonzero((labels == label) == same_label)
                for first in range(0, len(anchors), TABLE_ANCHORS):
                    some = anchors[first : first + TABLE_ANCHORS]
                    sums = subset_sums(wanted.numbers[some])
                    start, step = 0, TABLE_ROWS if begun else 16  # at first every score is among the best
                    while start < len(rows):
                        part = rows[start : start + step]
                        best.add(some, ids[part], scores(planes[:, part], sums))
                        start, step = start + step, TABLE_ROWS
            begun = True
        yield pa.RecordBatch.from_arrays([pa.array(best.slots), pa.array(best.ids), pa.array(best.scores)], names=["slot", "id", "score"])

    ordered = vectors.select("vec_id", "label", "embedding").sortWithinPartitions("vec_id")
    found = ordered.mapInArrow(search, "slot long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row (vec_id, label, embedding) for each vector with an id, a label and nothing but numbers in it."""
    numbers = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(numbers, F.lit(False)))
    one = F.max(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one.alias("row")).select("vec_id", "row.*")


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score `least` to `most` percent of the positive.

    `anchors` is a condition on `vec_id`. An anchor's positives are the other rows of its label
    with the highest scores; of equal scores the smaller `vec_id` comes first. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with a component that is null, not finite or beyond
    a million, take no part. Rows with the same `vec_id` count as one, that of the largest label.
    Anchors are compared with all rows in blocks of a bounded size.
    """
    spark = vectors.sparkSession
    usable = keep(usable_vectors(vectors), "vectors")
    chosen = usable.where(anchors)
    blocks = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    found = []
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        if not len(ids):
            continue
        numbers = whole_numbers(own["embedding"].combine_chunks())
        anything = np.full((len(ids), 1), 1 << 62)
        nearest = best_matches(usable, Wanted(ids, labels, numbers, -anything, anything), True, positives).toArrow()
        slot, place = nearest["slot"].to_numpy(), nearest["rank"].to_numpy() - 1
        # ranges of anchors with fewer positives stay empty
        positive_ids, positive_scores = np.zeros((2, len(ids), positives), np.int64)
        lowest, highest = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        positive_ids[slot, place], score = nearest["id"].to_numpy(), nearest["score"].to_numpy()
        positive_scores[slot, place] = score
        lowest[slot, place], highest[slot, place] = -(-least * score // 100), most * score // 100
        near = best_matches(usable, Wanted(ids, labels, numbers, lowest, highest), False, negatives)
        pairs = pa.table([np.arange(len(ids) * positives), np.repeat(ids, positives), positive_ids.ravel(), positive_scores.ravel()],
                         names=["slot", "anchor_id", "positive_id", "positive_score"])
        found.append(near.join(F.broadcast(spark.createDataFrame(pairs)), "slot"))
    kinds = "anchor_id long, positive_id long, rank int, id long, positive_score long, score long"
    result = spark.createDataFrame([], kinds)
    for part in found:
        result = result.unionByName(part.drop("slot"))
    return result.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
