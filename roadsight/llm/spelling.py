"""Spelling variants: words that differ by one letter, each led back to its most frequent form.

Words with equal numbers of letters from a few groups make a block; an edit changes these
numbers by one at most, so only neighbouring blocks of the same or the next length can hold
variants. For two blocks, one product of their letter counts (a Gram matrix) gives all squared
distances; only pairs at a distance of at most two are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.llm.scratch import keep

WORD = re.compile("[a-zÀ-ÿ]+")
_LOWER = {code: code + 32 for code in range(65, 91)}
COUNTED_WORDS = 500_000  # distinct words that a task counts at once
BLOCK_WORDS = 2048
#: Frequent letters in three groups of about equal weight; all others are the fourth.
LETTER_GROUPS = ("aeo", "inrt", "lsud")


def word_counts(documents: DataFrame, text: str = "text", least_length: int = 5) -> DataFrame:
    """How often each word (word, n) of at least `least_length` letters stands in all texts.

    A word is a run of letters from A to Z, a to z and U+00C0 to U+00FF; A to Z count as a to z.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= least_length}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                counts.update(WORD.findall((body or "").translate(_LOWER)))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each of 32 kinds of letters stands in each word; a to z are kinds of their own."""
    kinds = (codes & 31) + np.arange(len(codes))[:, None] * 32
    exact = np.float32 if codes.shape[1] < 2048 else np.float64  # so that squares of counts are
    return np.bincount(kinds.ravel(), minlength=32 * len(codes)).reshape(-1, 32).astype(exact)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words in each row, as code points, differ by exactly one replaced or inserted letter."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= length


def near_pairs(first: np.ndarray, second: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words one edit apart, between two blocks or (`same`) within one.

    Words of a block have one length, those of the second are equally long or longer by one.
    """
    one, other = (words.view(np.uint32).reshape(len(words), -1) for words in (first, second))
    a, b = _letter_counts(one), _letter_counts(other)
    distances = a @ b.T
    distances *= -2
    distances += np.einsum("ij,ij->i", a, a)[:, None]
    distances += np.einsum("ij,ij->i", b, b)
    rows, columns = np.divmod(np.flatnonzero(distances <= 2), len(b))
    if same:
        rows, columns = rows[rows < columns], columns[rows < columns]
    found = one_edit_apart(one[rows], other[columns])
    return rows[found], columns[found]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (a, b) that are one edit apart, each once, with their counts (a_n, b_n)."""
    spark = words.sparkSession
    groups = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    others = F.length("word") - sum(groups[1:], groups[0])
    placed = keep(words.select(F.struct("word", "n").alias("word"), F.array(*groups, others).alias("block")), "words")
    parts = placed.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word.word"), F.col("parts")).alias("part")
    blocks = placed.join(parts, "block").groupBy("block", part).agg(F.collect_list("word").alias("words"))

    # the block itself, those with a letter more, and those with a letter of one group in place of one of another
    size = len(LETTER_GROUPS) + 1
    steps = [[0] * size] + [[int(i == j) for j in range(size)] for i in range(size)]
    steps += [[int(j == to) - int(j == gone) for j in range(size)] for to in range(size) for gone in range(to)]
    near = F.array(*[F.array(*[F.col("block")[i] + step[i] for i in range(size)]) for step in steps])
    first = blocks.select(F.col("block").alias("own"), F.col("part").alias("own_part"), F.col("words").alias("first"), F.explode(near).alias("block"))
    same = F.col("own") == F.col("block")
    pairs = first.join(blocks, "block").where(~same | (F.col("own_part") <= F.col("part")))
    pairs = pairs.select("first", "words", (same & (F.col("own_part") == F.col("part"))).alias("same"), "own", "own_part", "block", "part")
    pairs = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "own", "own_part", "block", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = []
            for at in range(batch.num_rows):
                same = batch.column(2)[at].as_py()
                # shuffles read a block's words in any order, so both sides of one block must be the same list
                sides = [batch.column(i)[at].values for i in (0, 0 if same else 1)]
                words = [np.array(side.field("word").to_pylist()) for side in sides]
                counts = [side.field("n").to_numpy() for side in sides]
                rows, columns = near_pairs(*words, same)
                if len(rows):
                    found.append([words[0][rows].astype(object), counts[0][rows], words[1][columns].astype(object), counts[1][columns]])
            if found:
                arrays = [pa.array(np.concatenate(part)) for part in zip(*found)]
                yield pa.RecordBatch.from_arrays(arrays, names=["a", "a_n", "b", "b_n"])

    return pairs.select("first", "words", "same").mapInArrow(compare, "a string, a_n long, b string, b_n long")


def spelling_variants(documents: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """For every word of all texts its likely proper form.

    Words are those of `word_counts` that stand at least `least_count` times. Two words are near
    if one letter inserted, deleted or replaced makes one the other. `form` is a word's most
    frequent near word (of equally frequent ones the first in code-point order) if it is at
    least twice as frequent, else null. `root` is where forms lead in the end, or the word
    itself. Also returns `n`, `n_near` (near words) and `form_n`. Null and empty texts have no words.
    """
    words = keep(word_counts(documents, text, least_length).where(F.col("n") >= least_count), "counts")
    pairs = near_words(words)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    found = pairs.select(F.inline(both)).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    proper = -F.col("best.n") >= 2 * F.col("n")
    found = keep(found.select("word", "n_near", F.when(proper, F.col("best.word")).alias("form"), F.when(proper, -F.col("best.n")).alias("form_n")), "forms")

    # a form is twice as frequent as the word, which bounds the way to the root; each round doubles the steps taken
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(max(2, log2(most))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    result = words.join(found, "word", "left").join(roots, "word", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
