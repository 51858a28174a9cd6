"""I-Match fingerprints: hashes of a document's moderately rare terms.

Terms whose document frequency lies within a band make the lexicon. A fingerprint takes the
distinct terms of a text, those in the lexicon first, in sorted order, and hashes those that
fall into each of several random subsets of it. An edit changes only the hashes of the
subsets it touches, so that the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.scratch import keep
from roadsight.llm.url_filter import bloom_filter, may_contain
from roadsight.llm.words import mixed, word_hashes, words_of

SUBSETS = 24
RAREST, MOST_FREQUENT = 1 / 2000, 1 / 10  # shares of all distinct texts


def _terms(text: str) -> np.ndarray:
    return np.unique(word_hashes(words_of(text.encode(errors="replace"))))


def term_lexicon(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Sorted hashes of all terms that stand in enough and not too many of all distinct texts.

    The texts' mean number of distinct terms times 2000 bounds its size, however many there are.
    Copies of a text count once: a filter of the hashes that occur again lets the other texts be
    counted where they are read, and only those with copies meet theirs in a shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            terms, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(counts)], names=["term", "texts"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                waiting.append(_terms(body))
                if len(waiting) >= 16_384:
                    yield counted()
        if waiting:
            yield counted()

    filled = documents.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    copies = keep(filled.groupBy("copy").agg(F.count("*").alias("copies")), "copies")
    total = copies.count()
    repeated = may_contain(F.col("copy"), bloom_filter(copies.where("copies > 1").select(F.col("copy").alias("key"))))
    once = filled.where(repeated).groupBy("copy").agg(F.any_value("text").alias("text")).select("text")
    distinct = filled.where(~repeated).select("text").union(once)
    counts = distinct.mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("n"))
    kept = counts.where((F.col("n") >= max(2.0, total * RAREST)) & (F.col("n") <= max(2.0, total * MOST_FREQUENT)))
    return np.sort(kept.select("term").toArrow()["term"].to_numpy().astype(np.uint64))


def fingerprint(text: str, lexicon: np.ndarray) -> str:
    """The fingerprint of a text: a level, then a hash or `----` for each subset of two densities.

    A longer text has a higher level, at which subsets hold a smaller part of the lexicon, so
    that each holds about one of its terms. Half of a text's distinct terms are used, those of the
    lexicon before others and else by their hash, so that an edit changes the choice only by its own share.
    """
    terms = _terms(text)
    if len(lexicon) and len(terms):
        places = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        other = (lexicon[places] != terms).astype(np.uint64)
        order = np.argsort(mixed(terms) >> np.uint64(1) | other << np.uint64(63))
        terms = np.sort(terms[order[: (len(terms) + 1) // 2]])
    level = max(0, round(np.log2(max(1, len(terms)) / SUBSETS)))
    parts = [f"{level:02d}"]
    for density in (level, level + 1):
        subsets = mixed(terms + np.uint64((density + 1) << 40)) % np.uint64(SUBSETS << density)
        members: dict[int, int] = {}
        chosen = subsets < SUBSETS
        for subset, term in zip(subsets[chosen].tolist(), terms[chosen].tolist(), strict=True):
            members[subset] = crc32(term.to_bytes(4, "little"), members.get(subset, 0))
        parts.append("".join(f"{members[i] >> 16:04x}" if i in members else "----" for i in range(SUBSETS)))
    return ":".join(parts)


def likeness(one: str, other: str) -> float:
    """The share of equal hashes (0 to 1) among the subsets that either text has a term in."""
    if one == other:
        return 1.0
    levels = [{int(f[:2]) + i: part for i, part in enumerate(f.split(":")[1:])} for f in (one, other)]
    equal = used = 0
    for level in levels[0].keys() & levels[1].keys():
        a, b = levels[0][level], levels[1][level]
        for at in range(0, 4 * SUBSETS, 4):
            if a[at : at + 4] != "----" or b[at : at + 4] != "----":
                used += 1
                equal += a[at : at + 4] == b[at : at + 4]
    return equal / used if used else 0.0


def in_descending_order(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Texts dealt out and sorted by descending key, each followed by the next one.

    Ranges of keys make the parts (`range`). The first text of every range also stands, marked
    `again`, at the end of the range before it, and that of all at the end of the last.
    A null key comes last; equal keys are in the order of their texts.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce(-F.col("id").cast("long"), F.lit((1 << 63) - 1)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = rows.agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))

    @F.arrow_udf("int")
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, places.to_numpy(zero_copy_only=False)), pa.int32())

    rows = rows.withColumn("range", range_of("place"))
    heads = sorted(rows.groupBy("range").agg(F.min("place")).collect())
    before = [(int(place), int(heads[i - 1][0])) for i, (_, place) in enumerate(heads)]
    again = spark.createDataFrame(before, "place long, range long").groupBy("place").agg(F.max("range").cast("int").alias("before"))
    rows = rows.join(F.broadcast(again), "place", "left")
    twice = F.array(F.struct("range", F.lit(False).alias("again")), F.struct(F.col("before").alias("range"), F.lit(True).alias("again")))
    rows = rows.select("id", "text", "place", F.explode(F.when(F.col("before").isNotNull(), twice).otherwise(F.slice(twice, 1, 1))).alias("r"))
    rows = rows.select("r.range", "r.again", "place", "id", "text").repartition(ranges, "range")
    return rows.sortWithinPartitions("range", "again", "place", "text")


def edit_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, and how they stand an edit that replaces the last half.

    The half is replaced by the beginning of the next document in descending order of keys
    (after the last: the first). Returns the key, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, and the fingerprint's likeness to that of the edited text
    (`near_edited`) and of the next document (`near_next`). A null text counts as empty.
    """
    lexicon = term_lexicon(documents, text)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for part, again, one, body in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True):
                own = fingerprint(body, lexicon)
                if last is not None and last[0] == part:
                    _, before, old, mark = last
                    half = len(old) // 2
                    edited = old[: len(old) - half] + body[:half]
                    edited_mark = fingerprint(edited, lexicon)
                    digest = hashlib.sha256(edited.encode(errors="replace")).hexdigest()
                    found.append((before, len(old), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, own)))
                last = None if again else (part, one, body, own)
            columns = list(zip(*found, strict=True)) or [[]] * 7
            kinds = [batch.column(3).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    ordered = in_descending_order(documents, key, text)
    kind = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(
        compare,
        f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edit_fingerprints(spark.read.parquet(f"{source}/documents.parquet"))
