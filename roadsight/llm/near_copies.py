"""Near copies: documents whose sets of word n-grams have a Jaccard similarity at or above a threshold.

MinHash signatures are cut into bands; documents that agree in all rows of a band meet in
its bucket, and each pair that meets is verified on the full n-gram sets. Documents with
equal sets are joined before that and count as one text. Large buckets are cut into
blocks, each pair of blocks is one group, and a group reports sums and one link per
document instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.components import components
from roadsight.llm.scratch import keep
from roadsight.llm.words import mixed, ngram_hashes, utf8, word_hashes, words_of

BLOCK_TEXTS = 512
BLOCK_NGRAMS = 4_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Numbers of bands and of rows per band that find a pair at the threshold with the given probability.

    More rows let fewer dissimilar pairs meet, so the most rows are taken that `most_hashes` allow.
    """
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold**rows < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no number of bands reaches this recall with so few hashes")


def ngram_set(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct 32-bit hashes of the word n-grams of a text."""
    return np.unique((ngram_hashes(word_hashes(words_of(text)), size) >> np.uint64(32)).astype(np.uint32))


def _sketch(text: Column, size: int, bands: int, rows: int) -> Column:
    """For each text its n-gram set (bytes) and the hash of each band; null without a word."""
    random = np.random.default_rng(17)
    factors = random.integers(0, 1 << 31, bands * rows, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, bands * rows, np.uint32)[:, None]

    @F.arrow_udf("ngrams binary, bands array<long>")
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            sets, keys = [], []
            for body in utf8(texts):
                grams = ngram_set(body, size)
                sets.append(grams.tobytes() if len(grams) else None)
                if not len(grams):
                    keys.append(None)
                    continue
                least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                for start in range(0, len(grams), 2048):
                    np.minimum(least, (grams[start : start + 2048] * factors + shifts).min(axis=1), out=least)
                key = np.arange(bands, dtype=np.uint64)
                for row in least.reshape(bands, rows).T:
                    key = mixed(key * np.uint64(0x100000001B3) + row)
                keys.append(key.view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["ngrams", "bands"]
            )

    return sketch(text)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of the given sets have a Jaccard similarity of at least the threshold."""
    sizes = np.array([len(one) for one in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(place, minlength=len(values)) > 1
    column = (np.cumsum(shared) - 1)[place]
    used = shared[place]
    owner, column = np.repeat(np.arange(len(sets)), sizes)[used], column[used]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        present = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _verified(members: Column, threshold: float) -> Column:
    """For each group of a bucket: per text its number of links first found here, and the least text it leads to."""

    @F.arrow_udf("array<struct<node:long,links:long,root:long>>")
    def verify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for groups in columns:
            results = []
            for group in groups:
                rows = group.values
                nodes = rows.field("node").to_numpy()
                _, chosen = np.unique(nodes, return_index=True)
                rows, nodes = rows.take(pa.array(chosen)), nodes[chosen]
                bands = np.array(rows.field("bands").to_pylist())
                part, band = rows.field("part").to_numpy(), rows.field("band")[0].as_py()
                linked = similar([np.frombuffer(s, np.uint32) for s in rows.field("ngrams").to_pylist()], threshold)
                for earlier in range(band):
                    linked &= bands[:, None, earlier] != bands[None, :, earlier]
                linked &= bands[:, None, band] == bands[None, :, band]
                if rows.field("other")[0].as_py() != part[0]:  # two blocks, whose inner pairs have groups of their own
                    linked &= part[:, None] != part[None, :]
                np.fill_diagonal(linked, False)
                root, before = nodes, None
                while before is None or (root != before).any():
                    before = root
                    root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
                links = linked.sum(axis=1)
                results.append(
                    [{"node": n, "links": k, "root": r} for n, k, r in zip(nodes.tolist(), links.tolist(), root.tolist(), strict=True) if k]
                )
            yield pa.array(results, pa.list_(pa.struct([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))

    return verify(members)


def near_copies(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
) -> DataFrame:
    """Join all documents on the similarity of their word n-grams.

    Returns one row per document: its key, `class_id` (the least key of all documents that
    links lead to), `links` (the other texts that are similar to it) and `copies` (documents
    with an equal set of n-grams, itself included). A pair at the threshold is found with the
    probability `recall`, more similar ones almost surely. A text of fewer than `words`
    words is one n-gram; a null text and one without words are like no other document.
    """
    bands, rows = choose_bands(threshold, recall)
    sketches = documents.select(F.col(key).alias("id"), _sketch(F.col(text), words, bands, rows).alias("s"))
    sketches = keep(
        sketches.select("id", F.xxhash64("s.ngrams").alias("node"), "s.ngrams", "s.bands"), "sketches"
    )
    filled = sketches.where("bands is not null")
    texts = filled.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"))

    met = filled.select("node", "id", F.length("ngrams").alias("size"), F.posexplode("bands").alias("band", "bucket"))
    met = met.groupBy("bucket", "band", "node").agg(F.min("id").alias("id"), F.max("size").alias("size"))
    busy = met.groupBy("bucket").agg(F.count("*").alias("n"), (F.sum("size") / 4).alias("ngrams")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("ngrams") / BLOCK_NGRAMS)).cast("int")
    places = met.join(busy.select("bucket", parts.alias("parts")), "bucket")
    places = places.groupBy("node", "id").agg(F.collect_list(F.struct("bucket", "band", "parts")).alias("places"))

    members = filled.join(places, ["node", "id"]).select("node", "ngrams", "bands", F.explode("places").alias("p"))
    members = members.withColumn("part", F.pmod(F.xxhash64("node", F.lit(3)), F.col("p.parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("p.parts") - 1)))
    groups = members.groupBy("p.bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    member = F.struct("node", "ngrams", "bands", "part", "other", F.col("p.band").alias("band"))
    groups = groups.agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    found = keep(groups.select(F.inline(_verified(F.col("members"), threshold))), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    texts = texts.join(links, "node", "left").join(roots, "node", "left")
    texts = texts.withColumn("root", F.coalesce("root", "node"))
    least = texts.groupBy("root").agg(F.min("least").alias("class_id"))
    texts = texts.join(least, "root").select("node", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies")
    joined = filled.select("id", "node").join(texts, "node").select("id", "class_id", "links", "copies")
    alone = sketches.where("bands is null").select("id", F.col("id").alias("class_id"), F.lit(0).alias("links"), F.lit(1).alias("copies"))
    return joined.union(alone).withColumnRenamed("id", key)


def document_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """The class and the number of similar texts of every document, on runs of five words."""
    return near_copies(spark.read.parquet(f"{source}/documents.parquet"))
