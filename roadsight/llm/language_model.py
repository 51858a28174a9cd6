"""Log-probabilities of whole texts under a neural word model.

A log-bilinear model predicts each token from the two before it. Its symbols are the words
seen often enough to learn from, the end of the text, and classes of all rarer words by their
last three bytes. A rarer word then has its smoothed share of its class's count, and all words
never seen share one place in each class, so that the probabilities of all tokens add up to 1.

Every training document teaches the model: each task learns from the texts it reads, and the
tasks' vectors are averaged after each of a few rounds. The most frequent words travel to every
task as tables of bounded size, all others meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.neural import LogBilinear, untrained
from roadsight.llm.scratch import keep
from roadsight.llm.words import fold, mixed, utf8

OWN_SYMBOLS = 1 << 17  # at most so many words have a symbol of their own,
LEAST_COUNT = 5  # and only those that stand so often in the training documents
CLASS_BITS = 10
ROUNDS = 3
STEPS_AT_ONCE = 1 << 18
BYTES_AT_ONCE = 1 << 19
TOKENS_COUNTED_AT_ONCE = 1 << 23
BLOCKS = 256  # parts in which vectors are averaged
FREQUENT_WORDS = 1 << 20  # at most so many words' counts travel to every task
END_HASH = 1  # the hash under which ends of texts are counted
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_hashes(texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each token starts, and a 64-bit hash of it, of which the first bits are the word's class.

    Tokens are runs of anything but ASCII white space, A-Z in lower case.
    """
    letters = np.frombuffer(texts.lower(), np.uint8)
    inside = ~_WHITE[letters]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.int64)
    letters = letters[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    ends = np.zeros(len(starts), np.uint64)
    for back in range(1, 4):
        ends = ends << np.uint64(9) | np.where(lengths >= back, letters[first + lengths - back], np.uint64(0))
    factors = mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64))  # one for each place in a word
    letters *= factors[np.arange(len(letters)) - np.repeat(first, lengths)]
    own = mixed(np.add.reduceat(letters, first))
    classes = mixed(ends) >> np.uint64(64 - CLASS_BITS) << np.uint64(64 - CLASS_BITS)
    return starts, (own >> np.uint64(CLASS_BITS) | classes).view(np.int64)


def classes_of(hashes: np.ndarray) -> np.ndarray:
    """The class of each word by its hash."""
    return (hashes.view(np.uint64) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


class Vocabulary:
    """The symbols of the word model, in descending order of their counts."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, class_counts: np.ndarray):
        counts = np.concatenate([class_counts, counts])
        order = np.argsort(-counts, kind="stable")
        self.counts, symbols = counts[order], np.argsort(order)
        self._classes, own = symbols[: len(class_counts)], symbols[len(class_counts) :]
        self.end = int(own[hashes == END_HASH][0])
        by_hash = np.argsort(hashes)
        self._hashes = np.append(hashes[by_hash], np.iinfo(np.int64).max)
        self._own = np.append(own[by_hash], 0)

    def symbols(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each token by its hash, and whether it is the token's own."""
        at = np.searchsorted(self._hashes[:-1], hashes)
        known = self._hashes[at] == hashes
        return np.where(known, self._own[at], self._classes[classes_of(hashes)]), known

    def contexts(self, symbols: np.ndarray) -> np.ndarray:
        """The two symbols before each, the nearest first, in texts one after another, each with its end."""
        near = np.append(self.end, symbols[:-1])
        far = np.where(near == self.end, self.end, np.append([self.end, self.end], symbols[:-2])[: len(symbols)])
        return np.stack([near, far], axis=1)


def text_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a few texts at a time, the hashes of all tokens, with an end after each text, and their number in each text."""
    bounds = np.cumsum([len(text) + 1 for text in texts])
    start = 0
    while start < len(texts):
        done = bounds[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(bounds, done + BYTES_AT_ONCE, side="right")))
        starts, found = word_hashes(b"\n".join(texts[start:stop]))
        lengths = np.diff(np.searchsorted(starts, bounds[start:stop] - done), prepend=0) + 1
        hashes = np.full(lengths.sum(), END_HASH)
        is_word = np.ones(len(hashes), bool)
        is_word[np.cumsum(lengths) - 1] = False
        hashes[is_word] = found
        yield hashes, lengths
        start = stop


# What tasks tell of the model's rows in one block: where they are, the size of their slopes, and how they moved.
MESSAGE = ("block", "at", "slopes", "sizes", "places")
KINDS = (np.uint16, np.float16, np.float16, np.uint8)


def message(block: int, *parts: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array([block], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in parts)]
    return pa.RecordBatch.from_arrays(arrays, names=list(MESSAGE))


def rounded(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Each row's largest size, and its numbers as multiples of a seventh of it, two in a byte.

    Numbers are rounded up or down at random, so that their averages stay true.
    """
    sizes = np.maximum(np.abs(rows).max(axis=1), 1e-7).astype(np.float16)
    places = rows * (7 / sizes.astype(np.float32))[:, None] + random.random(rows.shape, np.float32)
    places = np.pad(np.clip(np.floor(places) + 7, 0, 14).astype(np.uint8), ((0, 0), (0, rows.shape[1] % 2)))
    return sizes, places[:, ::2] << 4 | places[:, 1::2]


def restored(sizes: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The rows that were `rounded`."""
    both = np.stack([places >> 4, places & 15], axis=2).reshape(len(places), -1)[:, :width]
    return (both.astype(np.float32) - 7) * (sizes.astype(np.float32) / 7)[:, None]


def fit_word_model(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> LogBilinear:
    """Train on every given document, a part of them, by a hash of their key, in each round.

    As many tasks as the cluster runs at once learn side by side. A row of the model becomes the
    average over the tasks that changed it, each counting by the squared slopes it added.
    """
    spark = documents.sparkSession
    model = untrained(vocabulary.counts)
    width = model.vectors.shape[1]
    kinds = "block int, " + ", ".join(f"{name} binary" for name in MESSAGE[1:])
    rows = documents.select(F.col(text).alias("text"), F.pmod(F.xxhash64(key, F.lit(3)), F.lit(ROUNDS)).alias("round"))
    for now in range(ROUNDS):
        shared = spark.sparkContext.broadcast((vocabulary, model))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, now=now) -> Iterator[pa.RecordBatch]:
            known, start = shared.value
            own = replace(start, vectors=start.vectors.copy(), squares=start.squares.copy())
            random = np.random.default_rng([now, TaskContext.get().partitionId()])
            waiting: list[np.ndarray] = []

            def study() -> None:
                symbols = known.symbols(np.concatenate(waiting))[0]
                waiting.clear()
                own.learn(known.contexts(symbols), symbols, random)

            size = 0
            for batch in batches:
                for hashes, _ in text_hashes(utf8(batch.column(0))):
                    waiting.append(hashes)
                    size += len(hashes)
                    if size >= STEPS_AT_ONCE:
                        study()
                        size = 0
            if waiting:
                study()
            slopes = np.sqrt(own.squares - start.squares).astype(np.float16)
            changed = np.flatnonzero(slopes > 0)
            changed = changed[np.argsort(changed % BLOCKS, kind="stable")]
            bounds = np.searchsorted(changed % BLOCKS, np.arange(BLOCKS + 1))
            for block in np.flatnonzero(np.diff(bounds)):
                at = changed[bounds[block] : bounds[block + 1]]
                sizes, places = rounded(own.vectors[at] - start.vectors[at], random)  # enough for an average
                yield message(block, (at // BLOCKS).astype(np.uint16), slopes[at], sizes, places)

        def average(learned: pa.Table) -> pa.Table:
            at, slopes, sizes, places = (
                np.frombuffer(b"".join(learned[name].to_pylist()), kind) for name, kind in zip(MESSAGE[1:], KINDS, strict=True)
            )
            vectors = restored(sizes, places.reshape(len(at), -1), width)
            order = np.argsort(at, kind="stable")
            at, added = at[order], slopes[order].astype(float) ** 2
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            total, squares = np.add.reduceat(added, first), np.add.reduceat(added**2, first)
            mean = np.add.reduceat(vectors[order] * added[:, None], first) / total[:, None]
            sizes = np.maximum(np.abs(mean).max(axis=1), 1e-7).astype(np.float16)
            places = np.clip(np.rint(mean * (127 / sizes.astype(float))[:, None]), -127, 127).astype(np.int8)
            return pa.Table.from_batches([message(learned["block"][0].as_py(), at[first], np.sqrt(squares / total).astype(np.float16), sizes, places)])

        part = rows.where(F.coalesce("round", F.lit(0)) == now).select("text").coalesce(spark.sparkContext.defaultParallelism)
        for row in part.mapInArrow(learn, kinds).groupBy("block").applyInArrow(average, kinds).toLocalIterator():
            at, slopes, sizes = (np.frombuffer(row[name], kind) for name, kind in zip(MESSAGE[1:4], KINDS, strict=False))
            at = at.astype(np.int64) * BLOCKS + row["block"]
            model.squares[at] += slopes.astype(np.float32) ** 2
            model.vectors[at] += np.frombuffer(row["places"], np.int8).reshape(len(at), width) * (sizes.astype(np.float32) / 127)[:, None]
        shared.destroy()
    return model


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each distinct token, by its hash, stands in all given documents.

    Tasks count their own texts first, within bounded memory.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        size = 0

        def counted() -> pa.RecordBatch:
            found = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(part) for part in found], names=["hash", "count"])

        for batch in batches:
            for hashes, _ in text_hashes(utf8(batch.column(0))):
                waiting.append(hashes)
                size += len(hashes)
                if size >= TOKENS_COUNTED_AT_ONCE:
                    yield counted()
                    size = 0
        if waiting:
            yield counted()

    counts = documents.select(text).mapInArrow(count, "hash long, count long")
    return counts.groupBy("hash").agg(F.sum("count").alias("count"))


class FrequentWords:
    """Counts of at most half as many words as the table has places, looked up by hash.

    A place holds the most frequent of its words; the others are joined like the rare ones.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        places = 1 << int(2 * len(hashes)).bit_length()
        order = np.argsort(-counts, kind="stable")
        hashes, counts = hashes[order], counts[order]
        at, first = np.unique(hashes & (places - 1), return_index=True)
        self.keys, self.counts = np.zeros(places, np.int64), np.zeros(places, np.float32)
        self.keys[at], self.counts[at] = hashes[first], counts[first]

    def counts_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each hash's word, and whether the table holds that word."""
        at = hashes & (len(self.keys) - 1)
        held = self.keys[at] == hashes
        return np.where(held, self.counts[at], 0).astype(float), held


def _step(count: str = "count") -> Column:
    return F.floor(F.log2(count) * 8)


def least_step(terms: DataFrame, most: int) -> int:
    """From which step of counts on at most `most` words are as frequent; equally frequent ones all or none."""
    total, least = 0, 1 << 30
    for row in terms.groupBy(_step().alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > most:
            break
        least = row["step"]
    return least


def frequent_words(counts: DataFrame) -> FrequentWords:
    """The most frequent words, as many as fit."""
    rows = counts.where(_step() >= least_step(counts, FREQUENT_WORDS)).select("hash", "count").toArrow()
    return FrequentWords(rows["hash"].to_numpy(), rows["count"].to_numpy())


def score_texts(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text; only rows where `training` is true teach the model.

    Returns the key, `n_tokens` (words and one end), `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 by smoothed word counts) and `score` (log10 by the
    neural model). A null text counts as empty: it is its end alone.
    """
    spark = documents.sparkSession
    learned = documents.where(training)
    counts = keep(word_counts(learned, text), "words")
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    core = (F.col("hash") == END_HASH) | ((F.col("count") >= LEAST_COUNT) & (_step() >= least_step(counts, OWN_SYMBOLS)))
    own = counts.where(core).select("hash", "count").toArrow().sort_by("hash")
    hashes, own_counts = (own[name].to_numpy() for name in ("hash", "count"))
    if END_HASH not in hashes:
        hashes, own_counts = np.append(hashes, END_HASH), np.append(own_counts, 0)
    rare, kinds = np.zeros(1 << CLASS_BITS), np.zeros(1 << CLASS_BITS)
    by_class = F.shiftrightunsigned("hash", 64 - CLASS_BITS).cast("int").alias("class")
    for at, count, words in counts.where(~core).groupBy(by_class).agg(F.sum("count"), F.count("*")).collect():
        rare[at], kinds[at] = count, words
    vocabulary = Vocabulary(hashes, own_counts, rare)
    model = fit_word_model(learned, vocabulary, key, text)
    unseen = np.log10(0.1 / (rare + 0.1 * (kinds + 1)))  # of a word never seen, within its class

    def share(count: Column) -> Column:
        return F.log10((count + 0.1) / ((total or 0) + 0.1 * (distinct + 1)))

    # how much likelier than a word never seen a rarer word is within its class
    more = F.when(core, 0.0).otherwise(F.log10(F.col("count") * 10 + 1))
    terms = counts.select("hash", "count", share(F.col("count")).alias("base"), more.alias("own"))
    model = replace(model, squares=model.squares[:0])  # needed only to learn
    table = spark.sparkContext.broadcast((frequent_words(counts), vocabulary, model, unseen))
    least = math.log10((total or 0) + 0.1 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, vocabulary, model, unseen = table.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            start = 0
            for hashes, lengths in text_hashes(utf8(batch.column(1))):
                starts = np.cumsum(lengths) - lengths
                found, held = frequent.counts_of(hashes)
                symbols, own = vocabulary.symbols(hashes)
                logs = model.log_probabilities(vocabulary.contexts(symbols), symbols) / math.log(10)
                logs += np.where(own, 0, unseen[classes_of(hashes)] + np.log10(found * 10 + 1))
                rows = np.arange(row, row + len(lengths))
                row += len(lengths)
                others = np.flatnonzero(~held)
                none = np.zeros(len(others))
                columns = [
                    pa.concat_arrays([batch.column(0).slice(start, len(lengths)), pa.nulls(len(others), batch.column(0).type)]),
                    pa.array(np.concatenate([rows, np.repeat(rows, lengths)[others]])),
                    # a text's own row has a hash that no word has, so that these rows spread evenly
                    pa.array(np.concatenate([mixed(rows.astype(np.uint64)).view(np.int64), hashes[others]])),
                    pa.array(np.concatenate([lengths, none.astype(np.int64)])),
                    pa.array(np.concatenate([np.add.reduceat(held.astype(np.int64), starts), none.astype(np.int64)])),
                    pa.array(np.concatenate([np.add.reduceat(np.where(held, np.log10(found + 0.1) - least, 0), starts), none])),
                    pa.array(np.concatenate([np.add.reduceat(logs, starts), none])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "row", "hash", "n_tokens", "n_known", "b", "s"])
                start += len(lengths)

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = rows.mapInArrow(score, f"id {kind}, row long, hash long, n_tokens long, n_known long, b double, s double")
    word = F.col("n_tokens") == 0
    parts = parts.join(terms, "hash", "left").groupBy("row").agg(
        F.max("id").alias(key),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(word & (F.col("count") > 0), 1).otherwise(0)).alias("n_known"),
        F.lit(total or 0).cast("long").alias("train_tokens"),
        F.sum(F.col("b") + F.when(word, F.coalesce("base", share(F.lit(0)))).otherwise(0)).alias("base_score"),
        F.sum(F.col("s") + F.when(word, F.coalesce("own", F.lit(0.0))).otherwise(0)).alias("score"),
    )
    return parts.drop("row")


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document; a tenth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    scored = score_texts(documents, fold("doc_id", 10) != 0)
    return scored.select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
