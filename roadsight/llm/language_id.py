"""Language identification by hyperdimensional profiles of letter trigrams.

Each letter has a random vector of +1 and -1. A trigram's vector binds those of its
letters by multiplication after shifting each by its place; a text's vector bundles
the vectors of its trigrams by addition. The prototype of a language bundles all its
training texts, and a text belongs to the language whose prototype has the largest cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.words import fold

SYMBOLS = 40  # a word's edge, a to z, and 13 classes of all other letters
DIMENSIONS = 512
UNKNOWN = "und"


@functools.cache
def _symbol_of_character() -> np.ndarray:
    table = np.zeros(0x110000, np.int32)
    for code in range(len(table)):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 13
    return table


@functools.cache
def _trigram_vectors() -> np.ndarray:
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    bound = first[:, None, None] * second[None, :, None] * letters[None, None]
    return bound.reshape(-1, DIMENSIONS)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter trigrams of a text and how often each occurs; none without letters."""
    symbols = _symbol_of_character()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]
    if not symbols.any():
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    symbols = np.append(symbols, 0) if len(symbols) < 3 else symbols
    grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return np.unique(grams, return_counts=True)


def text_vector(text: str) -> np.ndarray | None:
    """The bundled vector of a text at length 1; None for a text without letters."""
    grams, counts = trigram_counts(text)
    if not len(grams):
        return None
    vector = np.sqrt(counts, dtype=np.float32) @ _trigram_vectors()[grams].astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def fit_prototypes(documents: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language from all given texts; rows without text or language don't count.

    Each task first adds up its texts, so that what is shuffled and gathered has at most
    one number per language and trigram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams, counts = trigram_counts(body)
                if len(grams):
                    total = totals.setdefault(name, np.zeros(SYMBOLS**3))
                    total[grams] += counts / counts.sum()
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(total[found])],
                names=["language", "gram", "weight"],
            )

    known = documents.select(F.col(language).alias("l"), F.col(text).alias("t")).where("l is not null and t is not null")
    totals = known.mapInArrow(count, "language string, gram int, weight double")
    table = totals.groupBy("language", "gram").agg(F.sum("weight").alias("weight")).toArrow()
    names = np.array(table["language"].to_pylist(), object)
    grams, weights = table["gram"].to_numpy(), table["weight"].to_numpy()
    prototypes = {}
    for name in sorted(set(names)):
        own = names == name
        vector = np.sqrt(weights[own]) @ _trigram_vectors()[grams[own]]
        prototypes[name] = (vector / max(float(np.linalg.norm(vector)), 1e-9)).astype(np.float32)
    return prototypes


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of `language` and `score` (cosine, 0 to 1) for each whole text.

    Null texts and texts without a letter get `und` and 0, others null and 0 when there is no prototype;
    of equally near languages the first in alphabetical order wins.
    """
    names = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if names else None

    @F.arrow_udf("language string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            found, scores = [], []
            for body in texts.to_pylist():
                vector = text_vector(body) if body else None
                cosines = matrix @ vector if vector is not None and names else None
                best = int(cosines.argmax()) if cosines is not None else None
                found.append(UNKNOWN if vector is None else None if best is None else names[best])
                scores.append(0.0 if best is None else min(1.0, max(0.0, float(cosines[best]))))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return predict(text)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    found = language_of(F.col("text"), fit_prototypes(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )
