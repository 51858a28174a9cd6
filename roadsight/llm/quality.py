"""Text quality by compression: how much better a text compresses after good text than after bad.

Two zstandard dictionaries are built from labelled text. A whole text is compressed in
blocks with each; the difference of the two sizes per compressed byte, calibrated by a
logistic curve, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.words import fold, labelled_sample, utf8

BLOCK = 1024  # bytes; short enough for the dictionary to matter in every part of a long text
DICTIONARY = 32 * 1024


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float
    base_rate: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """From -1 to 1: above 0 if the text resembles good text more."""
    sizes = [0, 0]
    for block in blocks_of(text):
        sizes[0] += len(good.compress(block))
        sizes[1] += len(bad.compress(block))
    return (sizes[1] - sizes[0]) / max(1, sum(sizes))


def blocks_of(text: bytes) -> list[bytes]:
    """The whole text, cut into blocks."""
    return [text[start : start + BLOCK] for start in range(0, len(text), BLOCK)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, at most a quarter as long as the texts; empty if they are too few to train one."""
    samples = [block for text in texts for block in blocks_of(text)]
    try:
        size = min(DICTIONARY, sum(map(len, samples)) // 4)
        return zstandard.train_dictionary(size, samples, level=1).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Fit on about `rows` labelled documents: half of them fill the dictionaries, half calibrate.

    With too few examples of a class every text gets the base rate.
    """
    table = labelled_sample(documents, labels, "quality", rows).toArrow().sort_by("doc_id")
    table = table.take(np.random.default_rng(3).permutation(table.num_rows))
    texts, marks = utf8(table["text"].combine_chunks()), table["label"].to_numpy()
    base_rate = float((marks.sum() + 1) / (len(marks) + 2))
    good, bad = (_dictionary([t for t, m in zip(texts[::2], marks[::2], strict=True) if m == k and t]) for k in (1, 0))
    if not good or not bad:
        return QualityModel(b"", b"", 0.0, float(np.log(base_rate / (1 - base_rate))), base_rate)
    pair = _compressor(good), _compressor(bad)
    differences = np.array([size_difference(text, *pair) for text in texts[1::2]])
    weights = np.zeros(2)
    inputs, target = np.column_stack([differences * 10, np.ones(len(differences))]), marks[1::2]
    for _ in range(25):  # Newton steps with a small ridge
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(curve, inputs.T @ (chance - target) + 1e-2 * weights)
    return QualityModel(good, bad, float(weights[0] * 10), float(weights[1]), base_rate)


def quality_of(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a whole text is good; null and empty texts get the base rate."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = (_compressor(model.good), _compressor(model.bad)) if model.good else None
        for texts in columns:
            scores = []
            for body in utf8(texts):
                value = model.intercept + model.slope * size_difference(body, *pair) if pair and body else None
                scores.append(model.base_rate if value is None else 1 / (1 + np.exp(-np.clip(value, -30, 30))))
            yield pa.array(scores, pa.float64())

    return score(text)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
