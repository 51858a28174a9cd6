"""Toxicity scores by FTRL-proximal logistic regression over hashed words, word pairs and skip pairs.

Each coordinate has its own learning rate, and the L1 penalty leaves only a few
non-zero weights, which every task gets as two short arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.words import fold, labelled_sample, mixed, utf8, word_hashes, words_of

BITS = 20
START = -3.0  # the weight of every text before any example: few texts are toxic


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the weight that every text gets."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(text: bytes) -> np.ndarray:
    """Hashed features of a whole text, repeats included: words, neighbours, and pairs one word apart."""
    words = word_hashes(words_of(text))
    pairs = words[:-1] * np.uint64(0x1000193) + words[1:] + np.uint64(1 << 40)
    skips = words[:-2] * np.uint64(0x1000193) + words[2:] + np.uint64(1 << 41)
    return (mixed(np.concatenate([words, pairs, skips])) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_weights(
    examples: list[tuple[np.ndarray, int]],
    epochs: int = 3,
    rate: float = 1.0,
    l1: float = 6.0,
    l2: float = 1.0,
) -> ToxicityModel:
    """Learn from (distinct features, label 0 or 1) examples, one at a time in the given order."""
    size = 1 << BITS
    z, squares = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0  # the weight that every text gets
    z[size] = -START * (1 / rate + l2)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -pull / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for features, label in examples:
            at = np.append(features, size)
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * now
            squares[at] += slope**2
    final = weights(slice(None))
    found = np.flatnonzero(final[:size])
    return ToxicityModel(found.astype(np.int32), final[found].astype(np.float32), float(final[size]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 16_000) -> ToxicityModel:
    """Fit on about `rows` labelled documents; features are hashed in the tasks, not on the driver."""

    @F.arrow_udf("array<int>")
    def distinct_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([np.unique(text_features(text)) for text in utf8(texts)], pa.list_(pa.int32()))

    sample = labelled_sample(documents, labels, "toxic", rows)
    table = sample.select("doc_id", "label", distinct_features("text").alias("features")).toArrow().sort_by("doc_id")
    order = np.random.default_rng(5).permutation(table.num_rows)
    features = table["features"].combine_chunks()
    return fit_weights([(features[int(row)].values.to_numpy(), table["label"][int(row)].as_py()) for row in order])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a whole text is toxic; null and empty texts get the base rate."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.features] = model.weights
        for texts in columns:
            scores = []
            for body in utf8(texts):
                features = text_features(body)
                known = np.unique(features[weights[features] != 0])
                scores.append(1 / (1 + np.exp(-np.clip(model.bias + float(weights[known].sum()), -30, 30))))
            yield pa.array(scores, pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
