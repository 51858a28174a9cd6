"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, as a table with the columns of
`documents`, and the folder of the other tables. Its result is written before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.decontamination import leaked_questions
from roadsight.llm.language_id import UNKNOWN, fit_prototypes, language_of
from roadsight.llm.near_copies import near_copies
from roadsight.llm.packing import pack, with_checksums
from roadsight.llm.scratch import keep
from roadsight.llm.toxicity import fit_toxicity, toxicity_of


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or without a letter."""
    found = language_of(F.col("text"), fit_prototypes(docs))
    return docs.where(~found["language"].eqNullSafe(UNKNOWN))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_of(F.col("text"), model) < 0.5)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the least doc_id, of each group of near copies.

    Rows without a doc_id stay; rows that repeat one stay or go together.
    """
    others = near_copies(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, reworded ones included."""
    leaks = leaked_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return with_checksums(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_copies", one_of_near_copies),
    ("decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
