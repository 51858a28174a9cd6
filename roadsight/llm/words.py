"""Words of a text and their hashes, for operators that work on words inside Arrow batches.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
A-Z count as a-z. Texts are UTF-8 bytes, so that splitting needs no decoding.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FOLDED = bytes(
    code if code > 127 else ord(chr(code).lower()) if chr(code).isalnum() else 32 for code in range(256)
)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; null becomes empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, in order."""
    return text.translate(_FOLDED).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 32-bit hash of each word, as 64-bit numbers ready for mixing."""
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` words; a shorter text is one run, an empty one none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for offset in range(size):
        total = total * np.uint64(0x100000001B3) + hashes[offset : len(hashes) - size + 1 + offset]
    return mixed(total + np.uint64(size))


def fold(key: str, folds: int) -> Column:
    """Which of `folds` parts a row belongs to, by the CRC-32 of its key as text (null: part 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About `rows` labelled documents (doc_id, text, label), chosen by a hash of doc_id.

    Rows without a label or a key are left out; of repeated keys in `labels` one label counts.
    The sample of labels is as small as `rows` says, so it is sent to every task and
    the texts are filtered where they are read.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000))
    chosen = known.where(place < round(share * 1_000_000)).groupBy("doc_id").agg(F.max("label").alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
