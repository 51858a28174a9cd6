"""Packing of tokenised examples into sequences under several limits at once.

An example is an optional prompt, whose tokens bear no loss, and a text, whose tokens do.
Each sequence has limits on tokens, on segments and on loss-bearing tokens. It is filled
with the waiting piece whose needs have the largest dot product with what is left of the
limits; if none fits whole, one is cut.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED_AT_ONCE = 256
WAITING = 128  # pieces among which a sequence chooses, more if these don't fill it
#: The pieces of text that byte-level vocabularies of this kind encode one by one.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}+")


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def _byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a `tokenizers` file, once for each Python process.

    It gives the ids that `tokenizers` gives without special tokens added, several times faster.
    The names of special tokens in a text become those tokens.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    byte_of = _byte_characters()
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, known: tiktoken.Encoding) -> bytes:
    """The ids of a text as little-endian 32-bit numbers; null counts as empty."""
    if not text:
        return b""
    try:
        return known.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # white space too long for one search; its last character begins the next token, so cut there
        cuts = [0, *(found.end() - 1 for found in _LONG_BLANK.finditer(text) if found.end() < len(text)), len(text)]
        if len(cuts) == 2:
            raise
        return b"".join(token_ids(text[start:end], known) for start, end in zip(cuts, cuts[1:]))


class Packer:
    """Fills sequences from a stream of examples and keeps only the waiting pieces in memory."""

    def __init__(self, limits: Limits, first_sequence: int):
        self._limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._sequence = first_sequence
        self._pieces: list[tuple[object, int, bytes, int]] = []  # key, start, ids, total of the example
        self._needs = np.zeros((0, 3))
        self.packed: list[tuple[object, int, bytes, int, int, int]] = []

    def add(self, key: object, ids: bytes, free: int) -> None:
        """Take an example of which the first `free` tokens bear no loss."""
        total, longest = len(ids) // 4, int(self._limits[0])
        for start in range(0, total, longest):
            piece = ids[4 * start : 4 * (start + longest)]
            length = len(piece) // 4
            if length == longest <= self._limits[2] and self._limits[1] >= 1:  # a full sequence by itself
                self.packed.append((key, start, piece, total, self._sequence, 0))
                self._sequence += 1
                continue
            self._pieces.append((key, start, piece, total))
            self._needs = np.vstack([self._needs, [length, 1, length - min(length, max(0, free - start))]])
        while len(self._pieces) > WAITING and (
            self._needs[:, 0].sum() >= self._limits[0] or len(self._pieces) >= self._limits[1]
        ):
            self._fill()

    def finish(self) -> None:
        """Pack what still waits; the last sequences have powers of two as lengths and need no padding."""
        while self._pieces:
            self._fill()

    def _fill(self) -> None:
        left = self._limits.copy()
        waiting = self._needs[:, 0].sum()
        if waiting < left[0]:
            left[0] = 2 ** int(np.log2(waiting))
        taken = np.zeros(len(self._pieces), bool)
        offset = 0
        while left.min() >= 0 and left[0] and left[1]:
            worth = np.where(taken, -1, (self._needs / self._limits) @ (left / self._limits))
            fitting = np.where((self._needs <= left).all(axis=1), worth, -1)
            best = int(fitting.argmax())
            if fitting[best] < 0:
                best = int(worth.argmax())
                length, _, loss = self._needs[best]
                cut = int(min(left[0], length - loss + left[2]))
                if worth[best] < 0 or not 0 < cut < length:
                    break
                key, start, ids, total = self._pieces[best]
                self.packed.append((key, start, ids[: 4 * cut], total, self._sequence, offset))
                self._pieces[best] = (key, start + cut, ids[4 * cut :], total)
                used = np.array([cut, 1, max(0, cut - (length - loss))])
                self._needs[best] -= used * [1, 0, 1]
                left -= used
                offset += cut
                break
            key, start, ids, total = self._pieces[best]
            self.packed.append((key, start, ids, total, self._sequence, offset))
            taken[best] = True
            left -= self._needs[best]
            offset += len(ids) // 4
        self._pieces = [piece for piece, gone in zip(self._pieces, taken, strict=True) if not gone]
        self._needs = self._needs[~taken]
        self._sequence += 1


def pack(
    examples: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    limits: Limits = Limits(),
    end_id: int = 1,
) -> DataFrame:
    """Tokenise all examples and pack every token into exactly one sequence.

    Returns a row per piece: the key, `start` (tokens of its example before it), `ids`
    (little-endian 32-bit token ids), `length`, `doc_tokens` (of the whole example),
    `sequence_id` and `offset` (its place there). `end_id` closes every example; a null or
    empty one is that token alone. Each task packs what it reads, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.packed, strict=True)) or [[]] * 6
            packer.packed = []
            kinds = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        key_type = pa.null()
        for batch in batches:
            key_type = batch.column(0).type
            for one, asked, answered in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                first = token_ids(asked, known)
                packer.add(one, first + token_ids(answered, known) + end, len(first) // 4)
                if len(packer.packed) >= PACKED_AT_ONCE:
                    yield packed()
        packer.finish()
        if packer.packed:
            yield packed()

    asked = F.col(prompt) if prompt else F.lit(None).cast("string")
    rows = examples.select(F.col(key).alias("key"), asked.alias("prompt"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    pieces = rows.mapInArrow(
        run, f"key {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    length = (F.length("ids") / 4).cast("long").alias("length")
    return pieces.select(F.col("key").alias(key), "start", length, "ids", "doc_tokens", "sequence_id", "offset")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their token ids in place of the ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_sequences(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, by the vocabulary in $TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    return with_checksums(pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
