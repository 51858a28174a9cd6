"""Keep an intermediate table in memory for the queries that share it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block, then release it.

    Results that must outlive the block have to be materialised (written or
    collected as a small table) inside it. A lost cached block is recomputed
    from lineage, so losing an executor costs time, not correctness.
    """
    persisted = df.persist(level)
    try:
        yield persisted
    finally:
        persisted.unpersist()
