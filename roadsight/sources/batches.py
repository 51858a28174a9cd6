"""Tables that a stream extends by one folder per micro-batch.

Every eighth batch also takes in the seven folders before it, every 64th the
seven such folders before that, and so on. A reader therefore opens few folders
however long the stream has run, and a row is rewritten once per level.
A replayed batch replaces its own folder and no other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadsight.sources.sinks import write_table
from roadsight.sources.streams import committed_versions

FOLDERS_JOINED = 8


def _batches_in(epoch: int) -> int:
    """How many batches, up to its own, the folder of batch ``epoch`` holds."""
    held = 1
    while (epoch + 1) % (held * FOLDERS_JOINED) == 0:
        held *= FOLDERS_JOINED
    return held


def folders_between(first: int, last: int) -> list[int]:
    """The folders that together hold the batches ``first`` to ``last``, newest first."""
    folders = []
    while last >= first:
        folders.append(last)
        last -= _batches_in(last)
    return folders


def write_batch(rows: DataFrame, table: str, epoch: int, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add the rows of batch ``epoch`` to ``table``.

    ``merge`` brings rows of several batches together, for example as sums; it must give
    the same result when it is applied to its own results.
    """
    earlier = folders_between(epoch + 1 - _batches_in(epoch), epoch - 1)
    if earlier:
        rows = rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*[f"{table}/{folder}" for folder in earlier]))
    write_table(merge(rows), f"{table}/{epoch}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the batches written so far; those of different folders are not merged yet."""
    written = committed_versions(spark, table)
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders_between(0, written[-1])])
