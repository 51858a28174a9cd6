"""Shared pieces of the streaming jobs: where their state lives and how they are run."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadsight.sources.sinks import output_dir


def stream_dirs(spark: SparkSession, source: str, job: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of streaming job ``job`` over ``source``, in the workspace."""
    base = output_dir(spark, source, "streams", job)
    return f"{base}/table", f"{base}/checkpoint"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a stream over everything available now, then stop; a later run resumes from ``checkpoint``.

    ``availableNow`` still splits the backlog into micro-batches (by the
    source's per-trigger limits), each committed to the checkpoint before
    the next starts, so a stop at any point loses and repeats nothing.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
