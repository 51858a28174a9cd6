"""Apply the amendment feed as a stream of upserts and deletes to the current reports table.

A batch writes only its own winning changes, so its cost follows the batch and
not the table. Reading merges the changes into the reports, and each run ends by
writing the merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators.merge import latest_changes
from roadsight.plans.amendments import WIN_ORDER, merge_feed
from roadsight.sources.batches import read_batches, write_batch
from roadsight.sources.readers import read_table
from roadsight.sources.schemas import CRASH_UPDATES_SCHEMA
from roadsight.sources.sinks import output_dir, write_and_read
from roadsight.sources.streams import stream_table
from roadsight.streaming.common import run_until_caught_up, stream_dirs

MAX_BYTES_PER_TRIGGER = 1_000_000_000


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change of every report, deletes included."""
    values = [c for c in CRASH_UPDATES_SCHEMA.fieldNames() if c != "collision_id"]
    return latest_changes(changes, "collision_id", values, WIN_ORDER)


def write_changes(batch: DataFrame, table: str, epoch: int) -> None:
    """Add a batch's upserts and deletes to the table; a replayed batch replaces its own folder."""
    write_batch(winning_changes(batch), table, epoch, winning_changes)


def current_view(crashes: DataFrame, table: str) -> DataFrame:
    """The reports after all committed changes.

    Deletes stay among the changes, so an older amendment arriving
    later cannot bring a report back.
    """
    return merge_feed(crashes, read_batches(crashes.sparkSession, table, CRASH_UPDATES_SCHEMA))


def streaming_current_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Upsert and delete each micro-batch of the feed into the current reports; write and return their table.

    Restarts neither lose nor repeat updates, and readers only see committed batches.
    """
    table, checkpoint = stream_dirs(spark, source, "current_reports")
    feed = stream_table(spark, source, "crash_updates", max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)
    writer = feed.writeStream.foreachBatch(lambda batch, epoch: write_changes(batch, table, epoch))
    run_until_caught_up(writer, checkpoint)
    current = current_view(read_table(spark, source, "crashes"), table)
    return write_and_read(current, output_dir(spark, source, "streams", "current_reports", "current"))
