"""Feed arrivals per day of arrival and change kind, counted as the feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.sources.sinks import write_table
from roadsight.sources.streams import stream_table
from roadsight.streaming.common import run_until_caught_up, stream_dirs

MAX_BYTES_PER_TRIGGER = 1_000_000_000


def daily_update_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct updates per one-day arrival window and change kind; late rows still count.

    Re-sent updates are dropped by streaming de-duplication on update_id;
    there is no watermark, so no window is ever closed against late rows.
    """
    table, checkpoint = stream_dirs(spark, source, "daily_update_counts")
    feed = stream_table(spark, source, "crash_updates", max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)
    counts = (
        feed.select("update_id", "change_kind", "received_at")
        .dropDuplicates(["update_id"])
        .groupBy(F.window("received_at", "1 day").alias("w"), "change_kind")
        .agg(F.count(F.lit(1)).alias("updates"))
        .select(F.col("w.start").alias("window_start"), "change_kind", "updates")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda batch, _epoch: write_table(batch, table))
    run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(table).orderBy("window_start", "change_kind")
