"""Publish the feed's arrivals per hour once, and set updates aside that come too late for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.sources.batches import read_batches, write_batch
from roadsight.sources.cache import cached
from roadsight.sources.schemas import CRASH_UPDATES_SCHEMA
from roadsight.sources.sinks import write_table
from roadsight.sources.streams import committed_versions, stream_table
from roadsight.streaming.common import run_until_caught_up, stream_dirs

MAX_FILES_PER_TRIGGER = 16
HOURS = "hour_start timestamp_ntz, on_time bigint, latest timestamp_ntz"


def _open_hours(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The hours still open after the last batch, or after the last one before batch ``before``."""
    written = [epoch for epoch in committed_versions(spark, f"{table}/open") if before is None or epoch < before]
    return spark.read.schema(HOURS).parquet(f"{table}/open/{written[-1]}") if written else spark.createDataFrame([], HOURS)


def write_arrivals(batch: DataFrame, table: str, epoch: int, wait_hours: int) -> None:
    """Count a batch's updates into their hours, publish the hours that it closes and keep late updates.

    All that a batch needs of the earlier ones is the table of open hours. The hour of the newest
    update is always among them, so its ``latest`` tells how far the feed has been read.
    """
    spark = batch.sparkSession
    before = _open_hours(spark, table, epoch)

    def closed_after(hours: DataFrame) -> Column:
        newest = hours.agg(F.max("latest").cast("string")).first()[0]
        closes = F.col("hour_start") + F.expr(f"INTERVAL {wait_hours + 1} HOURS")
        return F.coalesce(closes <= F.lit(newest).cast("timestamp_ntz"), F.lit(False))

    with cached(batch.withColumn("hour_start", F.window("received_at", "1 hour")["start"])) as updates:
        late = closed_after(before)
        write_batch(updates.where(late), f"{table}/late", epoch)
        new = updates.where(~late).groupBy("hour_start").agg(F.count(F.lit(1)).alias("on_time"), F.max("received_at").alias("latest"))
        both = before.unionByName(new).groupBy("hour_start").agg(F.sum("on_time").alias("on_time"), F.max("latest").alias("latest"))
        with cached(both) as hours:
            closed = closed_after(hours)
            write_batch(hours.where(closed), f"{table}/published", epoch)
            write_table(hours.where(~closed), f"{table}/open/{epoch}")


def hourly_arrivals(spark: SparkSession, source: str, wait_hours: int = 24) -> DataFrame:
    """Different updates per hour of arrival: those in the hour's published figure and those too late for it.

    An hour is closed, and its figure published, once an update received ``wait_hours`` after its end
    has been read; updates of the hour that are read in later batches are late and go to a table of
    their own. Hours that are still open when the feed ends are returned with all their updates. They
    stay open in the saved state, so a feed that goes on after a stop makes none of its updates late.
    """
    table, checkpoint = stream_dirs(spark, source, f"hourly_arrivals_{wait_hours}")
    feed = stream_table(spark, source, "crash_updates", max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    writer = feed.dropDuplicates(["update_id"]).writeStream.foreachBatch(
        lambda batch, epoch: write_arrivals(batch, table, epoch, wait_hours)
    )
    run_until_caught_up(writer, checkpoint)
    late_schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in CRASH_UPDATES_SCHEMA)
    late = read_batches(spark, f"{table}/late", f"{late_schema}, hour_start timestamp_ntz")
    on_time = read_batches(spark, f"{table}/published", HOURS).unionByName(_open_hours(spark, table))
    parts = on_time.select("hour_start", "on_time", F.lit(0).cast("bigint").alias("late")).unionByName(
        late.groupBy("hour_start").agg(F.lit(0).cast("bigint").alias("on_time"), F.count(F.lit(1)).alias("late"))
    )
    hours = parts.groupBy("hour_start").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
    return hours.select("hour_start", (F.col("on_time") + F.col("late")).alias("updates"), "on_time", "late")
