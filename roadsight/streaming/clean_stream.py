"""Maintain the clean study table while report files keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.plans import study
from roadsight.sources.streams import stream_table
from roadsight.streaming.common import run_until_caught_up, stream_dirs

MAX_BYTES_PER_TRIGGER = 1_000_000_000


def clean_rows_stream(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Streaming clean rows of the study year, one per collision_id however late a copy arrives.

    Parsing, the year filter, bins and the completeness rule are per-row,
    so they run before the de-duplication, whose streaming state then
    holds only the ids of clean rows. The ids are kept without a
    watermark, because a repeat may arrive arbitrarily late; with a large
    backlog use the RocksDB state store provider.
    """
    arriving = stream_table(spark, source, "crashes", max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)
    inputs = study.load_inputs(spark, source, arriving)
    rows = study.filter_year(study.dated(inputs.crashes, config), "crash_date", config.year)
    clean = study.completed(study.with_bins(rows, inputs, config), config).select(*study.CLEAN_COLUMNS)
    return clean.dropDuplicates(["collision_id"])


def streaming_clean_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Append newly arrived clean rows to the clean table and return the table.

    The file sink and the checkpoint commit each micro-batch exactly once,
    so a restart after a stop neither loses nor repeats rows.
    """
    table, checkpoint = stream_dirs(spark, source, "clean_incidents")
    writer = clean_rows_stream(spark, source).writeStream.format("parquet").option("path", table).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(table).select(*study.CLEAN_COLUMNS)
