"""Running counts of clean collisions by borough and severity while reports stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.sources.sinks import write_table
from roadsight.streaming.clean_stream import clean_rows_stream
from roadsight.streaming.common import run_until_caught_up, stream_dirs


def streaming_severity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Keep per (borough, severity_level) the number of clean reports seen; return the counts table.

    The counts are streaming aggregation state (one row per group); after
    each micro-batch the complete counts replace the counts table, so the
    table always reflects a committed batch and a restart resumes from the
    saved state.
    """
    table, checkpoint = stream_dirs(spark, source, "severity_counts")
    counts = clean_rows_stream(spark, source).groupBy("borough", "severity_level").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda batch, _epoch: write_table(batch, table))
    run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(table).orderBy(F.col("count").desc(), "borough", "severity_level")
