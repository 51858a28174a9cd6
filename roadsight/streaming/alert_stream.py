"""Watch arriving reports for streets where several people-hurting collisions happen within days."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.functions import bare_name
from roadsight.plans import study
from roadsight.sources.batches import read_batches, write_batch
from roadsight.sources.cache import cached
from roadsight.sources.streams import stream_table
from roadsight.streaming.common import run_until_caught_up, stream_dirs

MAX_BYTES_PER_TRIGGER = 1_000_000_000
STREET = ["borough", "street"]
STREET_DAYS = "borough string, street string, day date, collisions bigint"
ALERTS = "borough string, street string, first_day date, last_day date, collisions bigint, batch bigint"


def injuries_by_street(spark: SparkSession, source: str, config: study.StudyConfig = study.DEFAULT) -> DataFrame:
    """Streaming clean reports of every year with someone hurt on a named street, each once."""
    config = replace(study.every_year(config), columns=config.columns | {"on_street_name": "on_street_name"})
    arriving = stream_table(spark, source, "crashes", max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)
    rows = study.clean_copies(study.load_inputs(spark, source, arriving), config)
    rows = rows.where(F.col("severity_level") != config.negative_level).withColumn("street", bare_name("on_street_name"))
    return rows.where(F.col("street") != "").select("collision_id", *STREET, F.col("crash_date").alias("day")).dropDuplicates(["collision_id"])


def _summed(street_days: DataFrame) -> DataFrame:
    return street_days.groupBy(*STREET, "day").agg(F.sum("collisions").alias("collisions"))


def alerts_of(street_days: DataFrame, collisions: int, days: int) -> DataFrame:
    """Unbroken runs of days that, with the days before them, hold at least so many of a street's collisions.

    ``street_days`` has one row per street and day with collisions. An alert counts the collisions from
    the first day that its own first day looks back to, until its last day.
    """
    # a collision counts on its own day and on those after it
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    seen = street_days.select(*STREET, "day", "collisions", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    own = F.sum(F.when(F.col("ahead") == 0, F.col("collisions")).otherwise(0))
    seen = seen.groupBy(*STREET, "day").agg(F.sum("collisions").alias("recent"), own.alias("own"))
    on_alert = seen.where(F.col("recent") >= collisions)
    # within a run, day and row number grow together
    number = F.row_number().over(Window.partitionBy(*STREET).orderBy("day"))
    runs = on_alert.withColumn("run", F.date_sub("day", number)).groupBy(*STREET, "run")
    first = F.min_by(F.col("recent") - F.col("own"), "day")
    return runs.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), (first + F.sum("own")).alias("collisions")
    ).drop("run")


def _newest(alerts: DataFrame) -> DataFrame:
    """The alerts of every street as of the last batch that changed it."""
    last = F.max("batch").over(Window.partitionBy(*STREET))
    return alerts.withColumn("last", last).where(F.col("batch") == F.col("last")).drop("last")


def write_alerts(batch: DataFrame, table: str, epoch: int, collisions: int, days: int) -> None:
    """Add a batch's reports to the daily counts and renew the alerts of the streets that it names."""
    counts = f"{table}/street_days"
    with cached(batch.groupBy(*STREET, "day").agg(F.count(F.lit(1)).alias("collisions"))) as new:
        write_batch(new, counts, epoch, _summed)
        touched = read_batches(batch.sparkSession, counts, STREET_DAYS).join(new.select(*STREET).distinct(), STREET, "left_semi")
        alerts = alerts_of(_summed(touched), collisions, days).withColumn("batch", F.lit(epoch).cast("bigint"))
        write_batch(alerts, f"{table}/alerts", epoch, _newest)


def street_alerts(spark: SparkSession, source: str, collisions: int = 3, days: int = 7) -> DataFrame:
    """Streets with at least so many injury collisions within so many days, with each alert's first and last day.

    A street is on alert on every day that, with the days before it, holds enough of its collisions.
    Reports count however late they arrive: a batch renews all alerts of the streets that it names.
    Streets of equal name in different boroughs are different streets.
    """
    table, checkpoint = stream_dirs(spark, source, f"street_alerts_{collisions}_{days}")
    writer = injuries_by_street(spark, source).writeStream.foreachBatch(
        lambda batch, epoch: write_alerts(batch, table, epoch, collisions, days)
    )
    run_until_caught_up(writer, checkpoint)
    return _newest(read_batches(spark, f"{table}/alerts", ALERTS)).drop("batch")
