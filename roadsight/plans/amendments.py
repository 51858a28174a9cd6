"""The amendment feed: current reports, the study rebuilt on them, and audits of the feed.

Per report the update with the latest ``received_at`` wins, ties going to
the larger ``update_id``; ``retract`` removes the report, ``amend`` and
``new`` replace every record column. Re-sent updates are exact copies and
never change the winner, so applying the feed twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.functions import clock_hour, clock_minute, parse_date
from roadsight.functions.grading import SEVERITY_LEVELS
from roadsight.operators.cleaning import one_per_key
from roadsight.operators.merge import latest_versions
from roadsight.operators.profiling import count_order, value_counts
from roadsight.plans import study
from roadsight.sources.readers import read_table
from roadsight.sources.schemas import RECORD_COLUMNS
from roadsight.sources.sinks import materialized, output_dir, write_and_read

DELETE_KINDS = ("retract",)
WIN_ORDER = ("received_at", "update_id")


def merge_feed(crashes: DataFrame, updates: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Current version of every report: ``collision_id``, the given record columns and ``last_update_id``."""
    merged = latest_versions(
        crashes,
        updates,
        key="collision_id",
        columns=columns,
        order=WIN_ORDER,
        kind="change_kind",
        delete_kinds=DELETE_KINDS,
        change_id="update_id",
    )
    return merged.withColumnRenamed("update_id", "last_update_id")


def current_reports(spark: SparkSession, source: str, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """The merged current reports of ``source`` with the given record columns, lazily."""
    return merge_feed(read_table(spark, source, "crashes"), read_table(spark, source, "crash_updates"), columns)


def current_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Merge the feed into the reports and write the current reports table."""
    return write_and_read(current_reports(spark, source), output_dir(spark, source, "current_crashes"))


def current_inputs(spark: SparkSession, source: str) -> study.StudyInputs:
    """The study's tables with the current reports, of which only the study's columns are merged."""
    columns = [c for c in study.DEFAULT.columns if c != "collision_id"]
    return study.load_inputs(spark, source, current_reports(spark, source, columns))


def current_clean_incidents(spark: SparkSession, source: str) -> DataFrame:
    """The clean study table rebuilt from the current reports, written as the refreshed table."""
    return write_and_read(study.clean(current_inputs(spark, source)), output_dir(spark, source, "current_clean_incidents"))


def current_severity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Severity grade counts of the clean table after all amendments."""
    grades = study.clean_values(current_inputs(spark, source), ["severity_level"])
    return value_counts(grades, "severity_level").orderBy(*count_order(["severity_level"]))


def severity_changes(spark: SparkSession, source: str) -> DataFrame:
    """How amendments move reports between severity grades, into or out of the clean table."""
    before, after = (
        study.clean_values(inputs, ["severity_level"]).withColumnRenamed("severity_level", name)
        for inputs, name in ((study.load_inputs(spark, source), "before"), (current_inputs(spark, source), "after"))
    )
    pairs = before.join(after, "collision_id", "full").select(
        F.coalesce("before", F.lit("absent")).alias("before"), F.coalesce("after", F.lit("absent")).alias("after")
    )
    return pairs.groupBy("before", "after").agg(F.count(F.lit(1)).alias("reports")).orderBy("before", "after")


def distinct_updates(updates: DataFrame, cols: list[str]) -> DataFrame:
    """One row per update_id, for a feed whose rows with equal update_id are exact copies."""
    return one_per_key(updates.select("update_id", *[c for c in cols if c != "update_id"]), "update_id", exact_copies=True)


def update_history(spark: SparkSession, source: str) -> DataFrame:
    """Per report: distinct updates, first and last arrival, the winning change and whether it retracts."""
    updates = distinct_updates(read_table(spark, source, "crash_updates"), ["collision_id", "change_kind", "received_at"])
    final = F.max_by(F.col("change_kind"), F.struct(*[F.col(c) for c in WIN_ORDER]))
    return (
        updates.groupBy("collision_id")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            final.alias("final_kind"),
        )
        .withColumn("retracted", F.col("final_kind").isin(*DELETE_KINDS))
    )


# Lateness bands by whole days of 24 hours: (label, lowest day, first day past the band).
LATENESS_BANDS = (
    ("under 1 day", 0, 1),
    ("1 to 7 days", 1, 8),
    ("8 to 30 days", 8, 31),
    ("31 to 365 days", 31, 366),
)


def update_lateness(spark: SparkSession, source: str) -> DataFrame:
    """How long after the crash amendments and new reports arrive, by kind and lateness band."""
    updates = distinct_updates(
        read_table(spark, source, "crash_updates"), ["change_kind", "received_at", "crash_date", "crash_time"]
    ).where(F.col("change_kind").isin("amend", "new"))
    day = parse_date("crash_date")
    moment = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), clock_hour("crash_time"), clock_minute("crash_time"), F.lit(0)
    )
    timed = updates.select("change_kind", F.timestamp_diff("SECOND", moment, F.col("received_at")).alias("late"), (F.col("received_at") < moment).alias("before"))
    timed = timed.where(F.col("late").isNotNull())
    days = F.floor(F.col("late") / F.lit(86400))
    band = F.when(F.col("before"), F.lit("before crash"))
    for label, lo, hi in LATENESS_BANDS:
        band = band.when((days >= lo) & (days < hi), F.lit(label))
    band = band.otherwise(F.lit("over 365 days"))
    return (
        timed.groupBy("change_kind", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("updates"))
        .orderBy("change_kind", "band")
    )


def report_versions(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the history of every report, from its export through each amendment to its retraction."""
    states = report_states(read_table(spark, source, "crashes"), read_table(spark, source, "crash_updates"))
    return write_and_read(states, output_dir(spark, source, "report_versions"))


def report_states(crashes: DataFrame, updates: DataFrame) -> DataFrame:
    """All states of every report, numbered.

    One row per state with the time it held, and in `changed` the columns that differ from the
    state before. All states of a report are shuffled and sorted once; repeated ones are then neighbours,
    of which the first counts.
    """
    exported = crashes.select(
        "collision_id",
        F.lit(None).cast(updates.schema["update_id"].dataType).alias("update_id"),
        F.lit("export").alias("change_kind"),
        F.lit(None).cast(updates.schema["received_at"].dataType).alias("valid_from"),
        *RECORD_COLUMNS,
    )
    updates = updates.withColumnRenamed("received_at", "valid_from").select(*exported.columns)
    order = [F.asc_nulls_first("valid_from"), F.asc("update_id")]
    copies = Window.partitionBy("collision_id").orderBy(*order, "change_kind", *RECORD_COLUMNS)
    states = exported.union(updates).withColumns({"place": F.row_number().over(copies), "first": F.rank().over(copies)})
    states = states.where(F.col("place") == F.col("first")).drop("place", "first")
    history = Window.partitionBy("collision_id").orderBy(*order)
    states = states.withColumns(
        {
            "version": F.row_number().over(history),
            "valid_to": F.lead("valid_from").over(history),
            "before": F.lag(F.struct(*RECORD_COLUMNS)).over(history),
        }
    )
    differing = [F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in RECORD_COLUMNS]
    return states.select(
        "collision_id", "version", "update_id", "change_kind", "valid_from", "valid_to",
        (F.col("valid_to").isNull() & ~F.col("change_kind").isin(*DELETE_KINDS)).alias("is_current"),
        F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing))).alias("changed"),
        *RECORD_COLUMNS,
    )


def severity_as_known(spark: SparkSession, source: str) -> DataFrame:
    """Severity counts of the clean table as they stood at the end of every day on which updates arrived.

    Each state of a report counts from the day it became known to the day before the next one. Only
    these changes are summed, day by day, so that no past table is built again. `report_versions`
    has every state within a day; here the last one of a day is enough.
    """
    key, received = "collision_id", F.to_date("received_at")
    columns = [c for c in study.DEFAULT.columns if c != key]
    updates = read_table(spark, source, "crash_updates").withColumn("known_from", received)
    last = F.max_by(F.struct(*columns, "change_kind"), F.struct(*WIN_ORDER)).alias("state")
    daily = updates.groupBy(key, "known_from").agg(last)
    following = F.lead("known_from").over(Window.partitionBy(key).orderBy("known_from"))
    daily = materialized(daily.select(key, "known_from", following.alias("known_to"), "state.*"))

    config = replace(study.DEFAULT, columns=study.DEFAULT.columns | {"known_from": "known_from", "known_to": "known_to"})
    changed = daily.where(~F.col("change_kind").isin(*DELETE_KINDS))
    changed = study.clean_copies(study.load_inputs(spark, source, changed), config)
    exported = study.clean_values(study.load_inputs(spark, source), ["severity_level"])
    first = daily.groupBy(key).agg(F.min("known_from").alias("known_to"))
    exported = exported.join(first, key, "left").withColumn("known_from", F.lit(None).cast("date"))
    names = ["severity_level", "known_from", "known_to"]
    states = changed.select(*names).union(exported.select(*names))

    begins = F.struct(F.col("known_from").alias("day"), F.lit(1).alias("change"))
    ends = F.when(F.col("known_to").isNotNull(), F.struct(F.col("known_to").alias("day"), F.lit(-1).alias("change")))
    changes = states.select("severity_level", F.inline(F.array_compact(F.array(begins, ends))))
    changes = changes.groupBy("day", "severity_level").agg(F.sum("change").alias("change"))
    # a few rows for each day: every grade on every day of the feed, after the exported reports (no day)
    days = daily.select(F.col("known_from").alias("day")).distinct()
    grades = days.select("day", F.explode(F.array(*[F.lit(grade) for grade in SEVERITY_LEVELS])).alias("severity_level"), F.lit(0).alias("change"))
    so_far = Window.partitionBy("severity_level").orderBy(F.asc_nulls_first("day"))
    totals = changes.union(grades).groupBy("day", "severity_level").agg(F.sum("change").alias("change"))
    totals = totals.withColumn("count", F.sum("change").over(so_far))
    return totals.where(F.col("day").isNotNull() & (F.col("count") > 0)).select("day", "severity_level", "count")
