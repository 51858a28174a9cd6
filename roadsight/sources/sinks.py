"""Writers that leave exactly one copy of a table, even when a run is repeated.

Every write replaces the named table folder through Spark's commit protocol:
task output is staged and only a committed job becomes visible. The old copy
goes before the new one is complete: after a stopped run the table is missing
until the next run, which leaves one complete copy. The
folders are those of tables this library writes; it never deletes files
by itself.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, models and streaming state.

    It is the session setting ``roadsight.workspace`` when given, else the
    cluster's ``spark.checkpoint.dir``; without either, the SparkContext
    checkpoint folder, and failing that the SQL warehouse folder.
    """
    root = spark.conf.get("roadsight.workspace", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def input_tag(source: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = source if "://" in source else os.path.abspath(source)
    return hashlib.sha1(norm.rstrip("/").encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """``<workspace>/roadsight/<input tag>/<parts...>`` for outputs derived from ``source``."""
    return "/".join([workspace_dir(spark), "roadsight", input_tag(source), *parts])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as the Parquet table at ``path``, replacing any earlier copy.

    With ``partition_by`` the table has a folder per value; folders of values
    that ``df`` no longer has go as well.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.save(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, which has no lineage to cut."""
    write_table(df, path, partition_by)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the workspace, with its lineage cut."""
    return write_and_read(df, f"{workspace_dir(df.sparkSession)}/roadsight/steps/{uuid.uuid4().hex}")
