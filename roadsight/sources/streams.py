"""Streaming reads of report tables and the file-system checks that streaming sinks need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadsight.sources.readers import table_path
from roadsight.sources.schemas import SCHEMAS


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on its (cluster) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the version folders under ``root`` whose write committed (they hold ``_SUCCESS``)."""
    p, fs = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name))
    return sorted(out)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    max_bytes_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` with its declared schema.

    A table stored as a folder is watched as such; a table stored as one
    file is watched through its parent folder, filtered to that file name.
    New files are picked up as they arrive; progress lives in the query's
    checkpoint, not here. Every batch costs the same few hundred small tasks,
    so a limit on bytes, not files, keeps their number in proportion to the data.
    """
    schema = schema if schema is not None else SCHEMAS[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root)
