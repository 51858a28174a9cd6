"""Readers for report tables stored as Parquet or comma-separated text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.sources.schemas import CRASHES_SCHEMA, SCHEMAS

# Other headers that exports use for the report id.
REPORT_IDS = ("incident_id", "unique_key")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet table ``name`` under ``root``.

    Known report tables are read with their declared schema (no inference);
    Spark matches Parquet columns by name and prunes unused ones at the scan.
    """
    schema = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    sep: str = ",",
    rename: Mapping[str, str] | None = None,
    multi_line: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Read comma-separated files with a header, every column as text, then cast by name.

    ``types`` maps column names (after ``rename``) to Spark SQL type names;
    values that do not convert become NULL instead of failing the job.
    Reading text first avoids the extra pass and the guesses of schema
    inference (a column of ``9:30`` values is never taken for a timestamp).
    A quote inside a quoted value is doubled, as spreadsheets write it.
    ``multi_line`` allows quoted values with line breaks (files are then
    read whole rather than split). ``null_value`` is the text that stands
    for NULL; by default an empty field is NULL, and so is a quoted empty one.
    """
    options = dict(header=True, sep=sep, inferSchema=False, mode="PERMISSIVE", multiLine=multi_line, escape='"')
    if null_value is not None:
        options["nullValue"] = null_value
    df = spark.read.options(**options).csv(path)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if types:
        missing = [c for c in types if c not in df.columns]
        if missing:
            raise ValueError(f"columns {missing} are not in the file header {df.columns}")
        df = df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
    return df


def read_report_export(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Collision reports from a raw CSV export, as a table with the columns of ``crashes``.

    Headers match without regard to case, and blanks count as underscores
    (``CRASH DATE`` is ``crash_date``). Columns that the export lacks are
    NULL, further ones are left out. An export without report ids is refused,
    as its repeated reports could not be told apart.
    """
    raw = read_csv(spark, path, multi_line=multi_line)
    headers = {"_".join(c.strip().lower().split()): c for c in raw.columns}
    for other in REPORT_IDS:
        if other in headers:
            headers.setdefault("collision_id", headers[other])
    if "collision_id" not in headers:
        raise ValueError(f"no report id among the headers {raw.columns}")
    return raw.select(
        *[
            (raw[f"`{headers[f.name]}`"].try_cast(f.dataType) if f.name in headers else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in CRASHES_SCHEMA
        ]
    )
