"""The collision study and the jobs around it, each a function ``(spark, source) -> DataFrame``.

``source`` is a folder holding the report tables as ``<name>.parquet``.
Reference SQL for DuckDB sits beside the jobs as ``<name>.sql``; see
``roadsight.plans.reference``.
"""
