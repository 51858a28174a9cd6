"""Declared schemas of the collision report tables.

Reports are read with these schemas rather than inferred, so a text column
such as the clock time is never guessed to be a timestamp and a wider file
cannot shift columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one report record, in export order; shared by reports and updates.
RECORD_FIELDS = [
    T.StructField("crash_date", T.StringType()),
    T.StructField("crash_time", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("on_street_name", T.StringType()),
    T.StructField("cross_street_name", T.StringType()),
    T.StructField("off_street_name", T.StringType()),
    T.StructField("number_of_persons_injured", T.IntegerType()),
    T.StructField("number_of_persons_killed", T.IntegerType()),
    T.StructField("number_of_pedestrians_injured", T.IntegerType()),
    T.StructField("number_of_pedestrians_killed", T.IntegerType()),
    T.StructField("number_of_cyclist_injured", T.IntegerType()),
    T.StructField("number_of_cyclist_killed", T.IntegerType()),
    T.StructField("number_of_motorist_injured", T.IntegerType()),
    T.StructField("number_of_motorist_killed", T.IntegerType()),
    T.StructField("contributing_factor_vehicle_1", T.StringType()),
    T.StructField("contributing_factor_vehicle_2", T.StringType()),
    T.StructField("contributing_factor_vehicle_3", T.StringType()),
    T.StructField("vehicle_type_code_1", T.StringType()),
    T.StructField("vehicle_type_code_2", T.StringType()),
    T.StructField("vehicle_type_code_3", T.StringType()),
]
RECORD_COLUMNS = [f.name for f in RECORD_FIELDS]

CRASHES_SCHEMA = T.StructType([T.StructField("collision_id", T.LongType())] + RECORD_FIELDS)

CRASH_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("collision_id", T.LongType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + RECORD_FIELDS
)

FACTOR_GROUPS_SCHEMA = T.StructType(
    [T.StructField("factor", T.StringType()), T.StructField("factor_group", T.StringType())]
)

VEHICLE_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("vehicle_group", T.StringType()),
    ]
)

SCHEMAS = {
    "crashes": CRASHES_SCHEMA,
    "crash_updates": CRASH_UPDATES_SCHEMA,
    "factor_groups": FACTOR_GROUPS_SCHEMA,
    "vehicle_rules": VEHICLE_RULES_SCHEMA,
}
