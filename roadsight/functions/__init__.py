"""Column expressions for parsing, recoding and grading incident records.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from built-in Spark SQL functions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from roadsight.functions.clock import (
    CLOCK_PATTERN,
    clock_hour,
    clock_minute,
    clock_minute_of_day,
    fractional_hour,
    is_valid_clock,
)
from roadsight.functions.dates import DATE_PATTERN, parse_date, date_part
from roadsight.functions.grading import binary_label, severity_level
from roadsight.functions.recode import bare_name, bin_ranges, recode_patterns, rule_order_of

__all__ = [
    "CLOCK_PATTERN",
    "DATE_PATTERN",
    "bare_name",
    "bin_ranges",
    "binary_label",
    "clock_hour",
    "clock_minute",
    "clock_minute_of_day",
    "date_part",
    "fractional_hour",
    "is_valid_clock",
    "parse_date",
    "recode_patterns",
    "rule_order_of",
    "severity_level",
]
