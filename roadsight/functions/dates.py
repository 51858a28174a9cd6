"""Month/day/year date text such as ``1/29/2022`` or ``03/07/2022``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month and day, four-digit year, nothing else.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_date(col: Column | str, fmt: str = "M/d/yyyy", pattern: str | None = DATE_PATTERN) -> Column:
    """Parse date text to a ``DateType`` value, or NULL when it is not a real day.

    The text must match ``pattern`` as a whole (when given) and parse with
    ``fmt``; ISO dates, two-digit years, impossible days such as ``2/30/2022``
    and trailing text all give NULL, whatever the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    if (fmt, pattern) == ("M/d/yyyy", DATE_PATTERN):
        # Year first, the text casts to a date, which takes a small part of the time of a date format.
        month_day = F.replace(F.substring_index(c, "/", 2), F.lit("/"), F.lit("-"))
        parsed = F.concat(F.substring_index(c, "/", -1), F.lit("-"), month_day).try_cast("date")
    else:
        parsed = F.try_to_date(c, fmt)
    return parsed if pattern is None else F.when(c.rlike(pattern), parsed)


def date_part(col: Column | str, part: str) -> Column:
    """Calendar ``year``, ``month`` or ``day`` of a date column as an int."""
    c = F.col(col) if isinstance(col, str) else col
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    if part not in parts:
        raise ValueError(f"unknown date part {part!r}; expected one of {sorted(parts)}")
    return parts[part](c)
