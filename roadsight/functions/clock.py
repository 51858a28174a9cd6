"""Clock-time text such as ``9:05`` or ``17:30:00``.

A clock is valid when the whole text is an hour 0-23 of one or two digits,
a colon, a minute 0-59 of one or two digits and optionally a colon and a
second 0-59 of one or two digits. Blanks or other characters anywhere make
it invalid. Invalid or NULL text yields NULL from every function here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; ``\z`` is the absolute end of input, so a trailing newline fails.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5]?[0-9])?\z"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_clock(col: Column | str) -> Column:
    """True when the text is a valid clock, false when not, NULL for NULL."""
    return _text(col).rlike(CLOCK_PATTERN)


def clock_hour(col: Column | str) -> Column:
    """Hour 0-23 of a valid clock text, else NULL."""
    c = _text(col)
    return F.when(c.rlike(CLOCK_PATTERN), F.substring_index(c, ":", 1).try_cast("int"))


def clock_minute(col: Column | str) -> Column:
    """Minute 0-59 of a valid clock text, else NULL."""
    c = _text(col)
    return F.when(c.rlike(CLOCK_PATTERN), F.substring_index(F.substring_index(c, ":", 2), ":", -1).try_cast("int"))


def clock_minute_of_day(col: Column | str) -> Column:
    """hour * 60 + minute of a valid clock text, else NULL; seconds are ignored."""
    return clock_hour(col) * 60 + clock_minute(col)


def fractional_hour(col: Column | str) -> Column:
    """hour + minute / 60 as a double, so ``9:30`` is 9.5; seconds are ignored."""
    return clock_hour(col).cast("double") + clock_minute(col).cast("double") / F.lit(60.0)
