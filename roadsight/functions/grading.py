"""Severity grade and binary injury label of an incident."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIOUS = "serious crash"
MODERATE = "moderate crash"
NO_INJURY = "no injury crash"
SEVERITY_LEVELS = (SERIOUS, MODERATE, NO_INJURY)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def severity_level(injured: Column | str, killed: Column | str, max_moderate: int = 4) -> Column:
    """Three ordered grades from the casualty counts.

    ``serious crash`` when anyone was killed or more than ``max_moderate``
    persons were injured; otherwise ``moderate crash`` when 1 to
    ``max_moderate`` were injured; otherwise ``no injury crash`` (which also
    covers NULL counts).
    """
    inj, kil = _c(injured), _c(killed)
    return (
        F.when((kil > 0) | (inj > max_moderate), F.lit(SERIOUS))
        .when((inj >= 1) & (inj <= max_moderate), F.lit(MODERATE))
        .otherwise(F.lit(NO_INJURY))
    )


def binary_label(col: Column | str, negative: str = NO_INJURY) -> Column:
    """0 for the ``negative`` category and 1 for anything else, NULL included."""
    return F.when(_c(col) == F.lit(negative), F.lit(0)).otherwise(F.lit(1)).cast("int")
