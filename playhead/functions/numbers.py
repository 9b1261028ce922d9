"""Rounding helpers and watch time aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places by scaling, rounding half away from zero, and scaling back.

    Spark's two-argument ``round`` uses the decimal string representation of a double, which gives
    different results near ties: 522 / 3600 is just under 0.145 but prints as 0.145.
    """
    scale = 10**digits
    return F.round(value * scale) / scale


def watched_hours() -> Column:
    """Aggregate total session watch time in hours."""
    return F.sum("watch_time_seconds") / 3600


def watched_minutes() -> Column:
    """Aggregate total session watch time in minutes."""
    return F.sum("watch_time_seconds") / 60


def rounded_watch_time(unit_seconds: int, digits: int) -> Column:
    """Aggregate total session watch time in units of ``unit_seconds``, rounded for reporting.

    The sum is first rounded to the microsecond. Otherwise a total on a rounding boundary could round
    up or down depending on the floating-point summation order across tasks.
    """
    return round_half_away(
        round_half_away(F.sum("watch_time_seconds"), 6) / unit_seconds, digits
    )
