"""Date and time arithmetic on naive local timestamps.

All expressions use ``timestamp_ntz`` and intervals, so results are exact to the microsecond
and do not depend on the session time zone or its daylight saving transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, floor, hour, lit, weekday

from playhead.functions.columns import ColumnOrName, to_column


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def min_timestamp() -> Column:
    """Return midnight on ``date.min``, a lower bound for all sample timestamps."""
    return timestamp_ntz_literal(date.min)


def minutes_interval(minutes: int | Column) -> Column:
    """Return an interval of the given number of minutes."""
    return expr("INTERVAL 1 MINUTE") * minutes


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)").cast("double")


def time_slot_index(timestamp: ColumnOrName, slot_minutes: int) -> Column:
    """Return the index of the fixed-width time slot containing ``timestamp``."""
    return floor(
        (to_column(timestamp) - min_timestamp()).cast("bigint") / (60 * slot_minutes)
    )


def time_slot_start(slot_index: ColumnOrName, slot_minutes: int) -> Column:
    """Return the start timestamp for a slot index from :func:`time_slot_index`."""
    return min_timestamp() + minutes_interval(to_column(slot_index) * slot_minutes)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return time_slot_start(time_slot_index(timestamp, 60), 60)


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp``."""
    return to_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before ``timestamp``."""
    day = calendar_date(timestamp)
    return date_sub(day, weekday(day))


def day_part(timestamp: ColumnOrName) -> Column:
    """Return the six-hour period of the day: 0 for night, 1 for morning, 2 for afternoon, 3 for evening."""
    return floor(hour(timestamp) / 6)
