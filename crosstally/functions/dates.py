"""Date and time arithmetic on UTC ``timestamp_ntz`` values.

Functions such as ``date_trunc`` and ``timestamp_millis`` depend on the session time zone. These
helpers use intervals instead, so results are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, weekday, when

_EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would apply the local time zone."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def from_epoch(offset: Column, unit: timedelta) -> Column:
    """Return the timestamp ``offset`` units after the Unix epoch; null outside years 1 to 9999."""
    in_range = offset.between(
        (datetime.min - _EPOCH) // unit, (datetime.max - _EPOCH) // unit
    )
    return when(in_range, time_literal(_EPOCH) + interval(unit) * offset.cast("bigint"))


def whole_periods(elapsed: Column, duration: timedelta) -> Column:
    """Return the number of complete periods in the interval ``elapsed``."""
    return call_function("div", elapsed, interval(duration))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the midnight-aligned tumbling window that contains ``timestamp``."""
    return whole_periods(timestamp - time_literal(datetime.min), duration)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return time_literal(datetime.min) + interval(duration) * period_number(
        timestamp, duration
    )


def is_weekend(day: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5
