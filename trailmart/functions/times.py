"""UTC date and time parts derived from epoch milliseconds.

Everything uses integer arithmetic, so results are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    get,
    lit,
    month,
    pmod,
    when,
    year,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOUR_SECONDS = 3600

DAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

_EPOCH = date(1970, 1, 1)
_LOG_TIME_PATTERN = r"^[0-9]{1,10}(?:\.[0-9]{1,3})?\z"


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def to_day_key(day: date, offset_days: int = 0) -> int:
    """Convert a date to the yyyyMMdd integer used for date partitions and matrix versions."""
    day += timedelta(days=offset_days)
    return day.year * 10_000 + day.month * 100 + day.day


def log_millis(ts: Column) -> Column:
    """Exact epoch milliseconds of a log time such as ``1734379368.855``; null for other text."""
    return when(
        ts.rlike(_LOG_TIME_PATTERN),
        (ts.try_cast("decimal(13,3)") * 1000).cast("bigint"),
    )


def is_valid_epoch_ms(ms: Column) -> Column:
    """Check whether a timestamp falls in the years 1 to 9999."""
    return ms.between(midnight_ms(date.min), midnight_ms(date.max) + DAY_MS - 1)


def period_number(ms: Column, length_ms: int) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp; negative before 1970."""
    return call_function("div", ms, lit(length_ms)) - (ms % length_ms < 0).cast(
        "bigint"
    )


def hour_start(ms: Column) -> Column:
    """Truncate a timestamp to the hour and return it in epoch seconds."""
    return period_number(ms, HOUR_MS) * HOUR_SECONDS


def hour_of_day(ms: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (pmod(ms, DAY_MS) / HOUR_MS).cast("int")


def weekday(ms: Column) -> Column:
    """Return the day of the week, from 0 for Monday to 6 for Sunday."""
    return ((pmod(ms, 7 * DAY_MS) / DAY_MS).cast("int") + _EPOCH.weekday()) % 7


def day_name(ms: Column) -> Column:
    """Return the abbreviated weekday name, from ``mon`` to ``sun``."""
    return get(lit(list(DAY_NAMES)), weekday(ms))


def utc_date(ms: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ms, DAY_MS).try_cast("int"))


def day_key(ms: Column) -> Column:
    """Return the UTC date as a yyyyMMdd integer; null outside the years 1 to 9999."""
    day = utc_date(ms)
    return when(
        is_valid_epoch_ms(ms), year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    )
