"""UTC timestamps and date parts from epoch milliseconds.

Results are ``timestamp_ntz`` or ``date`` values computed arithmetically, so they are independent
of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    inline,
    lit,
    month,
    struct,
    trunc,
    weekofyear,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def integer_divide(value: Column | str, divisor: int) -> Column:
    """Divide ``value`` by ``divisor`` using exact integer division."""
    return call_function("div", value, lit(divisor))


def utc_time(epoch_ms: Column | str, unit_ms: int = 1) -> Column:
    """Convert ``epoch_ms`` to a UTC timestamp, truncated to a multiple of ``unit_ms``."""
    truncated_ms = integer_divide(epoch_ms, unit_ms) * unit_ms
    return expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * truncated_ms


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert ``epoch_ms`` to a UTC date."""
    return date_from_unix_date(integer_divide(epoch_ms, DAY_MS).cast("int"))


def to_epoch_ms(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch milliseconds; the inverse of :func:`utc_time`."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18, 3)") * SECOND_MS).cast(
        "bigint"
    )


def start_of_day_ms(day: dt.date) -> int:
    """Return the start of ``day`` in UTC as epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to its day, week (from Monday), month or year; null for the grain 'all'."""
    if grain == "all":
        return lit(None).cast("date")
    return day.cast("date") if grain == "day" else trunc(day.cast("date"), grain)


def explode_periods(day: Column, grains: tuple[str, ...]) -> Column:
    """Explode ``day`` into one ``(grain, period_start)`` row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in grains
    ]
    return inline(array(*periods))


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes, using the ISO week but the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday(timestamp),
    }
