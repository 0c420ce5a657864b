"""Helpers for logical dates, date filters and date truncation."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, to_date, trunc

ONE_DAY = timedelta(days=1)

# The retail chain's first trading day, and the logical date of the daily runs that process it.
OPENING_DAY = date(2025, 7, 21)
FIRST_LOGICAL_DATE = OPENING_DAY + ONE_DAY


def get_processing_date(logical_date: date) -> date:
    """Return the date a daily run processes: the day before its logical date."""
    return logical_date - ONE_DAY


def get_processing_dates(
    first_logical_date: date, last_logical_date: date
) -> list[date]:
    """Return the processing dates for an inclusive range of logical dates."""
    return day_range(
        get_processing_date(first_logical_date), get_processing_date(last_logical_date)
    )


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def group_consecutive_days(days: Collection[date]) -> list[tuple[date, date]]:
    """Group consecutive days into inclusive ``(start, end)`` ranges."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        if ranges and day - ranges[-1][1] == ONE_DAY:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


def day_start(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(**kwargs: float) -> Column:
    """Build an interval literal from ``timedelta`` keyword arguments."""
    delta = timedelta(**kwargs)
    return make_dt_interval(days=lit(delta.days), secs=lit(delta.seconds))


def day_of(timestamp: Column | str = "created_at") -> Column:
    """Extract the date from a timestamp."""
    return to_date(timestamp)


def hour_start(timestamp: Column | str = "created_at") -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this involves no time zone conversion."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column | str = "created_at") -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str = "created_at") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(24,6)") * 1_000_000).cast("long")


def is_in_days(day: Column, days: Collection[date]) -> Column:
    """Check whether ``day`` is in ``days``; a contiguous range of any length needs only two comparisons."""
    ranges = group_consecutive_days(days)
    return day.between(*ranges[0]) if len(ranges) == 1 else day.isin(sorted(days))


def created_on(days: Collection[date]) -> Column:
    """Check whether ``created_at`` falls on one of ``days``; the range bounds allow predicate pushdown."""
    if not days:
        return lit(False)
    created_at = col("created_at")
    in_range = (created_at >= day_start(min(days))) & (
        created_at < day_start(max(days)) + interval_literal(days=1)
    )
    return (
        in_range
        if len(group_consecutive_days(days)) == 1
        else in_range & day_of().isin(sorted(days))
    )
