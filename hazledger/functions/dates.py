"""Date and time expressions for TIMESTAMP_NTZ columns. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    lit,
    month,
    to_date,
    trunc,
    year,
)

# Maximum number of date ranges in a predicate pushed down to a scan.
MAX_DAY_RANGES = 32


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is converted to midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def between_midnights(time_col: str, start_date: date, end_date: date) -> Column:
    """Check whether `time_col` is between `start_date` 00:00 and `end_date` 00:00, inclusive.

    Times after 00:00 on `end_date` are excluded.
    """
    return col(time_col).between(
        timestamp_ntz_literal(start_date), timestamp_ntz_literal(end_date)
    )


def in_day_ranges(time_col: str, days: Collection[date]) -> Column:
    """Build a range predicate matching `days` that allows data skipping. It may also match days in short gaps."""
    sorted_days = sorted(days)
    if not sorted_days:
        return lit(False)
    gaps = [
        (later - earlier, earlier, later)
        for earlier, later in pairwise(sorted_days)
        if later - earlier > timedelta(1)
    ]
    bounds = sorted(
        [
            sorted_days[0],
            sorted_days[-1],
            *(day for _, *gap in sorted(gaps)[1 - MAX_DAY_RANGES :] for day in gap),
        ]
    )
    predicates = (
        f"{time_col} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end} 23:59:59.999999'"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(predicates))


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(time_col, "month")


def month_label(time_col: Column | str) -> Column:
    """The English month and year, such as 'November 2023'."""
    return date_format(to_date(time_col), "MMMM yyyy")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month number, for window frames measured in months."""
    return year(date_col) * 12 + month(date_col)


def slot_start(time_col: str, minutes: int) -> Column:
    """Floor a timestamp to the start of its `minutes`-long bucket, with buckets aligned to midnight each day.

    Avoids `date_trunc`, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    offset_sql = (
        f"(hour({time_col}) * 60 + minute({time_col})) DIV {minutes} * {minutes}"
    )
    return expr(
        f"timestampadd(MINUTE, {offset_sql}, CAST(date({time_col}) AS timestamp_ntz))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(24,6)")
