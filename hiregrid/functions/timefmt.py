"""Time helpers: calendar weeks and months in UTC, ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """Monday 00:00 (session time zone, UTC) of the week holding ``ts``."""
    return F.date_trunc("week", ts)


def month_start(ts: Column) -> Column:
    """First day 00:00 of the month holding ``ts``."""
    return F.date_trunc("month", ts)


def previous_week(week: Column) -> Column:
    return week - F.expr("INTERVAL 7 DAYS")


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text with microseconds and offset, e.g.
    2025-01-06T02:01:22.991824+00:00 (the session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
