"""Truncate timezone-naive timestamps to calendar periods, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the quarter."""
    return trunc(to_date(timestamp), "quarter")
