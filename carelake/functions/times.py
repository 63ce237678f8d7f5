"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(c) -> Column:
    """Shift an instant so that it renders as its UTC wall-clock time in any session zone."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(c))


def utc_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC."""
    return F.date_format(utc_wall_clock(c), "yyyy-MM-dd HH:mm:ss")
