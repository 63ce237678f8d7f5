"""Lenient typing of raw delivery text.

Raw fields arrive as text exactly as delivered. Staging types them without ever failing:
a value that does not convert becomes NULL. The guards are regular expressions evaluated
in the JVM, so typing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, e.g. 1950-08-16.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Day, English month abbreviation and year, e.g. 6-Aug-1950.
DAY_MONTH_YEAR = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"
# Plain decimal with an optional minus sign: no grouping commas, exponent or plus sign.
PLAIN_DECIMAL = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

SPARK_TYPES = {
    "id": "string",
    "text": "string",
    "date": "date",
    "whole": "bigint",
    "amount": "decimal(10,2)",
    "timestamp": "timestamp_ntz",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c) -> Column:
    """ISO or d-MMM-yyyy text as a date; anything else, impossible dates included, NULL."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d-MMM-yyyy")))


def lenient_whole(c) -> Column:
    """Decimal text rounded half away from zero to a whole number ('2.5' is 3)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("decimal(38,0)")).try_cast("bigint")


def lenient_amount(c, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places; NULL on overflow."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def bounded_text(c, width: int | None) -> Column:
    """Text kept exactly as delivered, or NULL when longer than ``width`` characters."""
    c = _col(c).cast("string")
    if width is None:
        return c
    return F.when(F.length(c) <= width, c)


def typed(c, kind: str, width: int | None = None) -> Column:
    """Apply the typing rule ``kind`` of a staging spec to a raw column."""
    if kind in ("id", "text"):
        return bounded_text(c, width)
    if kind == "date":
        return lenient_date(c)
    if kind == "whole":
        return lenient_whole(c)
    if kind == "amount":
        return lenient_amount(c)
    if kind == "timestamp":
        return _col(c).try_cast("timestamp_ntz")
    raise ValueError(f"unknown typing rule {kind!r}")


def null_of(kind: str) -> Column:
    """A NULL of the type a typing rule produces."""
    return F.lit(None).cast(SPARK_TYPES[kind])
