"""Cleaning rules for coded beneficiary and claim values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake import specs


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c, allowed, other: str = specs.UNKNOWN_CODE) -> Column:
    """Keep a code from ``allowed``; anything else, NULL included, becomes ``other``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(other))


def nullify_sentinel(c, sentinel) -> Column:
    """NULL where the value is the "no value" sentinel."""
    c = _col(c)
    return F.when(c != F.lit(sentinel), c)


def normalize_zip(c) -> Column:
    """First five characters of the space-trimmed ZIP; NULL when it is shorter."""
    t = F.trim(_col(c))
    return F.when(F.length(t) >= 5, F.substring(t, 1, 5))


def year_diff(later, earlier) -> Column:
    """Calendar-year boundaries crossed between two dates, as a bigint."""
    return (F.year(_col(later)) - F.year(_col(earlier))).cast("bigint")


def diagnosis_category(c) -> Column:
    """First three characters of a diagnosis code without dots and spaces, upper-cased."""
    norm = F.upper(F.regexp_replace(_col(c), r"[. ]", ""))
    return F.when(F.length(norm) >= 3, F.substring(norm, 1, 3))


def brand_class(c) -> Column:
    """'brand' for B, 'generic' for G (any case), else 'unknown'."""
    u = F.upper(_col(c))
    return F.when(u == "B", "brand").when(u == "G", "generic").otherwise("unknown")


def is_dual(c) -> Column:
    """Dual eligibility: status '01' to '08', compared as exact text."""
    return F.coalesce(_col(c).isin(specs.DUAL_STATUSES), F.lit(False))


def is_accepted_claim_type(c) -> Column:
    return F.coalesce(_col(c).isin(specs.CLAIM_TYPE_CODES), F.lit(False))
