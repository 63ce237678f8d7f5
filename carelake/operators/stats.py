"""Exact order statistics without gathering a group's values into one buffer.

Values are first counted per ``(group, value)`` (a partial aggregate, so a hot group shrinks
to its distinct values on every mapper). A running sum over the distinct values of each
group, balanced by range partitioning, then finds the value at a given 1-based rank. Ranks use exact integer arithmetic:
the rank for fraction ``q`` of ``n`` values is ``ceil(q * n)``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators import sequences


def ceil_rank(n: str, q) -> Column:
    """``ceil(q * n)`` in integer arithmetic, for column ``n`` and ``q`` a decimal string or number."""
    frac = Fraction(str(q))
    return F.expr(f"({n} * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")


def exact_quantiles(df: DataFrame, groups: list[str], value: str, quantiles: dict[str, str]) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and, for each name in ``quantiles``, the value at
    rank ``ceil(q * n)`` ascending. Groups without a non-NULL value give no row.

    The running count over a group's distinct values is computed by range partitions
    (``sequences.sum_through``), so a group with very many distinct values is spread over
    several tasks.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("c_")))
    running = sequences.sum_through(counts, groups, [value], "c_", "cum_")
    # A group's last running count is its total.
    totals = running.groupBy(*groups).agg(F.max("cum_").alias("n_"))
    ranked = running.join(totals, groups)
    aggs = [F.min(F.when(F.col("cum_") >= ceil_rank("n_", q), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return ranked.groupBy(*groups).agg(F.max("n_").alias("n"), *aggs)
