"""Ordered steps over per-key sequences that stay balanced when one key is huge.

A window partitioned by key sorts each key's rows in one task, so a key holding a large
share of all rows becomes one straggler task. Here rows are range-partitioned by
``(keys, order)`` instead: a hot key is split across several consecutive range partitions.
The tagged rows are checkpointed once, each partition computes its step locally, and what a
key carries over from earlier partitions comes from a boundary table with one row per
partition, which is small by construction and broadcast.

``previous_row`` gives each row the values of its predecessor within the key;
``max_before`` gives the maximum of a value over all earlier rows of the key;
``sum_through`` gives the running sum of a value up to and including the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir


def _ranged(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Range-partitioned rows tagged with their partition id, materialized once.

    Range bounds come from sampling the input, and an input without a fixed row order
    (for example an aggregate's output) can be sampled differently on each evaluation. The
    local pass and the boundary table must agree on partition ids, so the tagged rows are
    checkpointed to the shared checkpoint folder, which also survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def _same_keys(keys: list[str], other: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{other}.{k}"))
    return cond


def previous_row(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``previous_<col>`` for each of ``cols`` and ``has_previous`` within each key.

    Rows are ordered by ``order`` within the key (ascending, NULL first); the first row of
    a key has no previous row.
    """
    ranged = _ranged(df, keys, order, partitions)
    w = Window.partitionBy("_pid").orderBy(*keys, *order)
    row = F.struct(*[F.col(c) for c in dict.fromkeys(keys + cols)])
    local = ranged.withColumn("_prev", F.lag(row).over(w)).withColumn("_rn", F.row_number().over(w))
    last = ranged.groupBy("_pid").agg(
        F.max(F.struct(F.struct(*keys, *order).alias("place"), row.alias("row"))).getField("row").alias("_last"))
    carry = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_pid", "left")
    prev = (F.when((F.col("_rn") == 1) & _same_keys(keys, "_carry"), F.col("_carry"))
            .when((F.col("_rn") > 1) & _same_keys(keys, "_prev"), F.col("_prev")))
    out = joined.withColumn("_p", prev)
    return out.select(*df.columns, *[F.col(f"_p.{c}").alias(f"previous_{c}") for c in cols],
                      F.col("_p").isNotNull().alias("has_previous"))


def max_before(df: DataFrame, keys: list[str], order: list[str], value: str, alias: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``alias``: the maximum of ``value`` over the key's earlier rows (NULL for the first)."""
    return _before(df, keys, order, value, alias, partitions, F.max, F.greatest)


def sum_through(df: DataFrame, keys: list[str], order: list[str], value: str, alias: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the key's rows up to and including this one."""
    zero = F.lit(0)
    out = _before(df, keys, order, value, "_earlier", partitions, F.sum,
                  lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero))
    return out.withColumn(alias, F.coalesce("_earlier", zero) + F.coalesce(value, zero)).drop("_earlier")


def _before(df: DataFrame, keys: list[str], order: list[str], value: str, alias: str,
            partitions: int | None, aggregate, combine) -> DataFrame:
    """``aggregate`` of ``value`` over each row's earlier rows within its key."""
    ranged = _ranged(df, keys, order, partitions)
    earlier = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", aggregate(value).over(earlier))
    # Only the last key of a partition goes on in the next one. Its totals add up over the
    # partitions that it ends, and reach the first key of the partition after them.
    ends = (ranged.groupBy("_pid", F.struct(*keys).alias("key")).agg(aggregate(value).alias("total"))
            .groupBy("_pid").agg(F.min("key").alias("first"), F.max(F.struct("key", "total")).alias("last")))
    so_far = Window.partitionBy("last.key").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    ended = ends.withColumn("ended", F.struct(F.col("last.key").alias("key"), aggregate("last.total").over(so_far).alias("total")))
    carry = (ended.withColumn("before", F.lag("ended").over(Window.orderBy("_pid")))
             .where(F.col("first").eqNullSafe(F.col("before.key")))
             .select(F.col("_pid").alias("_to"), F.col("first").alias("_key"), F.col("before.total").alias("_carry")))
    joined = local.join(F.broadcast(carry), (F.col("_pid") == F.col("_to")) & _same_keys(keys, "_key"), "left")
    return joined.select(*df.columns, combine(F.col("_local"), F.col("_carry")).alias(alias))
