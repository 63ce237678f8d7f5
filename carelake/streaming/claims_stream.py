"""Weekly paid claim amounts by service week, closing each week 60 days after its end.

Claim lines arrive as a file stream. Each micro-batch adds its sums per service week and landing
time to a folder of its own, which a replay after a stop replaces. So a later run reads only lines
that are new, and the result is made from sums, never from all lines again.

The closing rule is evaluated exactly in event time: a line is late when its week ended
more than 60 days before the latest service start among lines landed strictly earlier. All
lines of one week and landing time are late or none is, which is why their sums are enough. The
running maximum is computed without a global sort: first per landing day (a partial
aggregate), then a running maximum over the days, then within each day over its distinct
landing times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import staging
from carelake.session import work_dir
from carelake.sources import raw
from carelake.tables import write_table

CLOSE_AFTER_DAYS = 60


def typed_lines(raw_df: DataFrame) -> DataFrame:
    typed = staging.stg_claims(raw_df, loaded_at=None, keep=("delivered_at",))
    return typed.where(F.col("claim_start_date").isNotNull()).select(
        "claim_start_date", "claim_payment_amount", "delivered_at")


def week_sums(lines: DataFrame) -> DataFrame:
    """Lines, their summed payment and latest start, per service week and landing time.

    Sums of different lines can be put together and used like those of all.
    """
    return lines.groupBy(F.trunc("claim_start_date", "week").alias("week_start"), "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("claim_payment_amount").cast("decimal(20,2)").alias("payment"),
        F.max("claim_start_date").alias("latest_start"))


def latest_start_before(sums: DataFrame) -> DataFrame:
    """Per landing time, the latest service start among lines landed strictly earlier."""
    per_time = sums.groupBy("delivered_at").agg(F.max("latest_start").alias("m"))
    per_time = per_time.withColumn("day", F.to_date(F.date_format("delivered_at", "yyyy-MM-dd")))
    per_day = per_time.groupBy("day").agg(F.max("m").alias("day_max"))
    days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select("day", F.max("day_max").over(days).alias("before_day"))
    within = Window.partitionBy("day").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    return (per_time.withColumn("within_day", F.max("m").over(within))
            .join(before_day, "day")
            .select("delivered_at", F.greatest("before_day", "within_day").alias("latest_before")))


def weekly_paid(sums: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Per service week: kept lines, their summed payment, and lines dropped as late."""
    closed = F.datediff("latest_before", F.date_add("week_start", 7)) > close_after_days
    flagged = sums.join(latest_start_before(sums), "delivered_at").withColumn("late", F.coalesce(closed, F.lit(False)))
    total = lambda name, rows: F.coalesce(F.sum(F.when(rows, F.col(name))), F.lit(0))
    return flagged.groupBy("week_start").agg(
        total("lines", ~F.col("late")).alias("lines"),
        total("payment", ~F.col("late")).cast("decimal(20,2)").alias("payment"),
        total("lines", F.col("late")).alias("dropped"))


def weekly_claims_paid_stream_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Weekly amounts after all lines that have landed; a later run with the same ``base`` reads only new ones."""
    base = base or work_dir(spark, "weekly-claims")
    query = (raw.read_stream(spark, root, raw.CLAIM_RAW).writeStream
             .foreachBatch(lambda lines, batch: write_table(week_sums(typed_lines(lines)), f"{base}/sums/batch={batch}") and None)
             .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return weekly_paid(spark.read.parquet(f"{base}/sums").drop("batch"))
