"""Part D events as a stream: deduplicated ingest and a per-day quality monitor.

Both jobs only add to their tables. In ``foreachBatch``, each micro-batch of ``drug_event_raw``
is reduced and written to a folder of its own, which a replay after a stop replaces; nothing
that an earlier batch wrote is touched. Reading combines the batches: ingest keeps per event id
the row with the latest ``delivered_at`` (rows without an id once per distinct raw row), and the
monitor adds up the counts of each UTC day of ``delivered_at``, however late its rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.operators import quality, staging
from carelake.session import work_dir
from carelake.sources import raw
from carelake.tables import write_table

EVENT_COLUMNS = [c for c, _, _, _ in specs.STG_PART_D_EVENTS if c not in ("valid_from", "valid_to")]


def _event_key(df: DataFrame) -> F.Column:
    """The event id, or for rows without one a digest of all columns, times to the microsecond."""
    texts = [F.unix_micros(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in df.schema.fields]
    row = F.sha2(F.to_json(F.struct(*[t.cast("string").alias(f"c{i}") for i, t in enumerate(texts)])), 256)
    return F.coalesce(F.concat(F.lit("id:"), F.col("PDE_ID").cast("string")), F.concat(F.lit("row:"), row))


def _latest(events: DataFrame) -> DataFrame:
    return staging.latest_per_key(events, ["event_key"], ["delivered_at"] + EVENT_COLUMNS)


def add_events(batch_raw: DataFrame, table_root: str, batch: int) -> None:
    """Write the latest delivery of each event in one micro-batch to the batch's folder."""
    keyed = batch_raw.withColumn("event_key", _event_key(batch_raw))
    typed = staging.stg_part_d_events(keyed, loaded_at=None, keep=("delivered_at", "event_key"))
    write_table(_latest(typed.select("event_key", *EVENT_COLUMNS, "delivered_at")), f"{table_root}/batch={batch}")


def current_events(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest delivery of each event over all batches."""
    return _latest(spark.read.parquet(table_root).drop("batch")).select(*EVENT_COLUMNS, "delivered_at")


def ingest_events(stream: DataFrame, table_root: str, checkpoint: str):
    """Start the ingest stream; it processes what is available, then stops."""
    return (stream.writeStream.foreachBatch(lambda df, batch: add_events(df, table_root, batch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def drug_event_stream_ingest_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "drug-event-ingest")
    query = ingest_events(raw.read_stream(spark, root, raw.DRUG_EVENT_RAW), f"{base}/events", f"{base}/_checkpoint")
    query.awaitTermination()
    return current_events(spark, f"{base}/events")


def count_days(events: DataFrame) -> DataFrame:
    """Rows, missing drug codes and missing beneficiaries per UTC day of landing."""
    return (events.groupBy(F.window("delivered_at", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("PROD_SRVC_ID").isNull()).alias("missing_rx"),
                 F.count_if(F.col("BENE_ID").isNull()).alias("missing_beneficiary"))
            .select(F.col("day.start").alias("window_start"), "rows", "missing_rx", "missing_beneficiary"))


def stream_quality_monitor_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Count what has landed since the last run and report each day once, with all its rows."""
    base = base or work_dir(spark, "drug-event-monitor")
    query = (raw.read_stream(spark, root, raw.DRUG_EVENT_RAW).writeStream
             .foreachBatch(lambda df, batch: write_table(count_days(df), f"{base}/days/batch={batch}") and None)
             .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    counts = ["rows", "missing_rx", "missing_beneficiary"]
    days = spark.read.parquet(f"{base}/days").groupBy("window_start").agg(*[F.sum(c).alias(c) for c in counts])
    return days.select("window_start", *counts, quality.percentage("missing_rx", "rows").alias("missing_rx_pct"))
