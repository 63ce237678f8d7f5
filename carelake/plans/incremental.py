"""Incremental loads: append claim deliveries exactly once, and merge snapshots into silver.

Claims use a commit log. Each run appends all pending deliveries (``source_file`` and
``delivered_at``) as one new ``run=<id>`` partition of the data folder, then records those
deliveries with the run id in the ledger, and last adds the run to the list of finished runs. Readers
take a finished run whole; of any other run they see only the deliveries that the ledger names for it.
So what a run wrote but did not record, in whole or in part, is invisible and stays pending for the
next run: nothing is skipped and nothing is applied twice.

Deliveries that landed after all applied ones are pending without a look at the ledger; only older
ones are compared with it. So claim lines are copied as they are read, and joined only if deliveries
turn up late or a run stopped midway.

Silver merges add the latest snapshot of each beneficiary in a batch to a table of changes. Readers
keep, per key, the greatest row by enrollment year, then landing time, then the staged columns in
order, so the merge is associative and reapplying a delivery changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from carelake import specs
from carelake.operators import silver, staging
from carelake.session import work_dir
from carelake.sources import raw
from carelake.tables import write_table

DELIVERY_KEY = ["source_file", "delivered_at"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def claims_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The committed claims table: finished runs, and of others each delivery that the ledger records for them."""
    # The logs are read before the data is listed: all files of a run that they name are then there.
    ledger = _read_or_none(spark, f"{table_root}/ledger")
    runs = _read_or_none(spark, f"{table_root}/finished")
    finished = F.col("run").isin([] if runs is None else [r["run"] for r in runs.select("run").collect()])
    data = _read_or_none(spark, f"{table_root}/data")
    if data is None or ledger is None:
        return None
    whole, stopped = data.where(finished).drop("run"), data.where(~finished)
    if stopped.isEmpty():
        return whole
    return whole.unionByName(stopped.join(ledger, ["run", *DELIVERY_KEY], "left_semi").drop("run"))


def pending_lines(lines: DataFrame, ledger: DataFrame | None) -> DataFrame | None:
    """The claim lines of deliveries that are not in the ledger; None if there are none."""
    latest = None if ledger is None else ledger.select(F.max(F.unix_micros("delivered_at"))).first()[0]
    newer = lines
    if latest is not None:
        latest = F.timestamp_micros(F.lit(latest))
        newer, older = lines.where(F.col("delivered_at") > latest), lines.where(F.col("delivered_at") <= latest)
        late = write_table(older.select(*DELIVERY_KEY).distinct().join(ledger, DELIVERY_KEY, "left_anti"),
                           work_dir(lines.sparkSession, "claims-late"))
        first_late = late.select(F.min(F.unix_micros("delivered_at"))).first()[0]
        if first_late is not None:
            older = older.where(F.col("delivered_at") >= F.timestamp_micros(F.lit(first_late)))
            return newer.unionByName(older.join(late, DELIVERY_KEY, "left_semi"))
    return None if newer.isEmpty() else newer


def load_claim_deliveries(claim_raw_df: DataFrame, table_root: str, until=None) -> int:
    """Append every pending delivery (landed at or before ``until``) in one committed run.

    Returns the number of deliveries applied.
    """
    spark = claim_raw_df.sparkSession
    # A line without a file or landing time belongs to no delivery.
    lines = claim_raw_df.dropna(subset=DELIVERY_KEY)
    if until is not None:
        lines = lines.where(F.col("delivered_at") <= F.lit(until).cast("timestamp"))
    pending = pending_lines(lines, _read_or_none(spark, f"{table_root}/ledger"))
    if pending is None:
        return 0
    run = _run_id()
    written = write_table(pending, f"{table_root}/data/run={run}")
    applied = written.select(*DELIVERY_KEY).distinct().withColumn("run", F.lit(run))
    applied.withColumn("applied_at", F.current_timestamp()).write.mode("append").parquet(f"{table_root}/ledger")
    count = spark.read.parquet(f"{table_root}/ledger").where(F.col("run") == run).count()
    finished = spark.range(1).select(F.lit(run).alias("run"), F.lit(count).cast("bigint").alias("deliveries"))
    finished.coalesce(1).write.mode("append").parquet(f"{table_root}/finished")
    return count


def claims_incremental_load_job(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Apply claim deliveries in two runs split by landing time, then return the committed table."""
    table_root = table_root or work_dir(spark, "claims-table")
    claim = raw.claim_raw(spark, root)
    middle = claim.select(F.percentile_approx(F.unix_micros("delivered_at"), 0.5)).first()[0]
    if middle is not None:
        load_claim_deliveries(claim, table_root, until=dt.datetime.fromtimestamp(middle / 1e6, dt.timezone.utc))
    load_claim_deliveries(claim, table_root)
    table = claims_table(spark, table_root)
    return table if table is not None else claim.limit(0)


UPSERT_ORDER = ["enrollment_year", "delivered_at"] + [c for c in staging.SNAPSHOT_ORDER if c != "enrollment_year"]


def merge_snapshots(batch_raw: DataFrame, table_root: str) -> None:
    """Add the latest snapshot of each beneficiary in one batch to the change table at ``table_root``.

    Nothing that is already there is rewritten, so a stop loses nothing, and a batch that is
    added again changes no result.
    """
    incoming = staging.stg_beneficiaries(batch_raw, keep=("delivered_at",))
    staging.latest_per_key(incoming, ["beneficiary_id"], UPSERT_ORDER).write.mode("append").parquet(table_root)


def current_snapshots(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest snapshot of each beneficiary over all batches.

    Written to a new folder, this is the compacted table to go on with.
    """
    return staging.latest_per_key(spark.read.parquet(table_root), ["beneficiary_id"], UPSERT_ORDER)


def silver_view(table_root: str, spark: SparkSession, as_of: str = specs.DEFAULT_AS_OF) -> DataFrame:
    return silver.clean_snapshot(current_snapshots(spark, table_root), as_of)


def silver_upsert_job(spark: SparkSession, root: str, table_root: str | None = None, batches: int = 3) -> DataFrame:
    """Merge beneficiary deliveries into silver in landing order, a few landing-year chunks at a time.

    The merge keeps the greatest row per key, so applying the deliveries in any ordered
    chunking gives the same table.
    """
    table_root = table_root or work_dir(spark, "silver-upsert")
    bene = raw.beneficiary_raw(spark, root)
    years = sorted(r[0] for r in bene.select(F.year("delivered_at")).distinct().collect())
    size = max(1, -(-len(years) // max(1, batches)))
    for i in range(0, len(years), size):
        chunk = years[i:i + size]
        merge_snapshots(bene.where(F.year("delivered_at").between(chunk[0], chunk[-1])), table_root)
    return silver_view(table_root, spark)
