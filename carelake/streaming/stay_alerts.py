"""Alerts for inpatient stays of one beneficiary that overlap at different providers.

Claim lines arrive as a stream. Each micro-batch adds the headers of its claims to a table, and
the stays of the beneficiaries whom it concerns are swept again. Alerts that are new or have
changed are written to the batch's own folder, which a replay after a stop replaces; so each
alert is raised once, when the later of two stays arrives. The current alerts are the last ones
of each claim.

The sweep goes through a beneficiary's stays by start, as a stream of sorted rows. It holds only stays that
have not ended, by provider, so no two stays are compared unless they may be each other's first conflict.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import claims, staging
from carelake.session import work_dir
from carelake.sources import raw
from carelake.tables import write_table

SETTING = "INP"

# Header fields that are the smallest, or the largest, value among a claim's lines.
SMALLEST = ["beneficiary_id", "claim_type_cd", "provider_number", "claim_start_date"]
LARGEST = ["claim_end_date"]

CONFLICT_SCHEMA = "claim_id string, beneficiary_id string, provider_number string, conflict_claim_id string, overlap_days int"


def merged_headers(headers: DataFrame) -> DataFrame:
    """One header per claim from those of its lines, or of any parts of them."""
    return headers.where("claim_id is not null").groupBy("claim_id").agg(
        *[F.min(c).alias(c) for c in SMALLEST], *[F.max(c).alias(c) for c in LARGEST])


def stays(headers: DataFrame, codes: DataFrame) -> DataFrame:
    """Inpatient claims with a beneficiary, a provider, and a start that is not after the end."""
    inpatient = claims.with_category(headers, codes).where(F.col("category") == SETTING)
    return (inpatient.where("beneficiary_id is not null and provider_number is not null and claim_start_date <= claim_end_date")
            .select("claim_id", "beneficiary_id", "provider_number", "claim_start_date", "claim_end_date"))


class _Sweep:
    """First conflicts among one beneficiary's stays, which come by start and then claim id."""

    def __init__(self):
        self.open: dict = defaultdict(deque)     # stays that may not have ended
        self.waiting: dict = defaultdict(list)   # those of them without a conflict so far

    def add(self, stay):
        """Yield ``(stay, its first conflict)`` for all that this stay settles."""
        start, end, provider = stay.claim_start_date, stay.claim_end_date, stay.provider_number
        earliest = None
        for other in list(self.open):
            queue = self.open[other]
            while queue and queue[0].claim_end_date <= start:
                queue.popleft()
            if not queue:
                del self.open[other]
            elif other != provider and queue[0].claim_start_date < end:
                first = queue[0]
                if earliest is None or (first.claim_start_date, first.claim_id) < (earliest.claim_start_date, earliest.claim_id):
                    earliest = first
        if earliest is not None:
            yield stay, earliest
        for other in [p for p in self.waiting if p != provider]:
            left = []
            for held in self.waiting.pop(other):
                if held.claim_end_date > start and end > held.claim_start_date:
                    yield held, stay
                elif held.claim_end_date > start:
                    left.append(held)
            if left:
                self.waiting[other] = left
        if end > start:
            self.open[provider].append(stay)
            if earliest is None:
                self.waiting[provider].append(stay)


def _first_conflicts(batches):
    person, sweep = None, _Sweep()
    for batch in batches:
        rows = []
        for stay in batch.itertuples(index=False):
            if stay.beneficiary_id != person:
                person, sweep = stay.beneficiary_id, _Sweep()
            for one, other in sweep.add(stay):
                days = min(one.claim_end_date, other.claim_end_date) - max(one.claim_start_date, other.claim_start_date)
                rows.append((one.claim_id, person, one.provider_number, other.claim_id, days.days))
        yield pd.DataFrame(rows, columns=["claim_id", "beneficiary_id", "provider_number", "conflict_claim_id", "overlap_days"])


def overlapping_stays(found: DataFrame) -> DataFrame:
    """Each stay that overlaps one at another provider, with the first such stay and the days in common.

    The first is that with the earliest start and then the smallest claim id. A transfer on the day of
    discharge is no overlap.
    """
    ordered = found.repartition("beneficiary_id").sortWithinPartitions("beneficiary_id", "claim_start_date", "claim_id")
    return ordered.mapInPandas(_first_conflicts, CONFLICT_SCHEMA)


def _table(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What all batches (or those before one) have written so far."""
    table = spark.read.schema(f"{schema}, batch int").option("recursiveFileLookup", "false").parquet(path)
    return table if before is None else table.where(F.col("batch") < before)


HEADER_SCHEMA = ("claim_id string, beneficiary_id string, claim_type_cd string, provider_number string, claim_start_date date, "
                 "claim_end_date date")


def current_alerts(alerts: DataFrame) -> DataFrame:
    """The last alert of each claim; one whose conflict has gone is left out."""
    last = F.max(F.struct("batch", "beneficiary_id", "provider_number", "conflict_claim_id", "overlap_days")).alias("last")
    return (alerts.groupBy("claim_id").agg(last).where("last.conflict_claim_id is not null")
            .select("claim_id", "last.beneficiary_id", "last.provider_number", "last.conflict_claim_id", "last.overlap_days"))


def raise_alerts(lines: DataFrame, batch: int, base: str, codes: DataFrame) -> DataFrame:
    """Add one micro-batch of raw claim lines, and write and return the alerts that it changes."""
    spark = lines.sparkSession
    typed = staging.stg_claims(lines, loaded_at=None)
    new = write_table(merged_headers(typed), f"{base}/headers/batch={batch}")
    earlier = _table(spark, f"{base}/headers", HEADER_SCHEMA, before=batch).drop("batch")
    everything = merged_headers(earlier.unionByName(new))
    # Whoever a touched claim belonged to before is concerned too.
    people = (new.select("beneficiary_id").union(earlier.join(new, "claim_id", "left_semi").select("beneficiary_id"))
              .where("beneficiary_id is not null").distinct())
    now = overlapping_stays(stays(everything.join(people, "beneficiary_id", "left_semi").select(everything.columns), codes))
    alerts = f"{base}/alerts"
    spark.createDataFrame([], CONFLICT_SCHEMA).write.mode("overwrite").parquet(f"{alerts}/batch=-1")
    before = current_alerts(_table(spark, alerts, CONFLICT_SCHEMA, before=batch)).join(people, "beneficiary_id", "left_semi")
    gone = before.join(now, "claim_id", "left_anti").select(
        "claim_id", "beneficiary_id", "provider_number", F.lit(None).cast("string").alias("conflict_claim_id"),
        F.lit(None).cast("int").alias("overlap_days"))
    columns = ["claim_id", "beneficiary_id", "provider_number", "conflict_claim_id", "overlap_days"]
    changed = now.select(columns).exceptAll(before.select(columns)).unionByName(gone)
    return write_table(changed, f"{alerts}/batch={batch}")


def overlapping_stay_alerts_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Alerts after all claim lines that have landed; a later run with the same ``base`` reads only new ones."""
    base = base or work_dir(spark, "stay-alerts")
    codes = raw.claim_type_codes(spark, root)
    query = (raw.read_stream(spark, root, raw.CLAIM_RAW).writeStream
             .foreachBatch(lambda lines, batch: raise_alerts(lines, batch, base, codes) and None)
             .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_alerts(_table(spark, f"{base}/alerts", CONFLICT_SCHEMA))
