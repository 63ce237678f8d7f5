"""Column profiles of whole tables.

Rows are unpivoted once into ``(column position, text key)`` pairs in a single scan; a
partial hash aggregate on the pair removes repeats on every mapper before the one
shuffle, and a tiny per-column aggregate finishes the profile. This avoids one distinct
aggregate per column (which expands every row once per column inside each task) and
avoids one scan per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from carelake.functions.times import utc_wall_clock
from carelake.sources import raw

RAW_TABLES = [raw.BENEFICIARY_RAW, raw.CLAIM_RAW, raw.DRUG_EVENT_RAW]

# Samples longer than this are cut to SAMPLE_KEEP characters followed by '...'.
SAMPLE_LIMIT = 50
SAMPLE_KEEP = 47


def text_key(field) -> F.Column:
    """A value's text form, ordered and compared like the profile needs.

    Strings stay as they are and integers are decimal text. Timestamps become UTC
    ``yyyy-MM-dd HH:mm:ss.SSSSSS``: equal exactly when the instants are equal, ordered as
    time, and the first 19 characters are the sample's text form.
    """
    c = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.date_format(utc_wall_clock(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(field.dataType, TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_columns(df: DataFrame, table_name: str, exact: bool = True, lg_k: int = 14) -> DataFrame:
    """Per column: type, smallest text value as a sample, distinct non-NULL count, NULL presence.

    With ``exact=False`` the distinct count is a HyperLogLog sketch estimate (``lg_k`` log2
    buckets; 14 gives about 0.8% relative standard error) and no per-value shuffle happens.
    """
    fields = df.schema.fields
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("pos"), text_key(f).alias("k"))
                                         for i, f in enumerate(fields)])))
    if exact:
        per_value = cells.select("pos", "k").distinct()
        out = per_value.groupBy("pos").agg(F.min("k").alias("_min"), F.count("k").alias("unique_values"),
                                           F.max(F.col("k").isNull()).alias("has_nulls"))
    else:
        out = cells.groupBy("pos").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "k"), lg_k)).cast("double")
                                       .alias("unique_values_estimate"),
                                       (F.count(F.lit(1)) > F.count("k")).alias("has_nulls"))
    names = F.array(*[F.lit(f.name) for f in fields])
    types = F.array(*[F.lit(f.dataType.simpleString()) for f in fields])
    is_ts = F.array(*[F.lit(isinstance(f.dataType, (TimestampType, TimestampNTZType))) for f in fields])
    at = F.col("pos") + 1
    head = [F.lit(table_name).alias("table_name"), F.element_at(names, at).alias("column")]
    if not exact:
        return out.orderBy("pos").select(*head, "unique_values_estimate", "has_nulls")
    sample = F.when(F.element_at(is_ts, at), F.substring("_min", 1, 19)).otherwise(F.col("_min"))
    sample = F.coalesce(F.when(F.length(sample) > SAMPLE_LIMIT, F.concat(F.substring(sample, 1, SAMPLE_KEEP),
                                                                          F.lit("..."))).otherwise(sample),
                        F.lit("NULL"))
    return out.orderBy("pos").select(*head, F.element_at(types, at).alias("type"), sample.alias("sample_value"),
                                     "unique_values", "has_nulls")


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return _union([profile_columns(raw.read_table(spark, root, t), t) for t in RAW_TABLES])


def approx_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Column profiles with a sketch-based distinct estimate (HyperLogLog, about 0.8% deviation)."""
    return _union([profile_columns(raw.read_table(spark, root, t), t, exact=False) for t in RAW_TABLES])


# HyperLogLog sketch size (log2 of buckets): about 0.4% relative standard error.
SKETCH_LG_K = 16


def approx_distinct_beneficiaries(tables: dict[str, DataFrame], key: str = "BENE_ID",
                                  lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact row counts and estimated distinct keys per table and over all tables together.

    Each table is scanned once into a compact HyperLogLog sketch; the all-tables estimate
    merges the per-table sketches (a rollup), so no table is read twice and no key set is
    ever materialized.
    """
    per = _union([df.agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(key, lg_k).alias("sketch"))
                  .select(F.lit(name).alias("table_name"), "rows", "sketch") for name, df in tables.items()])
    rolled = per.rollup("table_name").agg(F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch"))
    return rolled.select(F.coalesce("table_name", F.lit("ALL")).alias("table_name"),
                         F.col("rows").cast("bigint").alias("rows"),
                         F.hll_sketch_estimate("sketch").cast("double").alias("distinct_estimate"))


def approx_distinct_beneficiaries_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_beneficiaries({
        "BENEFICIARY": raw.beneficiary_raw(spark, root).select("BENE_ID"),
        "CLAIMS": raw.claim_raw(spark, root).select("BENE_ID"),
        "PART_D_EVENTS": raw.drug_event_raw(spark, root).select("BENE_ID"),
    })
