"""Prescription drug (Part D) analytics.

Inputs start from *drug events*: staged events with exact repeats removed and each event
id reduced to its latest delivered correction (``staging.drug_events``). Per-person
sequences (refills, days covered) use the range-partitioned steps of
``operators.sequences``, so one very active beneficiary and product never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import specs
from carelake.functions import codes
from carelake.functions.times import utc_date
from carelake.operators import sequences, staging
from carelake.sources import raw
from carelake.tables import job_table, write_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return staging.drug_events(raw.drug_event_raw(spark, root))


def _money(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")


def top_drugs(events: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by total cost per year (dense rank, ties share), ranks up to ``k``."""
    c = F.col
    per = (events.where(c("product_service_id").isNotNull() & c("service_date").isNotNull())
           .groupBy(F.year("service_date").alias("year"), "product_service_id")
           .agg(F.count(F.lit(1)).alias("fills"), F.count_distinct("beneficiary_id").alias("beneficiaries"),
                _money("total_cost").alias("total_cost")))
    w = Window.partitionBy("year").orderBy(c("total_cost").desc())
    return per.withColumn("rank", F.dense_rank().over(w)).where(c("rank") <= k)


def top_drugs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_drugs(_events(spark, root))


def brand_generic_share(events: DataFrame) -> DataFrame:
    """Share of fills and of drug cost that goes to brand-name drugs, per year."""
    c = F.col
    cls = codes.brand_class("brand_generic_code")
    base = events.where(c("service_date").isNotNull()).select(
        F.year("service_date").alias("year"), cls.alias("cls"), "total_cost")
    out = base.groupBy("year").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(c("cls") == "brand").alias("brand_fills"),
        F.count_if(c("cls") == "generic").alias("generic_fills"),
        F.count_if(c("cls") == "unknown").alias("unknown_fills"),
        F.coalesce(F.sum(F.when(c("cls") == "brand", c("total_cost"))), F.lit(0)).alias("_brand_cost"),
        F.sum(F.when(c("cls").isin("brand", "generic"), c("total_cost"))).alias("_bg_cost"))
    denom = c("brand_fills") + c("generic_fills")
    return out.select("year", "fills", "brand_fills", "generic_fills", "unknown_fills",
                      F.when(denom > 0, c("brand_fills") / denom).alias("brand_share"),
                      F.when(c("_bg_cost") != 0, (c("_brand_cost") / c("_bg_cost")).cast("double"))
                      .alias("brand_cost_share"))


def brand_generic_share_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_generic_share(_events(spark, root))


def patient_cost_share(events: DataFrame) -> DataFrame:
    """Drug cost split between plan and patient, per year and brand class."""
    c = F.col
    base = events.where(c("service_date").isNotNull())
    out = base.groupBy(F.year("service_date").alias("year"),
                       codes.brand_class("brand_generic_code").alias("brand_class")).agg(
        F.count(F.lit(1)).alias("fills"), _money("total_cost").alias("total_cost"),
        _money("part_d_paid_amount").alias("plan_paid"), _money("patient_paid_amount").alias("patient_paid"))
    return out.withColumn("patient_share", F.when(c("total_cost") != 0,
                                                  (c("patient_paid") / c("total_cost")).cast("double")))


def patient_cost_share_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_cost_share(_events(spark, root))


PAIR = ["beneficiary_id", "product_service_id"]


def covering_fills(events: DataFrame) -> DataFrame:
    """First and last day, ``s`` and ``e``, that each fill of a beneficiary and product covers."""
    c = F.col
    return (events.where(c("beneficiary_id").isNotNull() & c("product_service_id").isNotNull()
                         & c("service_date").isNotNull() & (c("days_supply") > 0))
            .select(*PAIR, c("service_date").alias("s"),
                    F.date_add("service_date", (c("days_supply") - 1).try_cast("int")).alias("e")))


def covered_pieces(fills: DataFrame) -> DataFrame:
    """The days that a beneficiary has a product, as disjoint pieces from ``start`` to ``end``.

    Each fill adds only the days after the latest end among the pair's earlier fills
    (``sequences.max_before``, balanced even for a very active pair).
    """
    c = F.col
    ordered = sequences.max_before(fills, PAIR, ["s", "e"], "e", "prev_end")
    return ordered.select(*PAIR, F.greatest(c("s"), F.date_add("prev_end", 1)).alias("start"), c("e").alias("end")) \
        .where(c("start") <= c("end"))


def drug_days_covered(events: DataFrame) -> DataFrame:
    """Proportion of days covered per beneficiary, product and year.

    Covered pieces are cut at year ends and matched to each year's period (first fill of the year
    to 31 December) by an equi-join: interval arithmetic, never one row per day.
    """
    c = F.col
    keys = PAIR
    fills = covering_fills(events)
    periods = fills.groupBy(*keys, F.year("s").alias("year")).agg(
        F.count(F.lit(1)).alias("fills"), F.min("s").alias("first_fill"))
    added = covered_pieces(fills)
    last = fills.groupBy(*keys).agg(F.year(F.max("s")).alias("last_year"))
    years = F.sequence(F.year("start"), F.least(F.year("end"), c("last_year")))
    pieces = (added.join(last, keys).where(F.year("start") <= c("last_year"))
              .select(*keys, "start", "end", F.explode(years).alias("year")))
    overlap = F.datediff(F.least(c("end"), F.make_date(c("year"), F.lit(12), F.lit(31))),
                         F.greatest(c("start"), c("first_fill"))) + 1
    covered = (periods.join(pieces, keys + ["year"], "left")
               .groupBy(*keys, "year", "fills", "first_fill")
               .agg(F.coalesce(F.sum(F.when(overlap > 0, overlap)), F.lit(0)).cast("bigint").alias("covered_days")))
    period_days = (F.datediff(F.make_date(c("year"), F.lit(12), F.lit(31)), c("first_fill")) + 1).cast("bigint")
    return covered.select(*keys, "year", "fills", "covered_days", period_days.alias("period_days"),
                          (c("covered_days") / period_days).alias("pdc"))


def drug_days_covered_job(spark: SparkSession, root: str) -> DataFrame:
    return drug_days_covered(_events(spark, root))


# Drugs taken at the same time from which on a period counts.
MANY_DRUGS = 5


def polypharmacy_periods(events: DataFrame, at_least: int = MANY_DRUGS) -> DataFrame:
    """Longest periods in which a beneficiary takes ``at_least`` products on every day.

    A running sum over the days on which some product begins or ends gives the number of products
    taken from then on, and a second one numbers the periods. A piece of covered days then lists its
    product in the periods from its first to its last day, so it is only joined to those two days.
    """
    c = F.col
    person = ["beneficiary_id"]
    pieces = write_table(covered_pieces(covering_fills(events)).withColumn("after", F.date_add("end", 1)),
                         job_table(events.sparkSession, "covered_pieces"))
    changes = (pieces.select(*person, c("start").alias("day"), F.lit(1).alias("change"))
               .unionByName(pieces.select(*person, c("after").alias("day"), F.lit(-1).alias("change")))
               .groupBy(*person, "day").agg(F.sum("change").alias("change")))
    taken = sequences.sum_through(changes, person, ["day"], "change", "taken")
    many, before = c("taken") >= at_least, c("taken") - c("change") >= at_least
    days = taken.select(*person, "day", "taken", many.alias("many"), (many & ~before).cast("long").alias("begins"),
                        (before & ~many).alias("ends"))
    days = write_table(sequences.sum_through(days, person, ["day"], "begins", "period"),
                       job_table(events.sparkSession, "drug_count_days"))
    periods = days.where("period > 0").groupBy(*person, "period").agg(
        F.min(F.when(c("begins") == 1, c("day"))).alias("period_start"),
        F.date_sub(F.min(F.when(c("ends"), c("day"))), 1).alias("period_end"),
        F.max(F.when(c("many"), c("taken"))).cast("bigint").alias("max_drugs"))
    # A piece that starts outside a period reaches the next one at the earliest; a period that begins
    # on the day after the piece is not reached.
    first = days.select(*person, c("day").alias("start"), (c("period") + F.when(c("many"), 0).otherwise(1)).alias("first"))
    last = days.select(*person, c("day").alias("after"), (c("period") - c("begins")).alias("last"))
    drugs = (pieces.join(first, [*person, "start"]).join(last, [*person, "after"]).where("first <= last")
             .select(*person, "product_service_id", F.explode(F.sequence("first", "last")).alias("period"))
             .groupBy(*person, "period").agg(F.array_sort(F.collect_set("product_service_id")).alias("drugs")))
    return periods.join(drugs, [*person, "period"]).select(*person, "period_start", "period_end", "max_drugs", "drugs")


def polypharmacy_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return polypharmacy_periods(staging.settled_drug_events(raw.drug_event_raw(spark, root)))


def monthly_drug_spend(events: DataFrame) -> DataFrame:
    """Fills and spending per calendar month with a year-to-date running total."""
    c = F.col
    per = (events.where(c("service_date").isNotNull())
           .groupBy(F.trunc("service_date", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("fills"), F.count_distinct("beneficiary_id").alias("beneficiaries"),
                _money("total_cost").alias("total_cost"), _money("part_d_paid_amount").alias("plan_paid"),
                _money("patient_paid_amount").alias("patient_paid")))
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("ytd_total_cost", F.sum("total_cost").over(w).cast("decimal(20,2)"))


def monthly_drug_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_drug_spend(_events(spark, root))


def early_refills(events: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Refills of a drug that come before ``threshold`` of the previous supply is used.

    Each event is compared with the pair's previous event by fill date, then event id
    (``sequences.previous_row``, balanced even for a very active pair).
    """
    c = F.col
    keys = ["beneficiary_id", "product_service_id"]
    base = events.where(c("beneficiary_id").isNotNull() & c("product_service_id").isNotNull()
                        & c("service_date").isNotNull()).select(
        *keys, "prescription_event_id", "service_date", "days_supply")
    seq = sequences.previous_row(base, keys, ["service_date", "prescription_event_id"],
                                 ["prescription_event_id", "service_date", "days_supply"])
    elapsed = F.datediff("service_date", "previous_service_date")
    early = c("has_previous") & (c("previous_days_supply") > 0) & \
        (elapsed < c("previous_days_supply") * F.lit(threshold))
    return seq.where(early).select(
        *keys, "prescription_event_id", c("previous_prescription_event_id").alias("previous_event_id"),
        "service_date", "previous_service_date", "previous_days_supply",
        (c("previous_days_supply") - elapsed).cast("int").alias("days_early"))


def early_refills_job(spark: SparkSession, root: str) -> DataFrame:
    return early_refills(_events(spark, root))


def refill_gap_distribution(events: DataFrame) -> DataFrame:
    """How the days between consecutive fills of a product by one person are distributed."""
    c = F.col
    keys = ["beneficiary_id", "product_service_id"]
    fills = events.where(c("beneficiary_id").isNotNull() & c("product_service_id").isNotNull()
                         & c("service_date").isNotNull()).select(*keys, "service_date")
    gaps = (sequences.previous_row(fills, keys, ["service_date"], ["service_date"]).where("has_previous")
            .groupBy("product_service_id", F.datediff("service_date", "previous_service_date").alias("gap_days"))
            .agg(F.count(F.lit(1)).alias("gaps")))
    # One row per length in days, so a product's window stays short.
    product = Window.partitionBy("product_service_id")
    total = F.sum("gaps").over(product)
    up_to = F.sum("gaps").over(product.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0))
    return gaps.select("product_service_id", "gap_days", "gaps", (c("gaps") / total).alias("share"),
                       (up_to / total).alias("cumulative_share"))


def refill_gap_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return refill_gap_distribution(staging.settled_drug_events(raw.drug_event_raw(spark, root)))


def late_event_counts(drug_raw_df: DataFrame, late_days: int = 30) -> DataFrame:
    """How late raw Part D rows land after their fill date, per fill month (repeats count)."""
    c = F.col
    typed = staging.stg_part_d_events(drug_raw_df, keep=("delivered_at",)).where(c("service_date").isNotNull())
    delay = F.datediff(utc_date("delivered_at"), "service_date")
    return (typed.select(F.trunc("service_date", "month").alias("month"), delay.alias("d"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("events"),
                                  F.count_if(c("d") > late_days).alias("late_events"),
                                  F.max("d").cast("int").alias("max_delay_days")))


def late_event_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return late_event_counts(raw.drug_event_raw(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_EVENTS = f"({staging.DRUG_EVENTS_SQL})"

_CLASS = ("CASE upper(brand_generic_code) WHEN 'B' THEN 'brand' WHEN 'G' THEN 'generic' ELSE 'unknown' END")

TOP_DRUGS_SQL = f"""
WITH per AS (SELECT CAST(year(service_date) AS INTEGER) AS year, product_service_id, count(*) AS fills,
                    count(DISTINCT beneficiary_id) AS beneficiaries,
                    CAST(coalesce(sum(total_cost), 0) AS DECIMAL(20,2)) AS total_cost
             FROM {_EVENTS} WHERE product_service_id IS NOT NULL AND service_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_cost DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM r WHERE rank <= 10
"""

BRAND_GENERIC_SHARE_SQL = f"""
WITH e AS (SELECT CAST(year(service_date) AS INTEGER) AS year, {_CLASS} AS cls, total_cost FROM {_EVENTS}
           WHERE service_date IS NOT NULL),
g AS (SELECT year, count(*) AS fills, count(*) FILTER (WHERE cls = 'brand') AS brand_fills, count(*) FILTER (WHERE cls = 'generic') AS generic_fills,
             count(*) FILTER (WHERE cls = 'unknown') AS unknown_fills,
             coalesce(sum(CASE WHEN cls = 'brand' THEN total_cost END), 0) AS bc,
             sum(CASE WHEN cls IN ('brand', 'generic') THEN total_cost END) AS bgc
      FROM e GROUP BY year)
SELECT year, fills, brand_fills, generic_fills, unknown_fills,
       CASE WHEN brand_fills + generic_fills > 0 THEN brand_fills / (brand_fills + generic_fills) END AS brand_share,
       CASE WHEN bgc <> 0 THEN CAST(bc AS DOUBLE) / CAST(bgc AS DOUBLE) END AS brand_cost_share
FROM g
"""

PATIENT_COST_SHARE_SQL = f"""
WITH g AS (SELECT CAST(year(service_date) AS INTEGER) AS year, {_CLASS} AS brand_class, count(*) AS fills,
                  CAST(coalesce(sum(total_cost), 0) AS DECIMAL(20,2)) AS total_cost,
                  CAST(coalesce(sum(part_d_paid_amount), 0) AS DECIMAL(20,2)) AS plan_paid,
                  CAST(coalesce(sum(patient_paid_amount), 0) AS DECIMAL(20,2)) AS patient_paid
           FROM {_EVENTS} WHERE service_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN total_cost <> 0 THEN CAST(patient_paid AS DOUBLE) / CAST(total_cost AS DOUBLE) END AS patient_share
FROM g
"""

DRUG_DAYS_COVERED_SQL = f"""
WITH f AS (SELECT beneficiary_id, product_service_id, service_date AS s,
                  service_date + CAST(days_supply - 1 AS INTEGER) AS e
           FROM {_EVENTS}
           WHERE beneficiary_id IS NOT NULL AND product_service_id IS NOT NULL AND service_date IS NOT NULL
             AND days_supply > 0),
p AS (SELECT beneficiary_id, product_service_id, CAST(year(s) AS INTEGER) AS year, count(*) AS fills,
             min(s) AS first_fill FROM f GROUP BY 1, 2, 3),
d AS (SELECT DISTINCT beneficiary_id, product_service_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
      FROM f),
c AS (SELECT p.beneficiary_id, p.product_service_id, p.year, count(d.day) AS covered_days
      FROM p LEFT JOIN d ON d.beneficiary_id = p.beneficiary_id AND d.product_service_id = p.product_service_id
       AND d.day BETWEEN p.first_fill AND make_date(p.year, 12, 31)
      GROUP BY 1, 2, 3)
SELECT p.beneficiary_id, p.product_service_id, p.year, p.fills, c.covered_days,
       CAST(make_date(p.year, 12, 31) - p.first_fill + 1 AS BIGINT) AS period_days,
       c.covered_days / (make_date(p.year, 12, 31) - p.first_fill + 1) AS pdc
FROM p JOIN c USING (beneficiary_id, product_service_id, year)
"""

MONTHLY_DRUG_SPEND_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, count(*) AS fills,
                  count(DISTINCT beneficiary_id) AS beneficiaries,
                  CAST(coalesce(sum(total_cost), 0) AS DECIMAL(20,2)) AS total_cost,
                  CAST(coalesce(sum(part_d_paid_amount), 0) AS DECIMAL(20,2)) AS plan_paid,
                  CAST(coalesce(sum(patient_paid_amount), 0) AS DECIMAL(20,2)) AS patient_paid
           FROM {_EVENTS} WHERE service_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(sum(total_cost) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(20,2)) AS ytd_total_cost
FROM m
"""

EARLY_REFILLS_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS}
           WHERE beneficiary_id IS NOT NULL AND product_service_id IS NOT NULL AND service_date IS NOT NULL),
s AS (SELECT beneficiary_id, product_service_id, prescription_event_id, service_date,
             lag(prescription_event_id) OVER w AS previous_event_id, lag(service_date) OVER w AS previous_service_date,
             lag(days_supply) OVER w AS previous_days_supply, row_number() OVER w AS rn
      FROM e WINDOW w AS (PARTITION BY beneficiary_id, product_service_id
                          ORDER BY service_date, prescription_event_id NULLS FIRST))
SELECT beneficiary_id, product_service_id, prescription_event_id, previous_event_id, service_date,
       previous_service_date, previous_days_supply,
       CAST(previous_days_supply - (service_date - previous_service_date) AS INTEGER) AS days_early
FROM s WHERE rn > 1 AND previous_days_supply > 0
  AND (service_date - previous_service_date) < 0.75 * previous_days_supply
"""

LATE_EVENT_COUNTS_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', service_date) AS DATE) AS month,
                  CAST(CAST(timezone('UTC', r_delivered_at) AS DATE) - service_date AS INTEGER) AS d
           FROM ({staging.staging_sql(specs.STG_PART_D_EVENTS, "drug_event_raw",
                                      extra="delivered_at AS r_delivered_at")})
           WHERE service_date IS NOT NULL)
SELECT month, count(*) AS events, count(*) FILTER (WHERE d > 30) AS late_events, max(d) AS max_delay_days FROM t GROUP BY month
"""
