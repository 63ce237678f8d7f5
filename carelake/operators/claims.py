"""Claim analytics: the claim grain, facts, utilization, spending and provider views.

All inputs start from *claim lines*: staged claims where exact repeated raw rows count
once (``staging.claim_lines``). Aggregations are partial (map-side combine), so heavy
beneficiaries and the large providers reduce before the shuffle. The claim-type code list
is small enough for Spark to broadcast it by its file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import specs
from carelake.functions import codes
from carelake.functions.times import utc_date
from carelake.operators import sequences, silver, staging, stats
from carelake.sources import raw
from carelake.tables import folder_exists, job_table, write_table

AMOUNTS = [("payment_amount", "claim_payment_amount"), ("charge_amount", "total_charge_amount"),
           ("primary_payer_amount", "primary_payer_paid_amount"), ("deductible_amount", "deductible_amount"),
           ("coinsurance_amount", "coinsurance_amount")]


def claim_headers(lines: DataFrame) -> DataFrame:
    """One row per non-NULL claim id: line count, service span and summed amounts.

    Identifying fields take the smallest non-NULL value among the claim's lines.
    """
    c = F.col
    return (lines.where(c("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("beneficiary_id").alias("beneficiary_id"),
        F.min("claim_type_cd").alias("claim_type_cd"),
        F.min("provider_number").alias("provider_number"),
        F.min("source_file").alias("source_file"),
        F.min("claim_start_date").alias("claim_start_date"),
        F.max("claim_end_date").alias("claim_end_date"),
        *[F.sum(src).alias(name) for name, src in AMOUNTS]))


def claim_line_table_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the typed claim lines once; the jobs below read them from there as ``lines_table``."""
    return write_table(staging.typed_claim_lines(raw.claim_raw(spark, root)), target or job_table(spark, "claim_lines"))


def lines_from_lake(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    """Typed claim lines from the table at ``lines_table``; without one, from the session's own.

    The first job of a session that needs the lines of a lake writes them, and later ones read them, so repeated
    raw rows are removed once. Raw files that are new or changed lead to a new table.
    """
    if lines_table:
        return spark.read.parquet(lines_table)
    view = f"claim_lines_{raw.files_fingerprint(spark, root, raw.CLAIM_RAW)}"
    written = spark.table(view).inputFiles() if spark.catalog.tableExists(view) else []
    if not written or not folder_exists(spark, written[0]):
        claim_line_table_job(spark, root).createOrReplaceTempView(view)
    return spark.table(view)


def headers_from_lake(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return claim_headers(lines_from_lake(spark, root, lines_table))


def claim_headers_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return headers_from_lake(spark, root, lines_table)


def with_category(df: DataFrame, codes_df: DataFrame, code_col: str = "claim_type_cd") -> DataFrame:
    """Add the setting ``category`` of each claim type code; 'UNKNOWN' when NULL or unlisted."""
    cats = codes_df.select(F.col("code").alias("_code"), F.col("category").alias("_category"))
    joined = df.join(cats, F.col(code_col) == F.col("_code"), "left")
    return joined.withColumn("category", F.coalesce("_category", F.lit("UNKNOWN"))).drop("_code", "_category")


def claim_facts(headers: DataFrame, silver_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Each claim header with its setting category and the beneficiary's current demographics.

    Silver has one row per beneficiary, so the left join never multiplies headers.
    """
    people = silver_df.where(F.col("beneficiary_id").isNotNull()).select(
        "beneficiary_id", "state_code", "gender", "age", F.lit(True).alias("_known"))
    facts = with_category(headers, codes_df).join(people, "beneficiary_id", "left")
    return facts.select("claim_id", "beneficiary_id", "claim_type_cd", "category",
                        F.year("claim_start_date").alias("claim_year"), "payment_amount",
                        "state_code", "gender", "age",
                        F.coalesce("_known", F.lit(False)).alias("known_beneficiary"))


def claim_facts_job(spark: SparkSession, root: str, target: str | None = None, lines_table: str | None = None) -> DataFrame:
    """Build the claim fact table and write it partitioned by claim year."""
    facts = claim_facts(headers_from_lake(spark, root, lines_table), silver.silver_from_raw(raw.beneficiary_raw(spark, root)),
                        raw.claim_type_codes(spark, root))
    written = write_table(facts, target or job_table(spark, "claim_facts"), partition_by=["claim_year"])
    return written.select("claim_id", "beneficiary_id", "claim_type_cd", "category",
                          F.col("claim_year").cast("int"), "payment_amount", "state_code", "gender", "age",
                          "known_beneficiary")


def _diagnosis_categories(lines: DataFrame) -> DataFrame:
    return lines.select("*", *[codes.diagnosis_category(f"diagnosis_code_{i}").alias(f"_cat{i}") for i in (1, 2, 3)])


def diagnosed(lines: DataFrame) -> DataFrame:
    """Each diagnosis category of each claim line, with the beneficiary and the start of service."""
    return (_diagnosis_categories(lines)
            .where(F.col("beneficiary_id").isNotNull() & F.col("claim_start_date").isNotNull())
            .select("beneficiary_id", "claim_start_date", F.explode(F.array("_cat1", "_cat2", "_cat3")).alias("category"))
            .where(F.col("category").isNotNull()))


def chronic_condition_prevalence(lines: DataFrame, stg_beneficiaries_df: DataFrame) -> DataFrame:
    """Share of enrolled beneficiaries with each diagnosis category, per year."""
    cats = diagnosed(lines).withColumn("year", F.year("claim_start_date"))
    having = cats.groupBy("year", "category").agg(F.count_distinct("beneficiary_id").alias("beneficiaries"))
    enrolled = (stg_beneficiaries_df.groupBy("enrollment_year")
                .agg(F.count_distinct("beneficiary_id").alias("enrolled"))
                .select(F.col("enrollment_year").try_cast("int").alias("year"), "enrolled"))
    out = having.join(enrolled, "year", "left").withColumn("enrolled", F.coalesce("enrolled", F.lit(0)))
    return out.select("year", "category", "beneficiaries", F.col("enrolled").cast("bigint"),
                      F.when(F.col("enrolled") > 0, F.col("beneficiaries") / F.col("enrolled")).alias("prevalence"))


def chronic_condition_prevalence_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return chronic_condition_prevalence(lines_from_lake(spark, root, lines_table),
                                        staging.stg_beneficiaries(raw.beneficiary_raw(spark, root)))


def diagnosis_pairs(lines: DataFrame) -> DataFrame:
    """Co-occurring diagnosis categories on one claim line (unordered pairs).

    A line has at most three categories, so each line yields at most three pairs; no join
    or all-pairs expansion over groups is needed.
    """
    cats = _diagnosis_categories(lines)

    def pair(a, b):
        x, y = F.col(a), F.col(b)
        return F.when(x.isNotNull() & y.isNotNull() & (x != y),
                      F.struct(F.least(x, y).alias("category_a"), F.greatest(x, y).alias("category_b")))

    pairs = F.array_distinct(F.filter(F.array(pair("_cat1", "_cat2"), pair("_cat1", "_cat3"), pair("_cat2", "_cat3")),
                                      lambda p: p.isNotNull()))
    exploded = cats.select("beneficiary_id", F.explode(pairs).alias("p")).select("p.*", "beneficiary_id")
    return exploded.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("beneficiary_id").alias("beneficiaries"))


def diagnosis_pairs_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return diagnosis_pairs(lines_from_lake(spark, root, lines_table))


def utilization_by_person_year(headers: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Claims, service days and payments per beneficiary, year and setting."""
    c = F.col
    base = headers.where(c("beneficiary_id").isNotNull() & c("claim_start_date").isNotNull())
    days = F.when(c("claim_end_date") >= c("claim_start_date"),
                  F.datediff("claim_end_date", "claim_start_date") + 1)
    return (with_category(base, codes_df)
            .groupBy("beneficiary_id", F.year("claim_start_date").alias("year"), "category")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("service_days"),
                 F.sum("payment_amount").cast("decimal(20,2)").alias("payment_amount")))


def utilization_by_person_year_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return utilization_by_person_year(headers_from_lake(spark, root, lines_table), raw.claim_type_codes(spark, root))


# Readmission look-ahead, in days after discharge.
READMIT_DAYS = 30


def inpatient_readmissions(headers: DataFrame, codes_df: DataFrame, window_days: int = READMIT_DAYS) -> DataFrame:
    """Inpatient stays followed by another admission of the same person within ``window_days``.

    A range self-join is replaced by a sort: each stay contributes a probe at discharge + 1
    and a candidate at its admission. Within a beneficiary and a ``window_days``-wide time
    bucket, the first candidate at or after a probe is its earliest readmission. Candidates
    are copied into the previous bucket as well, so every probe sees the whole window; a
    person's stays are spread over many buckets instead of one task.
    """
    c = F.col
    stays = (with_category(headers, codes_df)
             .where((c("category") == "INP") & c("beneficiary_id").isNotNull()
                    & c("claim_start_date").isNotNull() & c("claim_end_date").isNotNull()
                    & (c("claim_end_date") >= c("claim_start_date")))
             .select("claim_id", "beneficiary_id", "claim_start_date", c("claim_end_date").alias("discharge_date")))
    day = F.unix_date
    probes = stays.select("beneficiary_id", (day(c("discharge_date")) + 1).alias("t"), F.lit(0).alias("kind"),
                          "claim_id", "discharge_date", F.lit(None).cast("struct<start:date,id:string>").alias("cand"))
    cands = stays.select("beneficiary_id", day(c("claim_start_date")).alias("t"), F.lit(1).alias("kind"),
                         F.lit(None).cast("string").alias("claim_id"), F.lit(None).cast("date").alias("discharge_date"),
                         F.struct(c("claim_start_date").alias("start"), c("claim_id").alias("id")).alias("cand"))
    bucket = F.floor(c("t") / window_days)
    events = probes.withColumn("bucket", bucket).unionByName(
        cands.withColumn("bucket", F.explode(F.array(bucket, bucket - 1))))
    # From the latest event back: a frame that only grows keeps a person with many stays linear.
    w = (Window.partitionBy("beneficiary_id", "bucket").orderBy(F.desc("t"), F.desc("kind"), F.desc("cand.id"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("next", F.last("cand", ignorenulls=True).over(w)).where(c("kind") == 0)
    gap = F.datediff(c("next.start"), c("discharge_date"))
    hit = c("next").isNotNull() & (gap >= 1) & (gap <= window_days)
    return found.select("claim_id", "beneficiary_id", "discharge_date", hit.alias("readmitted"),
                        F.when(hit, c("next.id")).alias("next_claim_id"),
                        F.when(hit, gap).cast("int").alias("days_to_readmit"))


def inpatient_readmissions_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return inpatient_readmissions(headers_from_lake(spark, root, lines_table), raw.claim_type_codes(spark, root))


def readmission_rates(readmissions: DataFrame) -> DataFrame:
    """Inpatient stays and 30-day readmissions per discharge year, with the readmission rate."""
    c = F.col
    return (readmissions.groupBy(F.year("discharge_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("stays"), F.count_if(c("readmitted")).alias("readmitted"))
            .withColumn("readmission_rate", c("readmitted") / c("stays")))


def readmission_rates_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return readmission_rates(inpatient_readmissions_job(spark, root, lines_table))


def claim_landing_lag(claim_raw_df: DataFrame) -> DataFrame:
    """How late claim lines land after their service ends, per accepted claim type and year.

    Over staged lines with exact repeats counted once and both the end date and the type
    present: lines, the exact median and 90th percentile (values at ranks ``ceil(q * n)``)
    of days from ``claim_end_date`` to the UTC landing date, and the share landing more
    than 90 days after the service ended.
    """
    c = F.col
    lines = staging.claim_lines(claim_raw_df, keep=("delivered_at",))
    base = lines.where(codes.is_accepted_claim_type(c("claim_type_cd")) & c("claim_end_date").isNotNull()).select(
        "claim_type_cd", F.year("claim_end_date").alias("year"),
        F.datediff(utc_date("delivered_at"), "claim_end_date").alias("lag_days"))
    base = write_table(base, job_table(base.sparkSession, "landing_lag"))
    q = stats.exact_quantiles(base, ["claim_type_cd", "year"], "lag_days",
                              {"median_lag_days": "0.5", "p90_lag_days": "0.9"})
    late = base.groupBy("claim_type_cd", "year").agg(F.count(F.lit(1)).alias("lines"),
                                                      F.count_if(c("lag_days") > 90).alias("_late"))
    return late.join(q, ["claim_type_cd", "year"]).select(
        "claim_type_cd", "year", "lines", "median_lag_days", "p90_lag_days",
        (c("_late") / c("lines")).alias("late_share"))


def claim_landing_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_landing_lag(raw.claim_raw(spark, root))


VALUATION_MONTH = "2025-06"


def claims_completion_forecast(lines: DataFrame, valuation: str = VALUATION_MONTH) -> DataFrame:
    """Final cost of each service month, estimated from what was paid by the ``valuation`` month.

    Claims keep landing for months. For each delay, the months old enough to show it tell by
    which factor payments still grow from one month of delay to the next; a younger month is
    multiplied by the factors that it has yet to see. Lines are first summed per service month
    and delay, so all later steps work on a table the size of the calendar. ``lines`` need
    ``delivered_at``.
    """
    c = F.col
    at = F.to_date(F.lit(f"{valuation}-01"))
    months = lambda a, b: (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)
    month, landed = F.trunc("claim_start_date", "month"), utc_date("delivered_at")
    cells = (lines.where(c("claim_payment_amount").isNotNull() & (month <= at))
             .groupBy(month.alias("month"), F.greatest(months(landed, month), F.lit(0)).alias("delay"),
                      F.coalesce(months(landed, at) <= 0, F.lit(False)).alias("in_time"))
             .agg(F.sum("claim_payment_amount").alias("paid")))
    cells = write_table(cells, job_table(lines.sparkSession, "paid_by_delay"))
    totals = cells.groupBy("month").agg(F.sum("paid").cast("decimal(20,2)").alias("landed_total")).withColumn("age", months(at, c("month")))
    in_time = cells.where("in_time").select("month", "delay", "paid")
    w = Window.partitionBy("month").orderBy("delay")
    paid = (totals.select("month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay")).join(in_time, ["month", "delay"], "left")
            .withColumn("paid", F.coalesce(F.sum("paid").over(w), F.lit(0)).cast("decimal(20,2)"))
            .withColumn("next", F.lead("paid").over(w)))
    grown, base = F.sum("next").cast("double"), F.sum("paid").cast("double")
    factors = (paid.where(c("delay") < c("age")).groupBy(c("delay").alias("age"))
               .agg(F.when(base > 0, grown / base).otherwise(1.0).alias("factor")))
    # One row per month of delay.
    growth = factors.select("age", F.product("factor").over(Window.orderBy(F.desc("age"))).alias("growth"))
    to_date = paid.where(c("delay") == c("age")).select("month", c("paid").alias("paid_to_date"))
    return totals.join(to_date, "month").join(growth, "age", "left").select(
        "month", "age", "paid_to_date", (c("paid_to_date").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("expected_total"),
        "landed_total")


def claims_completion_forecast_job(spark: SparkSession, root: str, valuation: str = VALUATION_MONTH) -> DataFrame:
    return claims_completion_forecast(staging.typed_claim_lines(raw.claim_raw(spark, root)), valuation)


def spending_by_type_year(lines: DataFrame) -> DataFrame:
    """Paid, charged and cost-sharing totals per accepted claim type and service year."""
    c = F.col
    base = lines.where(codes.is_accepted_claim_type(c("claim_type_cd")) & c("claim_start_date").isNotNull())
    return base.groupBy("claim_type_cd", F.year("claim_start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("claim_id").alias("claims"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.sum("claim_payment_amount").alias("payment"), F.sum("total_charge_amount").alias("charge"),
        F.sum("primary_payer_paid_amount").alias("primary_payer"), F.sum("deductible_amount").alias("deductible"),
        F.sum("coinsurance_amount").alias("coinsurance"))


def spending_by_type_year_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return spending_by_type_year(lines_from_lake(spark, root, lines_table))


def provider_claim_volume(lines: DataFrame) -> DataFrame:
    """Lines, claims, patients and payments per provider, with its share of all lines."""
    per = write_table(lines.groupBy("provider_number").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("claim_id").alias("claims"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.sum("claim_payment_amount").alias("payment")), job_table(lines.sparkSession, "provider_volume"))
    total = per.agg(F.sum("lines")).first()[0]
    return (per.where(F.col("provider_number").isNotNull())
            .withColumn("line_share", F.col("lines") / F.lit(total).cast("bigint")))


def provider_claim_volume_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return provider_claim_volume(lines_from_lake(spark, root, lines_table))


def provider_payment_percentiles(lines: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of line payments per provider (actual values)."""
    base = lines.where(F.col("provider_number").isNotNull())
    return stats.exact_quantiles(base, ["provider_number"], "claim_payment_amount", {"p50": "0.5", "p90": "0.9"})


def provider_payment_percentiles_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return provider_payment_percentiles(lines_from_lake(spark, root, lines_table))


def provider_payment_outliers(headers: DataFrame, min_claims: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Providers whose mean payment per claim sits more than ``z_limit`` deviations above peers."""
    c = F.col
    base = headers.where(c("provider_number").isNotNull() & c("payment_amount").isNotNull()
                         & codes.is_accepted_claim_type(c("claim_type_cd")))
    per = base.groupBy("claim_type_cd", "provider_number").agg(
        F.count(F.lit(1)).alias("claims"), F.avg("payment_amount").cast("double").alias("mean_payment"))
    peers = per.where(c("claims") >= min_claims)
    dist = peers.groupBy("claim_type_cd").agg(F.avg("mean_payment").alias("peer_mean"),
                                               F.stddev_pop("mean_payment").alias("peer_sd"))
    scored = peers.join(dist, "claim_type_cd").where(c("peer_sd") > 0).withColumn(
        "z", (c("mean_payment") - c("peer_mean")) / c("peer_sd"))
    return scored.where(c("z") > z_limit).select("claim_type_cd", "provider_number", "claims", "mean_payment",
                                                  "peer_mean", "peer_sd", "z")


def provider_payment_outliers_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return provider_payment_outliers(headers_from_lake(spark, root, lines_table))


def approx_payment_quantiles(stg_claims_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line payments per accepted claim type, by sketch.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the rank error is
    bounded by ``lines / accuracy`` and no group's values are ever held whole.
    """
    c = F.col
    base = stg_claims_df.where(codes.is_accepted_claim_type(c("claim_type_cd")) & c("claim_payment_amount").isNotNull())
    q = F.percentile_approx("claim_payment_amount", [0.5, 0.9, 0.99], accuracy)
    return base.groupBy("claim_type_cd").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "claim_type_cd", "lines", *[c("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_payment_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_payment_quantiles(staging.stg_claims(raw.claim_raw(spark, root)))


def provider_specialty_mix(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each provider's share of lines per diagnosis category beside that of its whole specialty.

    A line counts once for each of its categories. Lines are reduced to one count per provider
    and category first; the count with a NULL category is that of all the provider's lines.
    A provider has the specialty of its latest registration, NULL if it has none.
    """
    c = F.col
    latest = (registry.where(c("PRVDR_NUM").isNotNull()).groupBy(c("PRVDR_NUM").alias("provider_number"))
              .agg(F.max(F.struct("delivered_at", "PRVDR_SPCLTY_CD")).getField("PRVDR_SPCLTY_CD").alias("specialty")))
    categories = F.array_distinct(F.array_compact(F.array("_cat1", "_cat2", "_cat3")))
    counts = (_diagnosis_categories(lines.where(c("provider_number").isNotNull()))
              .select("provider_number", F.explode(F.array_append(categories, F.lit(None))).alias("category"))
              .groupBy("provider_number", "category").agg(F.count(F.lit(1)).alias("lines")))
    counts = write_table(counts.join(latest, "provider_number", "left"), job_table(lines.sparkSession, "specialty_mix"))
    by_specialty = counts.groupBy("specialty", "category").agg(F.sum("lines").alias("lines"))
    whole = by_specialty.where(c("category").isNull()).select(c("specialty").alias("_of"), c("lines").alias("_all"))
    peers = (by_specialty.where(c("category").isNotNull()).join(whole, c("specialty").eqNullSafe(c("_of")))
             .select("_of", c("category").alias("_category"), (c("lines") / c("_all")).alias("specialty_share")))
    own = counts.where(c("category").isNull()).select("provider_number", c("lines").alias("_own"))
    return (counts.where(c("category").isNotNull()).join(own, "provider_number")
            .join(peers, c("specialty").eqNullSafe(c("_of")) & (c("category") == c("_category")))
            .select("provider_number", "specialty", "category", "lines", (c("lines") / c("_own")).alias("share"),
                    "specialty_share"))


def provider_specialty_mix_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return provider_specialty_mix(lines_from_lake(spark, root, lines_table), raw.provider_registry(spark, root))


# Days without care after which a claim opens a new episode.
EPISODE_GAP_DAYS = 30


def care_episodes(headers: DataFrame, codes_df: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each beneficiary's claims joined into episodes, with their path through the settings.

    Claims are reduced to one row per person and start day. A day opens an episode if it comes
    more than ``gap_days`` after every end of the claims that started before it.
    """
    c = F.col
    person = ["beneficiary_id"]
    days = (with_category(headers, codes_df)
            .where(c("beneficiary_id").isNotNull() & (c("claim_end_date") >= c("claim_start_date")))
            .groupBy("beneficiary_id", c("claim_start_date").alias("start"))
            .agg(F.max("claim_end_date").alias("end"), F.count(F.lit(1)).alias("claims"),
                 F.sum("payment_amount").alias("paid"), F.collect_set("category").alias("categories")))
    days = sequences.max_before(days, person, ["start"], "end", "last_end")
    opens = c("last_end").isNull() | (F.datediff("start", "last_end") > gap_days)
    days = sequences.sum_through(days.withColumn("opens", opens.cast("int")), person, ["start"], "opens", "episode")
    # Only a day's first category carries its claims and payment.
    first = c("at") == 0
    steps = (days.select("*", F.posexplode("categories").alias("at", "category"))
             .groupBy("beneficiary_id", "episode", "category")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum(F.when(first, c("claims"))).alias("claims"),
                  F.sum(F.when(first, c("paid"))).alias("paid")))
    return steps.groupBy("beneficiary_id", "episode").agg(
        F.min("start").alias("episode_start"), F.max("end").alias("episode_end"), F.sum("claims").alias("claims"),
        F.sort_array(F.collect_list(F.struct("start", "category"))).getField("category").alias("path"),
        F.sum("paid").cast("decimal(20,2)").alias("payment_amount")).drop("episode")


def care_episodes_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return care_episodes(headers_from_lake(spark, root, lines_table), raw.claim_type_codes(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_LINES = f"({staging.CLAIM_LINES_SQL})"

CLAIM_HEADERS_SQL = f"""
SELECT claim_id, count(*) AS lines, min(beneficiary_id) AS beneficiary_id, min(claim_type_cd) AS claim_type_cd,
       min(provider_number) AS provider_number, min(source_file) AS source_file,
       min(claim_start_date) AS claim_start_date, max(claim_end_date) AS claim_end_date,
       sum(claim_payment_amount) AS payment_amount, sum(total_charge_amount) AS charge_amount,
       sum(primary_payer_paid_amount) AS primary_payer_amount, sum(deductible_amount) AS deductible_amount,
       sum(coinsurance_amount) AS coinsurance_amount
FROM {_LINES} WHERE claim_id IS NOT NULL GROUP BY claim_id
"""

_HEADERS = f"({CLAIM_HEADERS_SQL})"

CLAIM_FACTS_SQL = f"""
WITH s AS ({silver.SILVER_BENEFICIARIES_SQL})
SELECT h.claim_id, h.beneficiary_id, h.claim_type_cd, coalesce(k.category, 'UNKNOWN') AS category,
       CAST(year(h.claim_start_date) AS INTEGER) AS claim_year, h.payment_amount, s.state_code, s.gender, s.age,
       s.beneficiary_id IS NOT NULL AS known_beneficiary
FROM {_HEADERS} h LEFT JOIN claim_type_codes k ON k.code = h.claim_type_cd
LEFT JOIN s ON s.beneficiary_id = h.beneficiary_id
"""

_CATS = f"""
SELECT *, CASE WHEN length(n1) >= 3 THEN left(n1, 3) END AS c1, CASE WHEN length(n2) >= 3 THEN left(n2, 3) END AS c2,
       CASE WHEN length(n3) >= 3 THEN left(n3, 3) END AS c3
FROM (SELECT *, upper(regexp_replace(diagnosis_code_1, '[. ]', '', 'g')) AS n1,
             upper(regexp_replace(diagnosis_code_2, '[. ]', '', 'g')) AS n2,
             upper(regexp_replace(diagnosis_code_3, '[. ]', '', 'g')) AS n3 FROM {_LINES})
"""

CHRONIC_CONDITION_PREVALENCE_SQL = f"""
WITH x AS (SELECT CAST(year(claim_start_date) AS INTEGER) AS year, beneficiary_id, unnest([c1, c2, c3]) AS category
           FROM ({_CATS}) WHERE beneficiary_id IS NOT NULL AND claim_start_date IS NOT NULL),
h AS (SELECT year, category, count(DISTINCT beneficiary_id) AS beneficiaries FROM x WHERE category IS NOT NULL
      GROUP BY 1, 2),
e AS (SELECT CAST(enrollment_year AS INTEGER) AS year, count(DISTINCT beneficiary_id) AS enrolled
      FROM ({staging.STG_BENEFICIARIES_SQL}) GROUP BY 1)
SELECT h.year, h.category, h.beneficiaries, coalesce(e.enrolled, 0) AS enrolled,
       CASE WHEN coalesce(e.enrolled, 0) > 0 THEN h.beneficiaries / e.enrolled END AS prevalence
FROM h LEFT JOIN e USING (year)
"""

DIAGNOSIS_PAIRS_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS line_id, beneficiary_id, c1, c2, c3 FROM ({_CATS})),
c AS (SELECT DISTINCT line_id, beneficiary_id, unnest([c1, c2, c3]) AS cat FROM l),
p AS (SELECT a.line_id, a.beneficiary_id, a.cat AS category_a, b.cat AS category_b
      FROM c a JOIN c b ON a.line_id = b.line_id AND a.cat < b.cat)
SELECT category_a, category_b, count(*) AS lines, count(DISTINCT beneficiary_id) AS beneficiaries
FROM p GROUP BY 1, 2
"""

UTILIZATION_BY_PERSON_YEAR_SQL = f"""
SELECT h.beneficiary_id, CAST(year(h.claim_start_date) AS INTEGER) AS year, coalesce(k.category, 'UNKNOWN') AS category,
       count(*) AS claims,
       CAST(coalesce(sum(CASE WHEN h.claim_end_date >= h.claim_start_date
                              THEN h.claim_end_date - h.claim_start_date + 1 END), 0) AS BIGINT) AS service_days,
       CAST(sum(h.payment_amount) AS DECIMAL(20,2)) AS payment_amount
FROM {_HEADERS} h LEFT JOIN claim_type_codes k ON k.code = h.claim_type_cd
WHERE h.beneficiary_id IS NOT NULL AND h.claim_start_date IS NOT NULL
GROUP BY 1, 2, 3
"""

INPATIENT_READMISSIONS_SQL = f"""
WITH s AS (SELECT h.claim_id, h.beneficiary_id, h.claim_start_date, h.claim_end_date AS discharge_date
           FROM {_HEADERS} h JOIN claim_type_codes k ON k.code = h.claim_type_cd
           WHERE k.category = 'INP' AND h.beneficiary_id IS NOT NULL AND h.claim_start_date IS NOT NULL
             AND h.claim_end_date IS NOT NULL AND h.claim_end_date >= h.claim_start_date),
m AS (SELECT a.claim_id, b.claim_id AS next_id, b.claim_start_date - a.discharge_date AS gap,
             row_number() OVER (PARTITION BY a.claim_id ORDER BY b.claim_start_date, b.claim_id) AS rn
      FROM s a JOIN s b ON a.beneficiary_id = b.beneficiary_id
       AND b.claim_start_date - a.discharge_date BETWEEN 1 AND 30)
SELECT s.claim_id, s.beneficiary_id, s.discharge_date, m.next_id IS NOT NULL AS readmitted,
       m.next_id AS next_claim_id, CAST(m.gap AS INTEGER) AS days_to_readmit
FROM s LEFT JOIN m ON m.claim_id = s.claim_id AND m.rn = 1
"""

SPENDING_BY_TYPE_YEAR_SQL = f"""
SELECT claim_type_cd, CAST(year(claim_start_date) AS INTEGER) AS year, count(*) AS lines,
       count(DISTINCT claim_id) AS claims, count(DISTINCT beneficiary_id) AS beneficiaries,
       sum(claim_payment_amount) AS payment, sum(total_charge_amount) AS charge,
       sum(primary_payer_paid_amount) AS primary_payer, sum(deductible_amount) AS deductible,
       sum(coinsurance_amount) AS coinsurance
FROM {_LINES}
WHERE claim_type_cd IN ('10', '20', '30', '40', '50', '60', '61', '71', '72', '82') AND claim_start_date IS NOT NULL
GROUP BY 1, 2
"""

PROVIDER_CLAIM_VOLUME_SQL = f"""
SELECT provider_number, count(*) AS lines, count(DISTINCT claim_id) AS claims,
       count(DISTINCT beneficiary_id) AS beneficiaries, sum(claim_payment_amount) AS payment,
       count(*) / (SELECT count(*) FROM {_LINES}) AS line_share
FROM {_LINES} WHERE provider_number IS NOT NULL GROUP BY provider_number
"""

PROVIDER_PAYMENT_PERCENTILES_SQL = f"""
WITH r AS (SELECT provider_number, claim_payment_amount AS v,
                  row_number() OVER (PARTITION BY provider_number ORDER BY claim_payment_amount) AS rn,
                  count(*) OVER (PARTITION BY provider_number) AS n
           FROM {_LINES} WHERE provider_number IS NOT NULL AND claim_payment_amount IS NOT NULL)
SELECT provider_number, max(n) AS n, max(CASE WHEN rn = (n + 1) // 2 THEN v END) AS p50,
       max(CASE WHEN rn = (9 * n + 9) // 10 THEN v END) AS p90
FROM r GROUP BY provider_number
"""

PROVIDER_PAYMENT_OUTLIERS_SQL = f"""
WITH per AS (SELECT claim_type_cd, provider_number, count(*) AS claims, CAST(avg(payment_amount) AS DOUBLE) AS mean_payment
             FROM {_HEADERS}
             WHERE provider_number IS NOT NULL AND payment_amount IS NOT NULL
               AND claim_type_cd IN ('10', '20', '30', '40', '50', '60', '61', '71', '72', '82')
             GROUP BY 1, 2),
peers AS (SELECT * FROM per WHERE claims >= 20),
d AS (SELECT claim_type_cd, avg(mean_payment) AS peer_mean, stddev_pop(mean_payment) AS peer_sd FROM peers GROUP BY 1)
SELECT p.claim_type_cd, p.provider_number, p.claims, p.mean_payment, d.peer_mean, d.peer_sd,
       (p.mean_payment - d.peer_mean) / d.peer_sd AS z
FROM peers p JOIN d USING (claim_type_cd)
WHERE d.peer_sd > 0 AND (p.mean_payment - d.peer_mean) / d.peer_sd > 3
"""

READMISSION_RATES_SQL = f"""
SELECT CAST(year(discharge_date) AS INTEGER) AS year, count(*) AS stays, count(*) FILTER (WHERE readmitted) AS readmitted,
       count(*) FILTER (WHERE readmitted) / count(*) AS readmission_rate
FROM ({INPATIENT_READMISSIONS_SQL}) GROUP BY 1
"""

CLAIM_LANDING_LAG_SQL = f"""
WITH l AS ({staging.staging_sql(specs.STG_CLAIMS, "(SELECT DISTINCT * FROM claim_raw)",
                                extra="delivered_at AS r_delivered_at")}),
b AS (SELECT claim_type_cd, CAST(year(claim_end_date) AS INTEGER) AS year,
             CAST(CAST(timezone('UTC', r_delivered_at) AS DATE) - claim_end_date AS INTEGER) AS lag_days
      FROM l WHERE claim_type_cd IN ('10', '20', '30', '40', '50', '60', '61', '71', '72', '82')
        AND claim_end_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_type_cd, year ORDER BY lag_days) AS rn,
             count(*) OVER (PARTITION BY claim_type_cd, year) AS n FROM b)
SELECT claim_type_cd, year, max(n) AS lines, max(CASE WHEN rn = (n + 1) // 2 THEN lag_days END) AS median_lag_days,
       max(CASE WHEN rn = (9 * n + 9) // 10 THEN lag_days END) AS p90_lag_days,
       count(*) FILTER (WHERE lag_days > 90) / max(n) AS late_share
FROM r GROUP BY 1, 2
"""
