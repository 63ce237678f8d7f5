"""Enrollment and person-level views over beneficiaries.

Person-years (one kept snapshot per beneficiary and year) and silver come from
``staging`` and ``silver``; both are partial aggregates, so a beneficiary delivered many
times is reduced before any shuffle. Per-person windows (history, enrollment runs) are
bounded by one person's snapshot years.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import specs
from carelake.functions import codes
from carelake.operators import claims, silver, staging
from carelake.sources import raw
from carelake.tables import job_table

TRACKED = ["state_code", "county_code", "zip_code", "part_a_status", "part_b_status", "medicare_status",
           "dual_status"]


def _stg(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_beneficiaries(raw.beneficiary_raw(spark, root))


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_from_raw(raw.beneficiary_raw(spark, root))


def beneficiary_history(stg: DataFrame) -> DataFrame:
    """Slowly changing history (type 2) of location, entitlement and dual status by year.

    A year opens a new version when any tracked value differs from the previous year's,
    NULL equal to NULL.
    """
    c = F.col
    py = staging.person_years(stg).select(
        "beneficiary_id", "enrollment_year",
        codes.nullify_sentinel("state_code", specs.STATE_SENTINEL).alias("state_code"),
        codes.nullify_sentinel("county_code", specs.COUNTY_SENTINEL).alias("county_code"),
        codes.normalize_zip("zip_code").alias("zip_code"),
        "part_a_status", "part_b_status", "medicare_status", "dual_status")
    w = Window.partitionBy("beneficiary_id").orderBy("enrollment_year")
    same = None
    for t in TRACKED:
        eq = c(t).eqNullSafe(F.lag(t).over(w))
        same = eq if same is None else same & eq
    starts = py.withColumn("_new", F.when(F.lag("enrollment_year").over(w).isNull() | ~same, 1).otherwise(0)) \
        .where(c("_new") == 1)
    return starts.select(
        "beneficiary_id",
        F.row_number().over(w).cast("int").alias("version"),
        c("enrollment_year").alias("valid_from_year"),
        F.lead("enrollment_year").over(w).alias("valid_to_year"),
        F.lead("enrollment_year").over(w).isNull().alias("is_current"),
        *TRACKED)


def write_version(df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as a new version folder of the table at ``table_root`` and return it.

    Earlier versions are never touched; version names sort by write time.
    """
    name = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{table_root.rstrip('/')}/version={name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def beneficiary_history_job(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    return write_version(beneficiary_history(_stg(spark, root)), table_root or job_table(spark, "beneficiary_history"))


# Age bands, lower bound inclusive.
AGE_BANDS = [(None, 65, "under 65"), (65, 70, "65-69"), (70, 75, "70-74"), (75, 80, "75-79"), (80, 85, "80-84"),
             (85, None, "85+")]


def age_band(c) -> F.Column:
    age = F.col(c) if isinstance(c, str) else c
    expr = F.when(age.isNull(), F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def age_distribution(silver_df: DataFrame) -> DataFrame:
    """Current beneficiaries by age band and gender, with the share of all silver rows."""
    total = silver_df.select(F.count(F.lit(1))).scalar()
    return (silver_df.groupBy(age_band("age").alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("beneficiaries"))
            .withColumn("share", F.col("beneficiaries") / total))


def age_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return age_distribution(_silver(spark, root))


def location_rollup(silver_df: DataFrame) -> DataFrame:
    """Beneficiaries by state and county, with state subtotals and a grand total (ROLLUP)."""
    c = F.col
    rolled = silver_df.rollup("state_code", "county_code").agg(
        F.count(F.lit(1)).alias("beneficiaries"), F.count_if(c("is_deceased")).alias("deceased"),
        F.grouping_id().alias("_gid"))
    level = F.when(c("_gid") == 0, "county").when(c("_gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state_code", "county_code", "beneficiaries", "deceased")


def location_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return location_rollup(_silver(spark, root))


def mortality_by_year(stg: DataFrame) -> DataFrame:
    """Person-years and deaths per snapshot year, with the crude death rate."""
    py = staging.person_years(stg)
    return (py.groupBy("enrollment_year").agg(
        F.count(F.lit(1)).alias("beneficiaries"),
        F.count_if(F.year("death_date") == F.col("enrollment_year")).alias("deaths"))
        .withColumn("death_rate", F.col("deaths") / F.col("beneficiaries")))


def mortality_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return mortality_by_year(_stg(spark, root))


def dual_eligible_share(stg: DataFrame) -> DataFrame:
    """Share of person-years dually eligible, per snapshot year and cleaned state."""
    py = staging.person_years(stg)
    return (py.groupBy("enrollment_year",
                       codes.nullify_sentinel("state_code", specs.STATE_SENTINEL).alias("state_code"))
            .agg(F.count(F.lit(1)).alias("beneficiaries"), F.count_if(codes.is_dual("dual_status")).alias("dual"))
            .withColumn("dual_share", F.col("dual") / F.col("beneficiaries")))


def dual_eligible_share_job(spark: SparkSession, root: str) -> DataFrame:
    return dual_eligible_share(_stg(spark, root))


MONTHS = ["part_a_months", "part_b_months", "hmo_months", "part_d_months"]


def coverage_month_summary(stg: DataFrame) -> DataFrame:
    """Sum and mean of covered months per snapshot year (0 counts as 0 here)."""
    py = staging.person_years(stg)
    return py.groupBy("enrollment_year").agg(
        F.count(F.lit(1)).alias("person_years"),
        *[F.sum(m).cast("bigint").alias(f"{m}_sum") for m in MONTHS],
        *[F.avg(m).alias(f"{m}_mean") for m in MONTHS],
        F.count_if(F.col("part_d_months") > 0).alias("with_drug_coverage"))


def coverage_month_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_month_summary(_stg(spark, root))


def enrollment_gaps(stg: DataFrame) -> DataFrame:
    """Runs of consecutive enrollment years per beneficiary (gaps and islands)."""
    c = F.col
    pairs = stg.where(c("beneficiary_id").isNotNull() & c("enrollment_year").isNotNull()) \
        .select("beneficiary_id", "enrollment_year").distinct()
    w = Window.partitionBy("beneficiary_id").orderBy("enrollment_year")
    runs = (pairs.withColumn("_grp", c("enrollment_year") - F.row_number().over(w))
            .groupBy("beneficiary_id", "_grp")
            .agg(F.min("enrollment_year").alias("run_start"), F.max("enrollment_year").alias("run_end"),
                 F.count(F.lit(1)).alias("years")))
    wb = Window.partitionBy("beneficiary_id")
    wr = Window.partitionBy("beneficiary_id").orderBy("run_start")
    return runs.select("beneficiary_id", "run_start", "run_end", "years",
                       F.count(F.lit(1)).over(wb).alias("runs"),
                       (c("run_start") - F.lag("run_end").over(wr) - 1).alias("gap_before"))


def enrollment_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_gaps(_stg(spark, root))


def services(headers: DataFrame, events: DataFrame, codes_df: DataFrame) -> DataFrame:
    """One row per claim header and drug event, with its date, care setting and amount."""
    c = F.col
    of_claims = claims.with_category(headers, codes_df).select(
        F.lit("claim").alias("source"), c("claim_id").alias("record_id"), "beneficiary_id",
        c("claim_start_date").alias("service_date"), "category", c("payment_amount").cast("decimal(20,2)").alias("amount"))
    of_drugs = events.select(
        F.lit("drug_event").alias("source"), c("prescription_event_id").alias("record_id"), "beneficiary_id", "service_date",
        F.lit("DRUG").alias("category"), c("total_cost").cast("decimal(20,2)").alias("amount"))
    return of_claims.unionByName(of_drugs)


def annual_cost(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Claims, fills, medical and drug cost per beneficiary and year.

    Both sides are aggregated to one row per beneficiary and year before the full outer
    join, so heavy users never fan out.
    """
    c = F.col
    keys = ["beneficiary_id", "year"]
    medical = (headers.where(c("beneficiary_id").isNotNull() & c("claim_start_date").isNotNull())
               .groupBy("beneficiary_id", F.year("claim_start_date").alias("year"))
               .agg(F.count(F.lit(1)).alias("claims"), F.sum("payment_amount").alias("medical_paid")))
    drug = (events.where(c("beneficiary_id").isNotNull() & c("service_date").isNotNull())
            .groupBy("beneficiary_id", F.year("service_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("fills"), F.sum("total_cost").alias("drug_cost")))
    zero = F.lit(0).cast("decimal(20,2)")
    return medical.join(drug, keys, "full").select(
        *keys, F.coalesce("claims", F.lit(0)).alias("claims"), F.coalesce("fills", F.lit(0)).alias("fills"),
        F.coalesce(c("medical_paid").cast("decimal(20,2)"), zero).alias("medical_paid"),
        F.coalesce(c("drug_cost").cast("decimal(20,2)"), zero).alias("drug_cost"))


def beneficiary_annual_cost(headers: DataFrame, events: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Yearly medical and drug cost per beneficiary, with current gender and age."""
    c = F.col
    people = silver_df.where(c("beneficiary_id").isNotNull()).select("beneficiary_id", "gender", "age")
    return (annual_cost(headers, events)
            .withColumn("total", (c("medical_paid") + c("drug_cost")).cast("decimal(21,2)"))
            .join(people, "beneficiary_id", "left")
            .select("beneficiary_id", "year", "claims", "fills", "medical_paid", "drug_cost", "total", "gender", "age"))


def member_month_cost(stg: DataFrame, costs: DataFrame) -> DataFrame:
    """Medical and drug cost per covered member month, by snapshot year and state.

    ``costs`` has one row per beneficiary and year, like the person-years that it joins, so
    costs are never counted twice. Costs without a person-year are left out.
    """
    c = F.col
    months = lambda name: F.coalesce(name, F.lit(0))
    members = staging.person_years(stg).select(
        "beneficiary_id", "enrollment_year", F.nullif("state_code", F.lit(specs.STATE_SENTINEL)).alias("state_code"),
        F.greatest(months("part_a_months"), months("part_b_months")).alias("medical_months"),
        months("part_d_months").alias("drug_months"))
    costs = costs.select("beneficiary_id", c("year").cast("bigint").alias("enrollment_year"), "medical_paid", "drug_cost")
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(name)
    per_month = lambda cost, count: F.when(c(count) != 0, c(cost).cast("double") / c(count))
    return (members.join(costs, ["beneficiary_id", "enrollment_year"], "left").groupBy("enrollment_year", "state_code")
            .agg(F.count(F.lit(1)).alias("person_years"), F.sum("medical_months").alias("medical_months"),
                 F.sum("drug_months").alias("drug_months"), money("medical_paid"), money("drug_cost"))
            .withColumn("medical_per_month", per_month("medical_paid", "medical_months"))
            .withColumn("drug_per_month", per_month("drug_cost", "drug_months")))


def member_month_cost_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    events = staging.settled_drug_events(raw.drug_event_raw(spark, root))
    return member_month_cost(_stg(spark, root), annual_cost(claims.headers_from_lake(spark, root, lines_table), events))


def beneficiary_annual_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return beneficiary_annual_cost(claims.headers_from_lake(spark, root),
                                   staging.drug_events(raw.drug_event_raw(spark, root)), _silver(spark, root))


def service_after_death(headers: DataFrame, events: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Claims and drug fills dated after the beneficiary's recorded death."""
    c = F.col
    deaths = silver_df.where(c("beneficiary_id").isNotNull() & c("death_date").isNotNull()) \
        .select("beneficiary_id", "death_date")
    med = headers.select(F.lit("claim").alias("source"), c("claim_id").alias("record_id"), "beneficiary_id",
                         c("claim_start_date").alias("service_date"))
    rx = events.where(c("prescription_event_id").isNotNull()).select(
        F.lit("drug_event").alias("source"), c("prescription_event_id").alias("record_id"), "beneficiary_id",
        "service_date")
    return (med.unionByName(rx).join(deaths, "beneficiary_id")
            .where(c("service_date") > c("death_date"))
            .select("source", "record_id", "beneficiary_id", "service_date", "death_date",
                    F.datediff("service_date", "death_date").alias("days_after_death")))


def service_after_death_job(spark: SparkSession, root: str) -> DataFrame:
    return service_after_death(claims.headers_from_lake(spark, root),
                               staging.drug_events(raw.drug_event_raw(spark, root)), _silver(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_PY = f"({staging.PERSON_YEARS_SQL})"
_SILVER = f"({silver.SILVER_BENEFICIARIES_SQL})"

BENEFICIARY_HISTORY_SQL = f"""
WITH p AS (SELECT beneficiary_id, enrollment_year, NULLIF(state_code, '99') AS state_code,
                  NULLIF(county_code, '999') AS county_code,
                  CASE WHEN length(trim(zip_code)) >= 5 THEN left(trim(zip_code), 5) END AS zip_code,
                  part_a_status, part_b_status, medicare_status, dual_status FROM {_PY}),
l AS (SELECT *, lag(enrollment_year) OVER w AS py,
             (state_code, county_code, zip_code, part_a_status, part_b_status, medicare_status, dual_status)
               IS NOT DISTINCT FROM
             (lag(state_code) OVER w, lag(county_code) OVER w, lag(zip_code) OVER w, lag(part_a_status) OVER w,
              lag(part_b_status) OVER w, lag(medicare_status) OVER w, lag(dual_status) OVER w) AS same
      FROM p WINDOW w AS (PARTITION BY beneficiary_id ORDER BY enrollment_year)),
v AS (SELECT * FROM l WHERE py IS NULL OR NOT same)
SELECT beneficiary_id, CAST(row_number() OVER w AS INTEGER) AS version, enrollment_year AS valid_from_year,
       lead(enrollment_year) OVER w AS valid_to_year, lead(enrollment_year) OVER w IS NULL AS is_current,
       state_code, county_code, zip_code, part_a_status, part_b_status, medicare_status, dual_status
FROM v WINDOW w AS (PARTITION BY beneficiary_id ORDER BY enrollment_year)
"""

AGE_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 65 THEN 'under 65' WHEN age < 70 THEN '65-69'
                       WHEN age < 75 THEN '70-74' WHEN age < 80 THEN '75-79' WHEN age < 85 THEN '80-84'
                       ELSE '85+' END AS age_band, gender FROM {_SILVER})
SELECT age_band, gender, count(*) AS beneficiaries, count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY 1, 2
"""

LOCATION_ROLLUP_SQL = f"""
SELECT CASE grouping(state_code, county_code) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state_code, county_code, count(*) AS beneficiaries, count(*) FILTER (WHERE is_deceased) AS deceased
FROM {_SILVER} GROUP BY ROLLUP (state_code, county_code)
"""

MORTALITY_BY_YEAR_SQL = f"""
SELECT enrollment_year, count(*) AS beneficiaries, count(*) FILTER (WHERE year(death_date) = enrollment_year) AS deaths,
       count(*) FILTER (WHERE year(death_date) = enrollment_year) / count(*) AS death_rate
FROM {_PY} GROUP BY 1
"""

DUAL_ELIGIBLE_SHARE_SQL = f"""
SELECT enrollment_year, NULLIF(state_code, '99') AS state_code, count(*) AS beneficiaries,
       count(*) FILTER (WHERE dual_status IN ('01', '02', '03', '04', '05', '06', '07', '08')) AS dual,
       count(*) FILTER (WHERE dual_status IN ('01', '02', '03', '04', '05', '06', '07', '08')) / count(*) AS dual_share
FROM {_PY} GROUP BY 1, 2
"""

COVERAGE_MONTH_SUMMARY_SQL = f"""
SELECT enrollment_year, count(*) AS person_years,
       CAST(sum(part_a_months) AS BIGINT) AS part_a_months_sum, CAST(sum(part_b_months) AS BIGINT) AS part_b_months_sum,
       CAST(sum(hmo_months) AS BIGINT) AS hmo_months_sum, CAST(sum(part_d_months) AS BIGINT) AS part_d_months_sum,
       avg(part_a_months) AS part_a_months_mean, avg(part_b_months) AS part_b_months_mean,
       avg(hmo_months) AS hmo_months_mean, avg(part_d_months) AS part_d_months_mean,
       count(*) FILTER (WHERE part_d_months > 0) AS with_drug_coverage
FROM {_PY} GROUP BY 1
"""

ENROLLMENT_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT beneficiary_id, enrollment_year FROM ({staging.STG_BENEFICIARIES_SQL})
           WHERE beneficiary_id IS NOT NULL AND enrollment_year IS NOT NULL),
g AS (SELECT beneficiary_id, enrollment_year - row_number() OVER (PARTITION BY beneficiary_id ORDER BY enrollment_year)
             AS grp, enrollment_year FROM p),
r AS (SELECT beneficiary_id, min(enrollment_year) AS run_start, max(enrollment_year) AS run_end, count(*) AS years
      FROM g GROUP BY beneficiary_id, grp)
SELECT beneficiary_id, run_start, run_end, years, count(*) OVER (PARTITION BY beneficiary_id) AS runs,
       run_start - lag(run_end) OVER (PARTITION BY beneficiary_id ORDER BY run_start) - 1 AS gap_before
FROM r
"""

_HEADERS_SQL = f"""
SELECT claim_id, min(beneficiary_id) AS beneficiary_id, min(claim_start_date) AS claim_start_date,
       sum(claim_payment_amount) AS payment_amount
FROM ({staging.CLAIM_LINES_SQL}) WHERE claim_id IS NOT NULL GROUP BY claim_id
"""

BENEFICIARY_ANNUAL_COST_SQL = f"""
WITH m AS (SELECT beneficiary_id, CAST(year(claim_start_date) AS INTEGER) AS year, count(*) AS claims,
                  sum(payment_amount) AS medical_paid
           FROM ({_HEADERS_SQL}) WHERE beneficiary_id IS NOT NULL AND claim_start_date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT beneficiary_id, CAST(year(service_date) AS INTEGER) AS year, count(*) AS fills, sum(total_cost) AS drug_cost
      FROM ({staging.DRUG_EVENTS_SQL}) WHERE beneficiary_id IS NOT NULL AND service_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(m.beneficiary_id, d.beneficiary_id) AS beneficiary_id, coalesce(m.year, d.year) AS year,
             coalesce(m.claims, 0) AS claims, coalesce(d.fills, 0) AS fills,
             CAST(coalesce(m.medical_paid, 0) AS DECIMAL(20,2)) AS medical_paid,
             CAST(coalesce(d.drug_cost, 0) AS DECIMAL(20,2)) AS drug_cost
      FROM m FULL OUTER JOIN d ON m.beneficiary_id = d.beneficiary_id AND m.year = d.year)
SELECT j.*, CAST(medical_paid + drug_cost AS DECIMAL(21,2)) AS total, s.gender, s.age
FROM j LEFT JOIN {_SILVER} s ON s.beneficiary_id = j.beneficiary_id
"""

SERVICE_AFTER_DEATH_SQL = f"""
WITH s AS (SELECT beneficiary_id, death_date FROM {_SILVER} WHERE beneficiary_id IS NOT NULL AND death_date IS NOT NULL),
r AS (SELECT 'claim' AS source, claim_id AS record_id, beneficiary_id, claim_start_date AS service_date
      FROM ({_HEADERS_SQL})
      UNION ALL
      SELECT 'drug_event', prescription_event_id, beneficiary_id, service_date
      FROM ({staging.DRUG_EVENTS_SQL}) WHERE prescription_event_id IS NOT NULL)
SELECT r.source, r.record_id, r.beneficiary_id, r.service_date, s.death_date,
       CAST(r.service_date - s.death_date AS INTEGER) AS days_after_death
FROM r JOIN s USING (beneficiary_id) WHERE r.service_date > s.death_date
"""
