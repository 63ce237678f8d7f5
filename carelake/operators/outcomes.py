"""How beneficiaries fare: survival, costs of a condition, and care in the last year of life."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import claims, enrollment, silver, staging
from carelake.sources import raw

# Months of 30 days before death for which care is counted.
LAST_MONTHS = 12
MONTH_DAYS = 30


def survival_after_diagnosis(lines: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of survival after the first record of each diagnosis category.

    People who are not known to have died leave alive at the end of their last enrollment year. They
    are first counted by category and days followed, so the windows hold one row per day at most.
    """
    c = F.col
    onset = claims.diagnosed(lines).groupBy("beneficiary_id", "category").agg(F.min("claim_start_date").alias("onset"))
    last_day = F.coalesce("death_date", F.make_date(c("enrollment_year").try_cast("int"), F.lit(12), F.lit(31)))
    people = silver_df.select("beneficiary_id", last_day.alias("last_day"), c("death_date").isNotNull().alias("died"))
    followed = (onset.join(people, "beneficiary_id").where(c("onset") <= c("last_day"))
                .groupBy("category", F.datediff("last_day", "onset").alias("days"))
                .agg(F.count(F.lit(1)).alias("people"), F.count_if("died").alias("deaths")))
    category = Window.partitionBy("category")
    still = F.sum("people").over(category.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    so_far = category.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (followed.withColumn("at_risk", still).where(c("deaths") > 0)
            .withColumn("survival", F.product(1 - c("deaths") / c("at_risk")).over(so_far))
            .select("category", "days", "at_risk", "deaths", "survival"))


def survival_after_diagnosis_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    return survival_after_diagnosis(claims.lines_from_lake(spark, root, lines_table),
                                    silver.silver_from_raw(raw.beneficiary_raw(spark, root)))


def condition_excess_cost(stg: DataFrame, silver_df: DataFrame, costs: DataFrame, lines: DataFrame) -> DataFrame:
    """Yearly cost of people with a diagnosis category beside that of their peers without it.

    Peers have the same year, gender and ten-year age group. What the peers of a category cost is what
    their whole group costs less its people with the category, so no two people are compared.
    ``costs`` has one row per beneficiary and year.
    """
    c = F.col
    year = ["beneficiary_id", "enrollment_year"]
    group = ["enrollment_year", "gender", "age_group"]
    total = (c("medical_paid") + c("drug_cost")).cast("decimal(21,2)")
    yearly = costs.select("beneficiary_id", c("year").cast("bigint").alias("enrollment_year"), total.alias("total"))
    people = silver_df.select("beneficiary_id", "gender", F.year("birth_date").alias("birth_year"))
    members = (staging.person_years(stg).select(*year).join(people, "beneficiary_id", "left").join(yearly, year, "left")
               .select(*year, "gender", F.floor((c("enrollment_year") - c("birth_year")) / 10).alias("age_group"),
                       F.coalesce("total", F.lit(0)).alias("total")))
    having = claims.diagnosed(lines).select(
        "beneficiary_id", F.year("claim_start_date").cast("bigint").alias("enrollment_year"), "category").distinct()
    everyone = members.groupBy(*group).agg(F.count(F.lit(1)).alias("all_people"), F.sum("total").alias("all_cost"))
    with_it = members.join(having, year).groupBy(*group, "category").agg(
        F.count(F.lit(1)).alias("people"), F.sum("total").alias("cost"))
    everyone = everyone.select(*[c(name).alias(f"_{name}") for name in group], "all_people", "all_cost")
    same = [c(name).eqNullSafe(c(f"_{name}")) for name in group]
    peers = c("all_people") - c("people")
    peer_mean = (c("all_cost") - c("cost")).cast("double") / peers
    return (with_it.join(everyone, same).where(peers > 0).groupBy("enrollment_year", "category")
            .agg(F.sum("people").alias("people"), F.sum("cost").cast("double").alias("_cost"),
                 F.sum(c("people") * peer_mean).alias("_peer_cost"))
            .select("enrollment_year", "category", "people", (c("_cost") / c("people")).alias("mean_cost"),
                    (c("_peer_cost") / c("people")).alias("peer_cost"),
                    ((c("_cost") - c("_peer_cost")) / c("people")).alias("excess_cost")))


def condition_excess_cost_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    stg = staging.stg_beneficiaries(raw.beneficiary_raw(spark, root))
    lines = claims.lines_from_lake(spark, root, lines_table)
    events = staging.settled_drug_events(raw.drug_event_raw(spark, root))
    return condition_excess_cost(stg, silver.silver_beneficiaries(stg),
                                 enrollment.annual_cost(claims.claim_headers(lines), events), lines)


def end_of_life_spending(services: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Cost of care in each of the last twelve months of life, by year of death and care setting.

    ``services`` has one row per claim and drug fill (``enrollment.services``). People whose last months began
    before the first service on record are left out.
    """
    c = F.col
    dated = services.where(c("service_date").isNotNull())
    days = LAST_MONTHS * MONTH_DAYS - 1
    recorded_from = dated.agg(F.min("service_date")).scalar()
    died = (silver_df.where(c("beneficiary_id").isNotNull() & (F.datediff("death_date", recorded_from) >= days))
            .select("beneficiary_id", "death_date", F.year("death_date").alias("death_year")))
    deaths = died.groupBy("death_year").agg(F.count(F.lit(1)).alias("deaths"))
    before = F.datediff("death_date", "service_date")
    spent = (dated.join(died, "beneficiary_id").where(before.between(0, days))
             .groupBy("death_year", (F.floor(before / MONTH_DAYS) + 1).cast("int").alias("month"), "category")
             .agg(F.count_distinct("beneficiary_id").alias("people"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount")))
    return spent.join(deaths, "death_year").select(
        "death_year", "month", "category", "people", "amount", "deaths",
        (c("amount").cast("double") / c("deaths")).alias("mean_amount"))


def end_of_life_spending_job(spark: SparkSession, root: str, lines_table: str | None = None) -> DataFrame:
    services = enrollment.services(claims.headers_from_lake(spark, root, lines_table),
                                   staging.settled_drug_events(raw.drug_event_raw(spark, root)), raw.claim_type_codes(spark, root))
    return end_of_life_spending(services, silver.silver_from_raw(raw.beneficiary_raw(spark, root)))
