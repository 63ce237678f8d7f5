"""The gold layer: a beneficiary dimension with history and one fact table of claims and drug fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import claims, enrollment, staging
from carelake.sources import raw
from carelake.tables import job_table, write_table

FACT_COLUMNS = ["source", "record_id", "beneficiary_id", "service_date", "category", "amount", "version", "state_code",
                "dual_status"]


def service_facts(headers: DataFrame, events: DataFrame, codes_df: DataFrame, history: DataFrame) -> DataFrame:
    """One row per claim header and drug event, with the beneficiary's version in the year of service.

    Versions of a beneficiary never overlap, so no fact is multiplied. Facts without a valid
    version stay, with NULL attributes.
    """
    c = F.col
    versions = history.select(c("beneficiary_id").alias("_person"), "valid_from_year", "valid_to_year", "version", "state_code",
                              "dual_status")
    year = F.year("service_date")
    valid = (c("valid_from_year") <= year) & (c("valid_to_year").isNull() | (c("valid_to_year") > year))
    return (enrollment.services(headers, events, codes_df)
            .join(versions, (c("beneficiary_id") == c("_person")) & valid, "left").select(*FACT_COLUMNS))


def gold_layer_build_job(spark: SparkSession, root: str, dimension_root: str | None = None,
                         facts_target: str | None = None, lines_table: str | None = None) -> DataFrame:
    """Write the dimension as a new version, and the facts by year of service; return the facts."""
    history = enrollment.beneficiary_history_job(spark, root, dimension_root)
    facts = service_facts(claims.headers_from_lake(spark, root, lines_table),
                          staging.settled_drug_events(raw.drug_event_raw(spark, root)), raw.claim_type_codes(spark, root), history)
    return write_table(facts.withColumn("service_year", F.year("service_date")), facts_target or job_table(spark, "service_facts"),
                       partition_by=["service_year"]).select(*FACT_COLUMNS)
