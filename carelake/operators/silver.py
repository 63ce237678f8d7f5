"""Silver beneficiaries: one cleaned, current record per beneficiary.

From the staged yearly snapshots, keep each person's latest snapshot (greatest enrollment
year, then the other staged columns in order, NULL lowest), then normalize codes, null out
sentinels, derive age and coverage flags and stamp validity and audit columns. The whole
build is one partial aggregate (one shuffle) followed by a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.functions import codes
from carelake.operators import staging
from carelake.sources import raw
from carelake.tables import job_table, write_table

SILVER_COLUMNS = [
    "beneficiary_id", "birth_date", "death_date", "gender", "race_code", "state_code", "county_code",
    "zip_code", "enrollment_year", "part_a_status", "part_b_status", "part_a_months", "part_b_months",
    "hmo_months", "part_d_months", "medicare_status", "dual_status", "age", "is_deceased",
    "has_full_coverage", "has_drug_coverage", "valid_from", "valid_to", "is_current",
    "dbt_updated_at", "dbt_updated_by",
]

MONTH_COLUMNS = ["part_a_months", "part_b_months", "hmo_months", "part_d_months"]


def clean_snapshot(df: DataFrame, as_of: str = specs.DEFAULT_AS_OF,
                   updated_at: str = specs.DEFAULT_UPDATED_AT,
                   updated_by: str = specs.DEFAULT_UPDATED_BY) -> DataFrame:
    """Apply the silver column rules to staged snapshot rows (one output row per input row)."""
    c = F.col
    full = specs.FULL_COVERAGE_STATUSES
    return df.select(
        c("beneficiary_id"), c("birth_date"), c("death_date"),
        codes.normalize_code("gender", specs.GENDER_CODES).alias("gender"),
        codes.normalize_code("race_code", specs.RACE_CODES).alias("race_code"),
        codes.nullify_sentinel("state_code", specs.STATE_SENTINEL).alias("state_code"),
        codes.nullify_sentinel("county_code", specs.COUNTY_SENTINEL).alias("county_code"),
        codes.normalize_zip("zip_code").alias("zip_code"),
        c("enrollment_year"), c("part_a_status"), c("part_b_status"),
        *[codes.nullify_sentinel(m, 0).alias(m) for m in MONTH_COLUMNS],
        c("medicare_status"), c("dual_status"),
        codes.year_diff(F.coalesce(c("death_date"), F.lit(as_of).cast("date")), c("birth_date")).alias("age"),
        c("death_date").isNotNull().alias("is_deceased"),
        F.coalesce(c("part_a_status").isin(full) & c("part_b_status").isin(full), F.lit(False))
        .alias("has_full_coverage"),
        F.coalesce(c("part_d_months") > 0, F.lit(False)).alias("has_drug_coverage"),
        c("loaded_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(updated_at).cast("timestamp_ntz").alias("dbt_updated_at"),
        F.lit(updated_by).alias("dbt_updated_by"),
    )


def silver_beneficiaries(stg: DataFrame, as_of: str = specs.DEFAULT_AS_OF,
                         updated_at: str = specs.DEFAULT_UPDATED_AT,
                         updated_by: str = specs.DEFAULT_UPDATED_BY) -> DataFrame:
    """One cleaned, current row per beneficiary (NULL ids form one group)."""
    latest = staging.latest_per_key(stg, ["beneficiary_id"], staging.SNAPSHOT_ORDER)
    return clean_snapshot(latest, as_of, updated_at, updated_by)


def silver_from_raw(beneficiary_raw_df: DataFrame, as_of: str = specs.DEFAULT_AS_OF,
                    loaded_at: str = specs.DEFAULT_LOADED_AT,
                    updated_at: str = specs.DEFAULT_UPDATED_AT,
                    updated_by: str = specs.DEFAULT_UPDATED_BY) -> DataFrame:
    """Silver beneficiaries straight from raw snapshots, default parameters."""
    stg = staging.stg_beneficiaries(beneficiary_raw_df, loaded_at)
    return silver_beneficiaries(stg, as_of, updated_at, updated_by)


def silver_beneficiaries_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build silver from the lake at ``root`` and write it as a table, replacing it in full."""
    silver = silver_from_raw(raw.beneficiary_raw(spark, root))
    return write_table(silver, target or job_table(spark, "silver_beneficiaries"))


# Reference SQL (DuckDB dialect): the silver build over the raw snapshot table.
SILVER_BENEFICIARIES_SQL = f"""
WITH stg AS ({staging.STG_BENEFICIARIES_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY enrollment_year DESC NULLS LAST,
      birth_date DESC NULLS LAST, death_date DESC NULLS LAST, gender DESC NULLS LAST, race_code DESC NULLS LAST,
      county_code DESC NULLS LAST, state_code DESC NULLS LAST, zip_code DESC NULLS LAST,
      part_a_status DESC NULLS LAST, part_b_status DESC NULLS LAST, part_a_months DESC NULLS LAST,
      part_b_months DESC NULLS LAST, hmo_months DESC NULLS LAST, part_d_months DESC NULLS LAST,
      medicare_status DESC NULLS LAST, dual_status DESC NULLS LAST) AS rn
    FROM stg) WHERE rn = 1)
SELECT beneficiary_id, birth_date, death_date,
  CASE WHEN gender IN ('1', '2') THEN gender ELSE 'U' END AS gender,
  CASE WHEN race_code IN ('1', '2', '3', '4', '5') THEN race_code ELSE 'U' END AS race_code,
  NULLIF(state_code, '99') AS state_code,
  NULLIF(county_code, '999') AS county_code,
  CASE WHEN length(trim(zip_code)) >= 5 THEN left(trim(zip_code), 5) END AS zip_code,
  enrollment_year, part_a_status, part_b_status,
  NULLIF(part_a_months, 0) AS part_a_months, NULLIF(part_b_months, 0) AS part_b_months,
  NULLIF(hmo_months, 0) AS hmo_months, NULLIF(part_d_months, 0) AS part_d_months,
  medicare_status, dual_status,
  CAST(year(coalesce(death_date, DATE '2025-06-30')) - year(birth_date) AS BIGINT) AS age,
  death_date IS NOT NULL AS is_deceased,
  coalesce(part_a_status IN ('10', '11') AND part_b_status IN ('10', '11'), false) AS has_full_coverage,
  coalesce(part_d_months > 0, false) AS has_drug_coverage,
  loaded_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current,
  TIMESTAMP '2025-04-17 08:39:50' AS dbt_updated_at, 'etl' AS dbt_updated_by
FROM latest
"""
