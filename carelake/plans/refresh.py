"""From delivered beneficiary files to the silver beneficiary table, restartably.

1. Convert each delivered beneficiary CSV file to Parquet with its detected delimiter
   (``plans.convert``), replacing its folder.
2. Catalog the converted folders as one table: a recursive Parquet read with schema
   merging, so files lacking a column read NULL.
3. Stage the cataloged table as the ``stg_beneficiaries`` view.
4. Build silver and write it as a table, replacing the previous version in full.

Every write replaces its target, so a stop anywhere followed by a rerun yields the same
table with no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import silver, staging
from carelake.plans import convert
from carelake.session import work_dir
from carelake.sources import raw, storage
from carelake.tables import write_table

BENEFICIARY_PREFIX = "raw/beneficiary/"


def refresh_silver(landed: DataFrame, converted: str, silver_target: str) -> DataFrame:
    spark = landed.sparkSession
    deliveries = landed.where(F.col("path").startswith(BENEFICIARY_PREFIX))
    convert.convert_deliveries(deliveries, converted, delimiter=None, strict=False)
    cataloged = storage.read_converted(spark, f"{converted.rstrip('/')}/{BENEFICIARY_PREFIX.rstrip('/')}")
    stg = staging.publish_view(staging.stg_beneficiaries(cataloged), "stg_beneficiaries")
    return write_table(silver.silver_beneficiaries(stg), silver_target)


def delivery_to_silver_refresh_job(spark: SparkSession, root: str, converted: str | None = None,
                                   silver_target: str | None = None) -> DataFrame:
    base = work_dir(spark, "beneficiary-refresh")
    return refresh_silver(raw.landed_files(spark, root), converted or f"{base}/converted",
                          silver_target or f"{base}/silver_beneficiaries")
