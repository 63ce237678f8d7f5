"""From the delivered files of all three datasets to staged and silver tables and their test results.

Each step writes a table and then a record that it has finished, so a run that stops goes on with
the first step without a record. A run's folder is named after the delivered files that it found: the same
files lead back to the same run, and new ones start another.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.operators import quality, silver, staging
from carelake.plans import catalog, convert
from carelake.session import work_dir
from carelake.sources import archives, delimited, raw, storage
from carelake.tables import folder_exists, write_table

log = logging.getLogger(__name__)

# Each dataset's fields, and its delimiter (detected per file when None).
DATASETS = {
    "beneficiary": ([field for _, field, _, _ in specs.STG_BENEFICIARIES if field], None),
    "claims": (specs.CLAIM_RAW_FIELDS, delimited.PIPE),
    "part_d": (specs.DRUG_EVENT_RAW_FIELDS, delimited.PIPE),
}


class Steps:
    """The steps of one run, each with the table that it writes under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of a step, which is made unless the step has finished before."""
        record = f"{self.base}/_finished/{name}"
        if not folder_exists(self.spark, record):
            write_table(make(), f"{self.base}/{name}")
            write_table(self.spark.range(1), record)
            log.info("finished %s", name)
        return self.spark.read.parquet(f"{self.base}/{name}")


def run_name(landed: DataFrame) -> str:
    """A name that stays the same as long as the delivered files do."""
    mark = F.xxhash64("path", "length", "modification_time").cast("decimal(38,0)")
    files, total = landed.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"files-{files}-{abs(int(total or 0)):x}"


def _dataset(spark: SparkSession, name: str, status: DataFrame, converted: str) -> DataFrame:
    """The converted files of a dataset as one table over all their columns, with all fields that staging reads."""
    fields = DATASETS[name][0]
    if status.where("status = 'written'").isEmpty():
        return spark.createDataFrame([], ", ".join(f"`{field}` string" for field in fields))
    table = storage.read_converted(spark, f"{converted}/raw/{name}")
    return table.withColumns({field: F.lit(None).cast("string") for field in fields if field not in table.columns})


def refresh_lake(landed: DataFrame, base: str) -> DataFrame:
    """Refresh all tables and return the results of the declared tests.

    Publishes a view per dataset and the three staging views. The run's folder under ``base`` gets
    the status of each file, the silver table, the bronze quality report and the test results. A
    file that cannot be read, like a failed test, is reported and stops nothing.
    """
    spark = landed.sparkSession
    run = f"{base.rstrip('/')}/{run_name(landed)}"
    steps, tables = Steps(spark, run), {}
    for name, (_, delimiter) in DATASETS.items():
        files = landed.where(F.col("path").startswith(f"raw/{name}/"))
        if name == "part_d":
            files = files.where(~archives.is_zip_path())
        present = files.where(archives.is_zip_path() | archives.is_csv_path())
        nothing = "file string, rows bigint, corrupt bigint, status string"
        status = steps.table(f"status_{name}", lambda: spark.createDataFrame([], nothing) if present.isEmpty() else
                             convert.convert_deliveries(present, f"{run}/converted", delimiter, strict=False))
        tables[name] = _dataset(spark, name, status, f"{run}/converted")
        tables[name].createOrReplaceTempView(name)
    drift = steps.table("schema_drift", lambda: catalog.schema_drift(catalog.dataset_files(landed)))
    for row in drift.where("change = 'missing'").groupBy("dataset", "column").count().orderBy("dataset", "column").collect():
        log.warning("%s: column %s is missing from %d delivered files", row["dataset"], row["column"], row["count"])

    models = {
        "stg_beneficiaries": staging.publish_view(staging.stg_beneficiaries(tables["beneficiary"]), "stg_beneficiaries"),
        "stg_claims": staging.publish_view(staging.stg_claims(tables["claims"]), "stg_claims"),
        "stg_part_d_events": staging.publish_view(staging.stg_part_d_events(tables["part_d"]), "stg_part_d_events"),
    }
    models["silver_beneficiaries"] = steps.table(
        "silver_beneficiaries", lambda: silver.silver_beneficiaries(models["stg_beneficiaries"]))
    steps.table("bronze_quality_report", lambda: quality.bronze_quality_report(*tables.values()))
    return steps.table("model_tests", lambda: quality.run_model_tests(models))


def lake_refresh_with_tests_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Refresh the lake from its delivered files; with the same ``base``, a stopped run goes on."""
    return refresh_lake(raw.landed_files(spark, root), base or work_dir(spark, "lake-refresh"))
