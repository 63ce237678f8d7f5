"""Raw lake tables, read in place.

A lake folder holds one Parquet table per raw dataset (``beneficiary_raw``,
``claim_raw``, ``drug_event_raw``, ``landed_files``, ``claim_type_codes``, ``provider_registry``). Reads are
lazy and in place, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BENEFICIARY_RAW = "beneficiary_raw"
CLAIM_RAW = "claim_raw"
DRUG_EVENT_RAW = "drug_event_raw"
LANDED_FILES = "landed_files"
CLAIM_TYPE_CODES = "claim_type_codes"
PROVIDER_REGISTRY = "provider_registry"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of the lake at ``root``."""
    return spark.read.parquet(table_path(root, name))


def files_fingerprint(spark: SparkSession, root: str, name: str) -> str:
    """A name for the table's present files: it changes when one is added, removed or replaced.

    Only the listing is read, not the files.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
             .select(F.xxhash64("path", "modificationTime", "length").alias("file")))
    count, files_hash = files.agg(F.count("file"), F.coalesce(F.bit_xor("file"), F.lit(0))).first()
    return f"{count}_{files_hash & (2**64 - 1):016x}"


def beneficiary_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BENEFICIARY_RAW)


def claim_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLAIM_RAW)


def drug_event_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DRUG_EVENT_RAW)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The delivered-file listing; each file (a whole archive or CSV) is a unit of work."""
    return read_table(spark, root, LANDED_FILES)


def claim_type_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLAIM_TYPE_CODES)


def provider_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROVIDER_REGISTRY)


def trim_strings(df: DataFrame) -> DataFrame:
    """Opt-in load option: strip leading and trailing spaces (U+0020 only) from text columns.

    NULL stays NULL and an all-space value becomes empty text; other column types are
    passed through unchanged.
    """
    cols = [F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def trimmed_text(spark: SparkSession, root: str) -> DataFrame:
    """Beneficiary snapshots loaded with the trimming option on."""
    return trim_strings(beneficiary_raw(spark, root))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1_000) -> DataFrame:
    """One raw table as a file stream: files already present are processed, new ones as they land.

    The glob matches the table whether it is stored as one Parquet file or as a folder of
    part files; the schema is taken from the table as it is now.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("basePath", root.rstrip("/"))
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path + "*"))


# Reference SQL (DuckDB dialect) of the trimming load option over the raw snapshot table.
TRIMMED_TEXT_SQL = (
    "SELECT BENE_ID, " + ", ".join(f"trim({f}) AS {f}" for f in [
        "BENE_BIRTH_DT", "BENE_DEATH_DT", "SEX_IDENT_CD", "BENE_RACE_CD", "BENE_STATE_CD", "BENE_CNTY_CD",
        "BENE_ZIP_CD", "BENE_ENROLLMT_REF_YR", "BENE_PTA_STUS_CD", "BENE_PTB_STUS_CD", "BENE_HI_CVRAGE_TOT_MONS",
        "BENE_SMI_CVRAGE_TOT_MONS", "BENE_HMO_CVRAGE_TOT_MONS", "PTD_PLAN_CVRG_MONS", "BENE_MDCR_STATUS_CD",
        "BENE_DUAL_STUS_CD", "BENE_ESRD_IND", "PTD_CNTRCT_ID", "source_file"]) + ", delivered_at FROM beneficiary_raw")
