"""Verify delivered files before they are loaded.

Archives are read in full once, on the executors, which checks every member's checksum and
hashes its content. An archive that cannot be read is reported and does not stop the others.
"""

from __future__ import annotations

import hashlib
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import files as file_ops
from carelake.plans.catalog import dataset_of
from carelake.session import work_dir
from carelake.sources import archives, raw
from carelake.tables import write_table

# Fields that a dataset's files must have for their rows to be of use.
REQUIRED_FIELDS = {
    "beneficiary": ["BENE_ID", "BENE_BIRTH_DT", "SEX_IDENT_CD"],
    "claims": ["CLM_ID", "BENE_ID", "NCH_CLM_TYPE_CD"],
    "part_d": ["PDE_ID", "BENE_ID"],
}

CHECKED_SCHEMA = "file string, readable boolean, bytes bigint, first_line string, has_data boolean, content_hash string"


def _checked_members(path: str, content: bytes | None, location: str | None) -> list[tuple]:
    """One row per CSV member of an archive, all of whose members are read to their end."""
    rows = []
    with archives.archive_stream(content, location) as stream, zipfile.ZipFile(stream) as archive:
        names = {info.filename: base for base, info in archives.members(archive, path, csv_only=True)}
        for info in archive.infolist():
            with archive.open(info) as member:
                head = member.readline()
                digest, size = hashlib.sha256(head), len(head)
                while part := member.read(1 << 20):
                    digest.update(part)
                    size += len(part)
            if info.filename in names:
                first = next(archives.split_lines([head] if head else []), None)
                rows.append((f"{path}/{names[info.filename]}", True, size, first, size > len(head), digest.hexdigest()))
    return rows


def _check_archives(batches):
    columns = ["file", "readable", "bytes", "first_line", "has_data", "content_hash"]
    for batch in batches:
        for path, content, location in zip(batch["path"], batch["content"], batch["location"]):
            try:
                rows = _checked_members(path, content, location)
            except archives.ARCHIVE_ERRORS:
                rows = [(path, False, None, None, None, None)]
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def delivery_verification(landed: DataFrame) -> DataFrame:
    """``file``, ``dataset``, ``problems`` and ``missing_fields`` of every delivered CSV file.

    An archive that cannot be read in full has one row under its own path. An unreadable or
    empty file has no other problem. Files have repeated content if all their bytes are equal.
    """
    c = F.col
    zipped = archives.archive_rows(landed).mapInPandas(_check_archives, CHECKED_SCHEMA)
    hashes = landed.where(archives.is_csv_path()).select(c("path").alias("file"), F.sha2("content", 256).alias("content_hash"))
    plain = (archives.delivered_files(landed, zip_members=False).join(hashes, "file")
             .select("file", F.lit(True).alias("readable"), "bytes", "first_line", "has_data", "content_hash"))
    checked = write_table(zipped.unionByName(plain), work_dir(landed.sparkSession, "checked-files"))
    repeated = (checked.where(c("content_hash").isNotNull()).groupBy("content_hash").count().where("count > 1")
                .select("content_hash", F.lit(True).alias("repeated")))

    names = file_ops.split_header(c("header"), "delimiter")
    required = F.array().cast("array<string>")
    for dataset, fields in REQUIRED_FIELDS.items():
        required = F.when(c("dataset") == dataset, F.array(*map(F.lit, fields))).otherwise(required)
    usable = c("readable") & (c("bytes") > 0)
    missing = F.when(usable, F.array_except(required, names)).otherwise(F.array().cast("array<string>"))
    found = (file_ops.with_delimiter(checked.join(repeated, "content_hash", "left"))
             .withColumn("dataset", dataset_of("file")).withColumn("missing_fields", missing))
    others = F.array_compact(F.array(
        F.when(~c("has_data"), "no_rows"), F.when(F.size("missing_fields") > 0, "missing_field"),
        F.when(c("repeated"), "repeated_content")))
    problems = (F.when(~c("readable"), F.array(F.lit("unreadable"))).when(c("bytes") == 0, F.array(F.lit("empty")))
                .otherwise(others))
    return found.select("file", "dataset", problems.alias("problems"), "missing_fields")


def delivery_verification_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_verification(raw.landed_files(spark, root))
