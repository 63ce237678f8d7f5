"""Convert delivered delimited files to Parquet, one folder per file.

Steps:

1. Read every delivered CSV file once (``sources.archives``) and stage its lines in a work table,
   partitioned by header line. A file or archive that cannot be read has no lines there but an error.
2. Count each file's data lines and corrupt lines (field count differing from the
   header's) in one aggregate over the staged lines.
3. Write the files that have data, all those with the same header in one Spark job. Columns are named by the
   header, with at most 1,000,000 rows per Parquet file. Each file's folder is then moved to
   ``<target>/<file path without .csv>``; one that was there before goes to ``<target>/_replaced``.
   A header-only, zero-byte or unreadable file is 'failed' and writes nothing, and so are files whose
   folders would collide. If a job fails, its files are written one by one, so that
   an error in one is logged and makes only that one 'failed'.
4. With ``strict``, fail after all writes if any file failed, or at once without input.

Reruns replace the same folders, so a stop at any point followed by a rerun leaves exactly
one copy of each file. Moving a folder is a rename on HDFS and local folders, and a copy within the store on
object stores.
"""

from __future__ import annotations

import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.operators import files as file_ops
from carelake.session import work_dir
from carelake.sources import archives, delimited, raw
from carelake.tables import MAX_RECORDS_PER_FILE, move_folder, write_table

log = logging.getLogger(__name__)

# Concurrent write jobs.
WRITE_PARALLELISM = 8


class DeliveryConversionError(RuntimeError):
    """Raised when some delivered files could not be converted; carries the status table."""

    def __init__(self, message: str, status: DataFrame | None = None):
        super().__init__(message)
        self.status = status


def output_folder(target: str, file: str) -> str:
    """``<target>/<file path without its .csv suffix>`` (suffix matched in any case)."""
    return f"{target.rstrip('/')}/{re.sub(r'(?i)[.]csv$', '', file)}"


def unique_names(names: list[str]) -> list[str]:
    """Column names from a header: blanks become ``_c<i>``, repeats in any case get a ``_<n>`` suffix."""
    taken, out = {name.lower() for name in names}, []
    used: set[str] = set()
    for i, name in enumerate(names):
        unique, n = name or f"_c{i}", 1
        while unique.lower() in used or (n > 1 and unique.lower() in taken):
            n += 1
            unique = f"{name or f'_c{i}'}_{n}"
        used.add(unique.lower())
        out.append(unique)
    return out


def folder_collisions(files: list[str]) -> dict[str, str]:
    """Files whose output folder is, holds or lies in that of another one, with that other file."""
    by_folder: dict[str, list[str]] = {}
    for file in files:
        by_folder.setdefault(output_folder("", file), []).append(file)
    clashes = {}
    for folder, own in by_folder.items():
        parents = [folder[:m.start()] for m in re.finditer("/", folder) if m.start() and folder[:m.start()] in by_folder]
        for other in own[1:] + [by_folder[p][0] for p in parents]:
            clashes.setdefault(other, own[0])
            for file in own:
                if file != other:
                    clashes.setdefault(file, other)
    return clashes


def stage_lines(landed: DataFrame, delimiter: str | None) -> DataFrame:
    """All delivered CSV files, read once into a work table that is partitioned by header line."""
    read = archives.read_files(landed, delimiter=archives.DETECTED if delimiter is None else delimiter)
    path = work_dir(landed.sparkSession, "delivery-lines")
    staged = write_table(read.select("file", "line_no", "line", "error"), f"{path}/files")
    headers = staged.where("line_no = 1").select("file", F.crc32("line").alias("header"))
    if staged.isEmpty():
        return staged.join(headers, "file", "left")
    return write_table(staged.join(headers, "file", "left"), f"{path}/lines", partition_by=["header"])


def file_headers(lines: DataFrame, delimiter: str | None = delimited.PIPE) -> DataFrame:
    """Staged files with their header names, ``delimiter`` (detected per file when None) and any ``error``."""
    files = (lines.where("line_no <= 2").groupBy("file", "header")
             .agg(F.max("error").alias("error"), F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line")))
    if delimiter is None:
        files = file_ops.with_delimiter(files.drop("header").withColumnRenamed("first_line", "line")
                                        .withColumn("first_line", F.col("line"))).drop("line")
        names = file_ops.split_header(F.col("header"), "delimiter")
    else:
        files = files.withColumn("delimiter", F.lit(delimiter))
        names = delimited.header_names(F.col("first_line"), delimiter)
    return files.withColumn("names", F.when(F.col("first_line").isNotNull(), names)).select("file", "names", "delimiter", "error")


def _field_count_by(line, delimiter_col: str):
    expr = None
    for d in specs.DELIMITER_CANDIDATES:
        branch = delimited.field_count(line, d)
        cond = F.col(delimiter_col) == d
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def corrupt_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header field count."""
    sized = headers.where(F.col("names").isNotNull()).select("file", "delimiter",
                                                             F.size("names").cast("int").alias("expected"))
    data = lines.where(F.col("line_no") > 1).join(sized, "file")
    return (data.withColumn("fields", _field_count_by(F.col("line"), "delimiter").cast("int"))
            .where(F.col("fields") != F.col("expected"))
            .select("file", "line_no", "fields", "expected", "line"))


def conversion_status(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: data lines, corrupt lines and 'written' or 'failed' (no data line)."""
    counts = (lines.where(F.col("line_no") > 1).groupBy("file").agg(F.count(F.lit(1)).alias("rows")))
    bad = corrupt_lines(lines, headers).groupBy("file").agg(F.count(F.lit(1)).alias("corrupt"))
    out = headers.select("file", "error").join(counts, "file", "left").join(bad, "file", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select("file", rows.alias("rows"), F.coalesce("corrupt", F.lit(0)).cast("bigint").alias("corrupt"),
                      F.when(rows > 0, "written").otherwise("failed").alias("status"), "error")


def _write_files(lines: DataFrame, files: list[str], names: list[str], delimiter: str, header: int, target: str) -> None:
    """Write files with the same header in one job, and then put each one's folder in its place."""
    spark, run = lines.sparkSession, uuid.uuid4().hex[:12]
    numbers = spark.createDataFrame([(file, i) for i, file in enumerate(files)], "file string, __file int")
    cols = unique_names(names)
    data = lines.where((F.col("header") == header) & (F.col("line_no") > 1)).join(numbers, "file")
    fields = delimited.parse_fields(F.col("line"), len(cols), delimiter)
    data = data.select("__file", fields.alias("_f")).select("__file", *[F.col("_f")[i].alias(c) for i, c in enumerate(cols)])
    written = f"{target}/_written/{run}"
    (data.hint("rebalance", "__file").write.partitionBy("__file").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(written))
    for i, file in enumerate(files):
        place = output_folder(target, file)
        move_folder(spark, place, f"{target}/_replaced/{run}/{i}")
        move_folder(spark, f"{written}/__file={i}", place)


def convert_deliveries(landed: DataFrame, target: str, delimiter: str | None = delimited.PIPE,
                       strict: bool = True, parallelism: int = WRITE_PARALLELISM) -> DataFrame:
    """Convert every delivered CSV file (plain or archive member) to its own Parquet folder.

    Returns the status table ``file, rows, corrupt, status``; an archive that cannot be opened has
    a row under its own path. It is also written, with errors, to ``<target>/_reports/status``, and
    the corrupt-line report to ``<target>/_reports/corrupt_lines``.
    """
    spark, target = landed.sparkSession, target.rstrip("/")
    lines = stage_lines(landed, delimiter)
    headers = write_table(file_headers(lines, delimiter), work_dir(spark, "delivery-headers"))
    if headers.isEmpty():
        raise DeliveryConversionError("no delivered CSV file found")
    status = write_table(conversion_status(lines, headers), work_dir(spark, "delivery-status"))
    # One row per file, and one header per group of files, is metadata.
    groups = (status.where("status = 'written'").join(headers.drop("error"), "file")
              .join(lines.where("line_no = 1").select("file", "header"), "file")
              .groupBy("names", "delimiter", "header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect())
    errors = {file: f"its folder collides with that of {other}"
              for file, other in folder_collisions([file for group in groups for file in group["files"]]).items()}

    def write(group) -> None:
        files = [file for file in group["files"] if file not in errors]
        how = (list(group["names"]), group["delimiter"], group["header"], target)
        try:
            if files:
                _write_files(lines, files, *how)
        except Exception as error:  # whatever is wrong with one file, the others go on
            log.warning("%d files with one header were not written together: %s", len(files), error)
            for file in files:
                try:
                    _write_files(lines, [file], *how)
                except Exception as own:
                    errors[file] = str(own)

    reports = f"{target}/_reports"
    jobs = [lambda group=group: write(group) for group in groups]
    jobs.append(lambda: write_table(corrupt_lines(lines, headers), f"{reports}/corrupt_lines"))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda job: job(), jobs))
    found = spark.createDataFrame(list(errors.items()), "file string, own string")
    status = write_table(status.join(found, "file", "left").select(
        "file", "rows", "corrupt", F.when(F.col("own").isNotNull(), "failed").otherwise(F.col("status")).alias("status"),
        F.coalesce("own", "error").alias("error")), f"{reports}/status")
    failed = [(row["file"], row["error"]) for row in status.where("status = 'failed'").orderBy("file").collect()]
    for file, error in failed:
        log.error("%s was not converted: %s", file, error or "it has no data line")
    log.info("converted %d groups of delivered files under %s", len(groups), target)
    status = status.drop("error")
    if strict and failed:
        raise DeliveryConversionError(f"{len(failed)} delivered files failed: {', '.join(file for file, _ in failed)}", status)
    return status


def delivery_convert_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Convert the lake's deliveries; returns the per-file status (failures reported, not raised)."""
    target = target or work_dir(spark, "converted")
    return convert_deliveries(raw.landed_files(spark, root), target, strict=False)


def corrupt_line_report_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Data lines whose field count differs from the header, written beside converted data."""
    lines = stage_lines(raw.landed_files(spark, root), delimited.PIPE)
    target = target or work_dir(spark, "converted")
    return write_table(corrupt_lines(lines, file_headers(lines)), f"{target.rstrip('/')}/_reports/corrupt_lines")
