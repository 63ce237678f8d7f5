"""Catalog each dataset's delivered files as one table over the union of their columns.

A dataset is the path segment after ``raw/``. A file's columns are its header line split
on '|', exact and case-sensitive. The cataloged table of a dataset reads every file's data
lines by header name, so a file lacking a column reads NULL there and a new column widens
the table; nothing is copied. Through a ``DeliveryCatalog``, new files and columns are seen by the next query. Temporary output
(``_temporary``, ``_committed_``) and non-CSV files are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import files as file_ops
from carelake.session import work_dir
from carelake.sources import archives, delimited, raw
from carelake.tables import write_table

log = logging.getLogger(__name__)


def dataset_of(path) -> Column:
    p = path if isinstance(path, Column) else F.col(path)
    return F.regexp_extract(p, r"(^|/)raw/([^/]+)/", 2)


def dataset_files(landed: DataFrame) -> DataFrame:
    """Delivered CSV files with at least one data line, with dataset and header columns."""
    files = file_ops.csv_files(landed).where(
        F.col("has_data") & ~F.col("file").contains("/_temporary/") & ~F.col("file").contains("_committed_"))
    return files.select("file", dataset_of("file").alias("dataset"), "modification_time", "landed_path",
                        delimited.header_names("first_line").alias("names"))


def catalog_columns(files: DataFrame) -> DataFrame:
    """Per dataset and column: files carrying it, the dataset's file count and the first file."""
    cols = files.select("dataset", "file", "modification_time", F.explode(F.array_distinct("names")).alias("column"))
    per_col = cols.groupBy("dataset", "column").agg(
        F.count(F.lit(1)).alias("files_with"),
        F.min(F.struct("modification_time", "file")).getField("file").alias("first_file"))
    per_ds = files.groupBy("dataset").agg(F.count(F.lit(1)).alias("files"))
    return per_col.join(per_ds, "dataset").select("dataset", "column", "files_with", "files", "first_file")


def register_catalog(landed: DataFrame, files: DataFrame, columns: DataFrame) -> dict[str, DataFrame]:
    """Register one temporary view per dataset over the union of its files' columns."""
    # Dataset names and their column lists are catalog metadata, a few rows per dataset.
    by_ds: dict[str, list[str]] = {}
    for r in columns.orderBy("dataset", "first_file", "column").select("dataset", "column").collect():
        by_ds.setdefault(r["dataset"], []).append(r["column"])
    tables = {}
    for ds, cols in by_ds.items():
        ds_files = files.where(F.col("dataset") == ds)
        # Only this dataset's deliveries are opened.
        ds_landed = landed.where(dataset_of("path") == ds)
        lines = archives.file_lines(ds_landed).join(ds_files.select("file"), "file", "left_semi")
        table = delimited.read_by_header(lines, ds_files, cols)
        table.createOrReplaceTempView(ds)
        tables[ds] = table
    return tables


def dataset_catalog(landed: DataFrame, register: bool = True) -> DataFrame:
    files = dataset_files(landed)
    columns = catalog_columns(files)
    if register:
        register_catalog(landed, files, columns)
    return columns


class DeliveryCatalog:
    """Tables over delivered files that are listed again for each query.

    A view keeps the files and columns that it was made with, so ``sql`` and ``table`` first look at
    the listing and make the views anew if any file came, went or changed. ``listing`` returns
    the delivered files, for example ``lambda: landed_from_folder(spark, folder)``.
    """

    def __init__(self, listing: Callable[[], DataFrame]):
        self.listing = listing
        self.seen: tuple | None = None
        self.tables: dict[str, DataFrame] = {}

    def refresh(self) -> None:
        """Make the views anew if the listing has changed since."""
        landed = self.listing()
        mark = F.xxhash64("path", "length", "modification_time").cast("decimal(38,0)")
        now = tuple(landed.agg(F.count(F.lit(1)), F.sum(mark)).first())
        if now == self.seen:
            return
        files = write_table(dataset_files(landed), work_dir(landed.sparkSession, "dataset-files"))
        tables = register_catalog(landed, files, catalog_columns(files))
        for gone in self.tables.keys() - tables.keys():
            landed.sparkSession.catalog.dropTempView(gone)
        self.seen, self.tables = now, tables

    def table(self, dataset: str) -> DataFrame:
        self.refresh()
        return self.tables[dataset]

    def sql(self, query: str) -> DataFrame:
        """Run a query over the datasets' views, with every file that has landed so far."""
        self.refresh()
        return self.listing().sparkSession.sql(query)


def dataset_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_catalog(raw.landed_files(spark, root))


def schema_drift(files: DataFrame) -> DataFrame:
    """Per file, columns added to or missing from the union of all earlier files' columns.

    Files are ordered by landing time, then path, within their dataset. A column is
    'added' in the file where it first appears (unless that is the dataset's first file);
    it is 'missing' from a later file whose header lacks it.
    """
    w = Window.partitionBy("dataset").orderBy("modification_time", "file")
    ordered = files.withColumn("ord", F.row_number().over(w))
    cols = ordered.select("dataset", "file", "ord", F.explode(F.array_distinct("names")).alias("column"))
    first_seen = cols.groupBy("dataset", "column").agg(F.min("ord").alias("first_ord"))
    added = cols.join(first_seen, ["dataset", "column"]).where(
        (F.col("ord") == F.col("first_ord")) & (F.col("ord") > 1)).select(
        "dataset", "file", "column", F.lit("added").alias("change"))
    expected = ordered.select("dataset", "file", "ord").join(first_seen, "dataset").where(
        F.col("first_ord") < F.col("ord"))
    missing = expected.join(cols.select("file", "column"), ["file", "column"], "left_anti").select(
        "dataset", "file", "column", F.lit("missing").alias("change"))
    return added.unionByName(missing)


def schema_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file, the columns it adds or lacks.

    Each dataset's view is registered over the union of all its columns, so that added ones
    widen it and missing ones stay; the missing ones are logged, one line per column.
    """
    landed = raw.landed_files(spark, root)
    files = write_table(dataset_files(landed), work_dir(spark, "dataset-files"))
    register_catalog(landed, files, catalog_columns(files))
    drift = write_table(schema_drift(files), work_dir(spark, "schema-drift"))
    lacking = drift.where("change = 'missing'").groupBy("dataset", "column").agg(F.count(F.lit(1)).alias("files"))
    for row in lacking.orderBy("dataset", "column").collect():
        log.warning("%s: column %s is missing from %d delivered files", row["dataset"], row["column"], row["files"])
    return drift
