"""Inventory and profiles of the delivered files themselves.

The file listing reads only each file's first line (``sources.archives.delivered_files``);
line counts and samples read whole files only for the few representative files. All
classification is native column logic on file names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import specs
from carelake.sources import archives, delimited, raw

MIB = 1048576


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path if isinstance(path, Column) else F.col(path), "/", -1)


def directory_of(path) -> Column:
    """Text before the last '/' (empty when there is none)."""
    p = path if isinstance(path, Column) else F.col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def file_manifest(landed: DataFrame) -> DataFrame:
    """Every landed file ending in .csv (any case), zero-byte included; archives not opened.

    Only listing columns are read: the scan never touches file contents.
    """
    return (landed.where(archives.is_csv_path()).select(
        "path", file_name("path").alias("filename"), directory_of("path").alias("directory"),
        F.col("length").alias("bytes"), (F.col("length") / MIB).alias("size_mb"), "modification_time"))


def file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return file_manifest(raw.landed_files(spark, root))


def csv_files(landed: DataFrame) -> DataFrame:
    """Delivered CSV files (plain and archive members) with name, folder, size and first line."""
    return archives.delivered_files(landed).select(
        "file", file_name("file").alias("filename"), directory_of("file").alias("directory"), "bytes",
        "modification_time", "landed_path", "first_line", "has_data")


def trimmed_header(first_line) -> Column:
    """The header line with surrounding white space removed ('' for an empty file)."""
    return F.regexp_replace(F.coalesce(first_line, F.lit("")), r"^\s+|\s+$", "")


def detect_delimiter(header) -> Column:
    """Most frequent of comma, pipe, tab and semicolon; ties go to that order.

    Returns a struct of ``delimiter`` and ``occurrences``.
    """
    options = [F.struct((F.length(header) - F.length(F.replace(header, F.lit(d), F.lit("")))).alias("n"),
                        F.lit(-i).alias("rank"), F.lit(d).alias("delimiter"))
               for i, d in enumerate(specs.DELIMITER_CANDIDATES)]
    best = F.array_max(F.array(*options))
    return F.struct(best["delimiter"].alias("delimiter"), best["n"].cast("bigint").alias("occurrences"))


def with_delimiter(files: DataFrame) -> DataFrame:
    return files.withColumn("header", trimmed_header(F.col("first_line"))).withColumn(
        "_d", detect_delimiter(F.col("header"))).select("*", "_d.*").drop("_d")


def delimiter_detection(landed: DataFrame) -> DataFrame:
    return with_delimiter(csv_files(landed)).select("file", "delimiter", "occurrences")


def delimiter_detection_job(spark: SparkSession, root: str) -> DataFrame:
    return delimiter_detection(raw.landed_files(spark, root))


def split_header(header, delimiter_col) -> Column:
    """Header fields on the row's delimiter, honouring and removing double quotes."""
    expr = None
    for d in specs.DELIMITER_CANDIDATES:
        branch = delimited.header_names(header, d)
        cond = F.col(delimiter_col) == d
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def summarized(landed: DataFrame) -> DataFrame:
    """Readable delivered CSV files with their header fields, column count and rounded size."""
    files = with_delimiter(csv_files(landed)).where(F.col("first_line").isNotNull())
    names = split_header(F.col("header"), "delimiter")
    return files.withColumn("names", names).select(
        "file", "filename", "directory", "bytes", "modification_time", "landed_path", "delimiter", "names",
        F.size("names").cast("int").alias("columns"), F.bround(F.col("bytes") / MIB, 2).alias("size_mb"),
        F.slice("names", 1, 3).alias("column_sample"))


def file_summary(landed: DataFrame) -> DataFrame:
    return summarized(landed).select("filename", "directory", "columns", "size_mb", "column_sample")


def file_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return file_summary(raw.landed_files(spark, root))


def category_of(filename) -> Column:
    """'Beneficiary', 'Claims' (any of the seven claim file names) or 'Other', by substring."""
    name = F.lower(filename if isinstance(filename, Column) else F.col(filename))
    claims = None
    for key, _ in specs.CLAIM_FILE_TYPES:
        hit = name.contains(key)
        claims = hit if claims is None else claims | hit
    return F.when(name.contains("beneficiary"), "Beneficiary").when(claims, "Claims").otherwise("Other")


def type_of(filename) -> Column:
    """'Beneficiary <year>' or one of the seven claim settings, first match wins; else 'Other'."""
    name = F.lower(filename if isinstance(filename, Column) else F.col(filename))
    after = F.substring_index(name, "_", -1)
    year = F.when(name.contains("_"), F.substring_index(after, ".", 1)).otherwise(F.lit("unknown"))
    expr = F.when(name.contains("beneficiary"), F.concat(F.lit("Beneficiary "), year))
    for key, label in specs.CLAIM_FILE_TYPES:
        expr = expr.when(name.contains(key), F.lit(label))
    return expr.otherwise("Other")


def classified(landed: DataFrame) -> DataFrame:
    return summarized(landed).withColumn("category", category_of("filename")).withColumn(
        "file_type", type_of("filename"))


def file_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return classified(raw.landed_files(spark, root)).select("directory", "filename", "category")


def file_types_job(spark: SparkSession, root: str) -> DataFrame:
    return classified(raw.landed_files(spark, root)).select("directory", "filename", "file_type")


def files_by_category(files: DataFrame) -> DataFrame:
    return files.groupBy("category").agg(F.count(F.lit(1)).alias("files"), F.sum("size_mb").alias("size_mb"))


def files_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return files_by_category(classified(raw.landed_files(spark, root)))


def files_by_type(files: DataFrame) -> DataFrame:
    return (files.groupBy("file_type").agg(F.count(F.lit(1)).alias("files"), F.sum("size_mb").alias("size_mb"),
                                           F.avg("columns").alias("mean_columns"))
            .orderBy(F.col("size_mb").desc(), "file_type"))


def files_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return files_by_type(classified(raw.landed_files(spark, root)))


def representative(files: DataFrame) -> DataFrame:
    """Per file type, the file whose directory + '/' + filename comes first."""
    first = F.min(F.struct(F.concat_ws("/", "directory", "filename").alias("k"), "directory", "filename", "file",
                           "landed_path", "columns", "size_mb", "names"))
    return files.groupBy("file_type").agg(first.alias("r")).select("file_type", "r.*").drop("k")


def representative_files_job(spark: SparkSession, root: str) -> DataFrame:
    return representative(classified(raw.landed_files(spark, root))).select("file_type", "directory", "filename")


def files_by_size(files: DataFrame) -> DataFrame:
    return files.select("directory", "filename", "columns", "size_mb").orderBy(
        F.col("size_mb").desc(), "filename", "directory")


def files_by_size_job(spark: SparkSession, root: str) -> DataFrame:
    return files_by_size(classified(raw.landed_files(spark, root)))


def representative_lines(landed: DataFrame, reps: DataFrame) -> DataFrame:
    """Lines of the representative files only: other landed files are dropped before opening."""
    needed = reps.select(F.col("landed_path").alias("path")).distinct()
    source = landed.join(needed, "path", "left_semi")
    return archives.file_lines(source).join(reps.select("file", "file_type"), "file")


def table_profile(landed: DataFrame) -> DataFrame:
    reps = representative(classified(landed))
    counts = representative_lines(landed, reps).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    return reps.join(counts, "file", "left").select(
        "file_type", "filename", F.coalesce("lines", F.lit(0)).alias("lines"),
        (F.coalesce("lines", F.lit(0)) - 1).alias("data_rows"), "columns", "size_mb")


def table_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(raw.landed_files(spark, root))


def sample_rows(landed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` data lines of each representative file, untrimmed."""
    reps = representative(classified(landed))
    lines = representative_lines(landed, reps)
    return lines.where((F.col("line_no") >= 2) & (F.col("line_no") <= n + 1)).select("file_type", "line_no", "line")


def sample_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows(raw.landed_files(spark, root))


def id_columns(landed: DataFrame) -> DataFrame:
    """Header columns of each representative file whose name suggests an identifier."""
    reps = representative(classified(landed))
    cols = reps.select("file_type", F.posexplode("names").alias("p", "column"))
    upper = F.upper("column")
    return cols.where(upper.contains("ID") & ~upper.contains("PROVIDER")).select(
        "file_type", "column", (F.col("p") + 1).cast("int").alias("position"))


def id_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return id_columns(raw.landed_files(spark, root))


def join_key_discovery(ids: DataFrame) -> DataFrame:
    """For each ordered pair of file types, the identifier column names both carry."""
    a = ids.select(F.col("file_type").alias("file_type_1"), "column").distinct()
    b = ids.select(F.col("file_type").alias("file_type_2"), "column").distinct()
    shared = a.join(b, "column").where(F.col("file_type_1") != F.col("file_type_2"))
    return shared.groupBy("file_type_1", "file_type_2").agg(F.sort_array(F.collect_set("column")).alias("shared"))


def join_key_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    return join_key_discovery(id_columns(raw.landed_files(spark, root)))


# Reference SQL (DuckDB dialect) of the file manifest over the landed file listing.
FILE_MANIFEST_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS filename, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory,
       length AS bytes, length / 1048576 AS size_mb, modification_time
FROM landed_files WHERE lower(path) LIKE '%.csv'
"""
