"""Deliveries and tables that live as files on storage rather than in a lake table.

``landed_from_folder`` lists a delivery folder with Spark's ``binaryFile`` source and
returns the same columns as the ``landed_files`` table (path relative to the folder,
``modification_time``, ``length``, ``content``), so every delivered-file job in this
library runs unchanged on a real folder. The other readers are the plain Spark reads the
pipeline needs: delimited text, external Parquet scans and schema-merged converted data.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Paths written by an unfinished or committing job; never read as data.
IGNORED_PARTS = ["/_temporary/", "_committed_", "_started_"]

# File names that do not end in .zip, in any case.
NOT_ARCHIVES = "{*[^pP],*[^iI][pP],*[^zZ][iI][pP],*[^.][zZ][iI][pP],[pP],[iI][pP],[zZ][iI][pP]}"


def _local(col: str):
    """A path without a ``file:`` scheme, however many slashes follow it."""
    return F.regexp_replace(F.col(col), r"^file:/+", "/")


def landed_from_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` (recursively) as a ``landed_files``-shaped DataFrame.

    ZIP archives have a ``location`` instead of a content: they are read in place, member by member,
    and may be larger than 2 GB. Zero-byte files are listed too, with an empty content and no modification
    time. ``glob`` filters file names (for example ``*.[cC][sS][vV]``).
    """
    def reader(pattern: str | None) -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        return (files.option("pathGlobFilter", pattern) if pattern else files).load(folder)

    everything = reader(glob)
    archive = F.lower(F.col("path")).endswith(".zip")
    # Without their contents in the projection, archives are only listed. Others are read by a pattern that leaves archives out.
    archives = everything.where(archive).select(_local("path").alias("path"), "modificationTime", "length",
                                                F.lit(None).cast("binary").alias("content"), F.col("path").alias("location"))
    df = reader(glob or NOT_ARCHIVES).where(~archive)
    # The binary source yields no row for a zero-byte file, but its file index lists it; the
    # listing (file metadata, already held by the index) completes the table with empty files.
    listed = spark.createDataFrame([(p,) for p in df.inputFiles()], "path string").where(~archive).select(_local("path").alias("path"))
    found = df.select(_local("path").alias("path"), "modificationTime", "length", "content", F.lit(None).cast("string").alias("location"))
    empty = listed.join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").cast("binary").alias("content"), F.lit(None).cast("string").alias("location"))
    base = found.unionByName(archives).unionByName(empty).withColumnRenamed("path", "_p")
    prefix = "/" + folder.rstrip("/").removeprefix("file:").lstrip("/") + "/" if folder.startswith(("/", "file:")) \
        else folder.rstrip("/") + "/"
    rel = F.when(F.col("_p").startswith(prefix), F.substring(F.col("_p"), len(prefix) + 1, 1 << 30)).otherwise(
        F.col("_p"))
    cond = F.lit(True)
    for part in IGNORED_PARTS:
        cond = cond & ~F.col("_p").contains(part)
    return base.where(cond).select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                                   "length", "content", "location")


def read_delimited(spark: SparkSession, path: str, sep: str = "|", infer: bool = False, schema=None) -> DataFrame:
    """Header-first delimited files read permissively: short rows padded with NULL, extra fields dropped.

    With ``infer`` the column types are inferred (codes such as ``01234`` then lose their
    leading zeros); by default every field stays text.
    """
    reader = (spark.read.option("header", "true").option("sep", sep).option("mode", "PERMISSIVE")
              .option("quote", '"').option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    return reader.csv(path)


def scan_external(spark: SparkSession, root: str, pattern: str = "*.parquet") -> DataFrame:
    """Parquet files under ``root`` matching ``pattern``, read in place and re-listed on every read."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).parquet(root))


# Numeric types in widening order; a mix of numbers widens to the latest type present.
NUMERIC_ORDER = ["tinyint", "smallint", "int", "bigint", "float", "double"]


def widest_type(types: list[str]) -> str:
    """The common type of a column seen with ``types``: numbers widen, anything else is text."""
    distinct = sorted(set(types))
    if len(distinct) == 1:
        return distinct[0]
    if all(t in NUMERIC_ORDER for t in distinct):
        return max(distinct, key=NUMERIC_ORDER.index)
    if all(t in NUMERIC_ORDER or t.startswith("decimal") for t in distinct):
        return "double"
    return "string"


def read_converted(spark: SparkSession, root: str) -> DataFrame:
    """Converted Parquet folders of one dataset as one table over the union of their columns.

    Schema merging adds columns that only some folders carry; rows of other folders read
    them as NULL. When folders disagree on a column's type, each folder is read on its own,
    the column is widened (numbers to the wider number, other conflicts to text) and the
    folders are stacked by name. Hidden and temporary output (names starting with ``_`` or
    ``.``) is skipped by the Parquet source.
    """
    def reader():
        return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")

    try:
        return reader().option("mergeSchema", "true").parquet(root)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    # One row per data file is listing metadata; folders are the parents of the files.
    folders = sorted({f.rsplit("/", 1)[0] for f in reader().parquet(root).inputFiles()})
    parts = [spark.read.parquet(f) for f in folders]
    seen: dict[str, list[str]] = {}
    for part in parts:
        for name, dtype in part.dtypes:
            seen.setdefault(name, []).append(dtype)
    target = {name: widest_type(types) for name, types in seen.items()}
    cast = [part.select(*[F.col(n).cast(target[n]).alias(n) for n in part.columns]) for part in parts]
    out = cast[0]
    for part in cast[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
