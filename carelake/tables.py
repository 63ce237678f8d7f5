"""Writing result tables.

Tables are Parquet folders addressed by path. Writes replace the target in full
(``overwrite``), so a rerun after a failure leaves exactly one copy. Reading the written
folder back also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.session import work_dir

# Rows per Parquet file of a converted delivery.
MAX_RECORDS_PER_FILE = 1_000_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and return the written table.

    With ``partition_by``, rows of one folder are brought together first, so that it gets few
    files; Spark splits a large folder among tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in Spark's own view of the storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder, if there is one, to a path that is still free, with Spark's own view of the storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    source, target = path(source), path(target)
    storage = source.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not storage.exists(source):
        return False
    storage.mkdirs(target.getParent())
    if not storage.rename(source, target):
        raise OSError(f"{source} cannot be moved to {target}")
    return True


def job_table(spark: SparkSession, name: str) -> str:
    """Path of a fresh result table for one run of job ``name`` in the shared folder."""
    return work_dir(spark, name)


def materialize(df: DataFrame, layer: str, name: str, warehouse: str | None = None) -> DataFrame:
    """Publish a model by layer: staging models become views, the others tables.

    A view is registered as ``<layer>_<name>`` and ``name``; a table is written to
    ``<warehouse>/<layer>/<name>``, replacing it, and returned as read back. The layer name
    is trimmed; an empty one means the default layer ``main``.
    """
    layer = (layer or "").strip() or "main"
    if layer == "staging":
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df
    spark = df.sparkSession
    root = (warehouse or work_dir(spark, "warehouse")).rstrip("/")
    table = write_table(df, f"{root}/{layer}/{name}")
    table.createOrReplaceTempView(name)
    return table
