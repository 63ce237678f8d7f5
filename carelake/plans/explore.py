"""Whole-lake exploration: one row per delivered CSV file describing what it is.

Combines the file inventory steps: delimiter, header summary, category and type, whether
the file represents its type (with its line count), its identifier columns and the other
file types it can be joined with on those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import files as file_ops
from carelake.sources import raw


def lake_exploration_report(landed: DataFrame) -> DataFrame:
    files = file_ops.classified(landed)
    reps = file_ops.representative(files)
    lines = file_ops.representative_lines(landed, reps).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    ids = file_ops.id_columns(landed)
    keys = file_ops.join_key_discovery(ids).groupBy(F.col("file_type_1").alias("file_type")).agg(
        F.sort_array(F.collect_set("file_type_2")).alias("joinable_types"))
    id_names = ids.groupBy("file_type").agg(F.sort_array(F.collect_set("column")).alias("id_columns"))
    rep_flags = reps.select("file", F.lit(True).alias("representative")).join(lines, "file", "left")
    return (files.join(rep_flags, "file", "left").join(id_names, "file_type", "left").join(keys, "file_type", "left")
            .select("file", "directory", "filename", "bytes", "size_mb", "delimiter", "columns", "column_sample",
                    "category", "file_type", F.coalesce("representative", F.lit(False)).alias("representative"),
                    "lines", "id_columns", "joinable_types"))


def lake_exploration_report_job(spark: SparkSession, root: str) -> DataFrame:
    return lake_exploration_report(raw.landed_files(spark, root))
