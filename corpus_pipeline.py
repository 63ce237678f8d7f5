"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written before the
next stage reads it. All but the last return documents with the columns that they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import language, mixing, packing, secret_scan, simhash
from carelake.session import work_dir
from carelake.tables import write_table

# Share of a document's letters that its language has to hold.
LANGUAGE_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language holds half of the letters."""
    model = language.train(docs, "text", "lang", "doc_id")
    found = language.identify(docs, model, keep=docs.columns)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LANGUAGE_SHARE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id.

    Rows are numbered first, so that repeated rows, repeated ids and missing ids count as copies
    like any other.
    """
    rows = write_table(docs.withColumn("__row", F.monotonically_increasing_id()), work_dir(spark, "numbered-documents"))
    groups = simhash.near_duplicates(rows.withColumn("__key", F.struct("doc_id", "__row")), id_col="__key")
    first = groups.where("__key = component_id").select("__key.__row")
    return rows.join(first.hint("shuffle_hash"), "__row", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials replaced by a mark."""
    found = secret_scan.findings(docs, work_dir(spark, "secret-ledger"))
    return found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secret_spans"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    A document is written once for each time the mix takes it; the one that a source takes in
    part counts if at least half of it is taken. Documents without words stay as they are.
    """
    mixed = mixing.mix(docs.withColumn("__doc", F.struct(docs.columns)), keep=["__doc"])
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    return (mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select("__doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document, with its token ids, in a training sequence."""
    return packing.packed_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
