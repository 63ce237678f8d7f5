"""Score documents by how much more a target domain expects them than the corpus at large.

Two models predict each byte of a text from the four before it: one is counted on the target
documents, the other on as much text drawn from all documents. As both share the vocabulary of
256 bytes, no word is unknown to either, and one that neither has met costs about the same in both. The
score of a text is its mean loss per byte under the target model minus that under the
background model: the lower, the closer the text is to the target.

Texts are dealt into two halves by their content, and those of one half are scored with models of
the other, so that no text is expected for its own sake. Sequences of five bytes are counted in
blocks of texts and added up by a grouped sum; a join returns the losses that each block needs. So
no task holds a whole model, however large the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.textarrays import sums, text_chunks
from carelake.session import work_dir
from carelake.tables import write_table

# Text of a block, about, unless it is one longer text, and of a chunk that is worked on at a time.
BLOCK_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20

# Bytes of a counted sequence, and of those at its end that a shorter model predicts from.
ORDER = 5
SHORT = 3

# Weight of the shorter model's prediction, in counts.
BACKOFF = 5.0

LOWER_CASE = np.arange(256, dtype=np.uint64)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32

HALVES = ("0", "1")
MODELS = ("target", "background")
COUNTS = [model + half for model in MODELS for half in HALVES]


def byte_sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the ``ORDER`` bytes up to it as one number; zeros stand ahead of a text."""
    lower, result = LOWER_CASE[data], np.zeros(len(data), dtype=np.uint64)
    starts = offsets[:-1]
    for back in range(ORDER - 1, -1, -1):
        shifted = np.zeros_like(lower)
        shifted[back:] = lower[:max(len(lower) - back, 0)]
        for i in range(back):
            # Bytes that would come from the text before.
            shifted[np.minimum(starts + i, offsets[1:] - 1)[offsets[1:] - starts > i]] = 0
        result = result << np.uint64(8) | shifted
    return result.view(np.int64)


def _flags(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(bool)


def _blocks(docs: DataFrame) -> DataFrame:
    """Number the blocks of neighbouring rows."""

    def deal(batches):
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("__text"), CHUNK_BYTES):
                if size and size + len(data) > BLOCK_BYTES:
                    block, size = block + 1, 0
                size += len(data)
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([*batch.slice(row, rows).columns, pa.array(np.full(rows, block))],
                                                 names=[*batch.schema.names, "__block"])

    return docs.mapInArrow(deal, T.StructType([*docs.schema.fields, T.StructField("__block", T.LongType())]))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, in order, with the sums of their rows of counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first, axis=0) if len(first) else counts


def _sequence_counts(texts: DataFrame) -> DataFrame:
    """Distinct sequences of each block, with their counts per model and half."""

    def rows(block: int, parts: list):
        keys, counts = _merged(parts)
        for a in range(0, len(keys), 1 << 16):
            part = slice(a, a + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys[part]), block)), pa.array(keys[part]), *(pa.array(x) for x in counts[part].T)],
                names=["__block", "key", *COUNTS])

    def count(batches):
        block, parts = None, []
        for batch in batches:
            numbers = batch.column("__block").to_numpy()
            half, *flags = (_flags(batch.column(c)) for c in ("__half", "__target", "__background"))
            weights = np.stack([flag & (half == bool(int(h))) for flag in flags for h in HALVES], axis=1)
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if numbers[a] != block:
                    if parts:
                        yield from rows(block, parts)
                    block, parts = numbers[a], []
                for row, data, offsets in text_chunks(batch.column("__text").slice(a, b - a), CHUNK_BYTES):
                    keys = byte_sequences(data, offsets)
                    # Texts count in one of a few ways, and each way is counted apart.
                    ways = weights[a + row:a + row + len(offsets) - 1]
                    way = np.repeat(ways @ (1 << np.arange(len(COUNTS))), np.diff(offsets))
                    for code in np.unique(way).tolist():
                        distinct, times = np.unique(keys[way == code], return_counts=True)
                        parts.append((distinct, times[:, None] * (code >> np.arange(len(COUNTS)) & 1)))
                if len(parts) > 16:
                    parts = [_merged(parts)]
        if parts:
            yield from rows(block, parts)

    schema = ", ".join(["__block long", "key long", *(f"{c} long" for c in COUNTS)])
    return texts.select("__block", "__half", "__target", "__background", "__text").mapInArrow(count, schema)


def _losses(counts: DataFrame) -> DataFrame:
    """Loss of the last byte of each sequence under the models of each half."""
    whole = write_table(counts.groupBy("key").agg(*(F.sum(c).alias(c) for c in COUNTS)), work_dir(counts.sparkSession, "sequence-counts"))
    total = whole.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS)).first()

    def summed(rows: DataFrame, key: Column, name: str, source: str = "") -> DataFrame:
        return rows.groupBy(key.alias(name)).agg(*(F.sum(c + source).alias(f"{c}_{name}") for c in COUNTS))

    short = F.col("key").bitwiseAND((1 << 8 * SHORT) - 1)
    ends = summed(whole, short, "end")
    before_end = summed(ends, F.shiftright("end", 8), "before_end", "_end")
    joined = (whole.withColumn("end", short).withColumn("before", F.shiftright("key", 8)).withColumn("before_end", F.shiftright("end", 8))
              .join(summed(whole, F.shiftright("key", 8), "before"), "before").join(ends, "end").join(before_end, "before_end"))

    def loss(model: str, half: str) -> Column:
        name = model + half
        # The sample is about as large as the target; what is left of a difference is evened out here.
        even = total["target" + half] / total[name] if total[name] else 1.0
        seen, before, end, before_end = (F.col(name + x) * even for x in ("", "_before", "_end", "_before_end"))
        shorter = (end + BACKOFF / 256) / (before_end + BACKOFF)
        return (-F.log((seen + BACKOFF * shorter) / (before + BACKOFF))).cast("float").alias(name)

    return joined.select("key", *(loss(model, half) for model in MODELS for half in HALVES))


def score_texts(docs: DataFrame, target_col: str, text_col: str = "text", id_col: str = "doc_id",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``target_loss``, ``background_loss`` and their difference ``score`` to ``keep`` (default: all).

    Tokens are the bytes of the text in UTF-8, A to Z in lower case. The target model counts the texts with a
    true ``target_col``, the background model a sample of all texts, drawn by ``id_col``, with about as many
    bytes. Losses are means per byte, in nats. A null or empty text has 0 tokens and null losses and
    score. Without any target text, all scores are 0. Repeated rows all count. Input columns
    named like a new one are replaced.
    """
    spark = docs.sparkSession
    fields = [T.StructField("n_tokens", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in ("target_loss", "background_loss", "score")]
    names = [f.name for f in fields]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    text = F.col(text_col).cast("string")
    given = docs.select(*keep, F.coalesce(F.col(target_col), F.lit(False)).cast("boolean").alias("__target"),
                        (F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_003)) / 1_000_003).alias("__drawn"),
                        (F.pmod(F.xxhash64(text), F.lit(2)) == 1).alias("__half"), text.alias("__text"))
    texts = write_table(_blocks(given), work_dir(spark, "text-blocks"))
    size = F.octet_length("__text")
    target, everything = texts.agg(F.sum(F.when(F.col("__target"), size)), F.sum(size)).first()
    share = (target or 0) / max(everything or 0, 1)
    counts = write_table(_sequence_counts(texts.withColumn("__background", F.col("__drawn") < share)), work_dir(spark, "block-counts"))
    losses = counts.select("__block", "key").join(_losses(counts).hint("shuffle_hash"), "key")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["key"].to_numpy())
        keys = known["key"].to_numpy()[order]
        # Texts of one half are scored with the models of the other.
        tables = {half: [known[model + other].to_numpy()[order] for model in MODELS] for half, other in ((False, "1"), (True, "0"))}
        made = []
        block = block.combine_chunks()
        halves = _flags(block["__half"])
        for row, data, offsets in text_chunks(pa.concat_arrays(block["__text"].chunks), CHUNK_BYTES):
            distinct, place = np.unique(byte_sequences(data, offsets), return_inverse=True)
            at, count = np.searchsorted(keys, distinct), np.diff(offsets)
            half = halves[row:row + len(count)]
            means = []
            for model in range(len(MODELS)):
                each = [sums(tables[h][model][at].astype(np.float64)[place], offsets) for h in (False, True)]
                means.append(np.where(half, each[1], each[0]) / np.maximum(count, 1))
            made.append((count, *means))
        count, in_target, background = (np.concatenate(x) for x in zip(*made))
        columns = [pa.array(count), *(pa.array(x, mask=count == 0) for x in (in_target, background, in_target - background))]
        return pa.Table.from_arrays([*(block[c] for c in keep), *columns], names=keep + names)

    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    return texts.select(*keep, "__block", "__half", "__text").groupBy("__block").cogroup(losses.groupBy("__block")).applyInArrow(score, schema)


def document_domain_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Score of every document, with the documents labelled as good for a target domain."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    good = spark.read.parquet(f"{lake_dir}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    docs = docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left")
    return score_texts(docs, "good", keep=["doc_id"])
