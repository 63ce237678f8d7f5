"""Near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint. A fixed family of bit masks covers the search radius:
for any two fingerprints that differ in at most ``radius`` bits, some mask keeps none of the
differing bits, so the two share a bucket in that mask's table. No pair within the radius is
missed, and a fingerprint that is alone in all its buckets is done.

Where fingerprints do share a bucket, they are not compared pair by pair. Two of them are
within two bits exactly if both turn into the same value by changing at most one bit each.
All fingerprints that reach such a common centre are within two bits of one another, so a
link from each to the smallest of them loses nothing, however large the group is.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.components import connected_components
from carelake.llm.textarrays import IN_WORD, map_texts, runs
from carelake.session import work_dir
from carelake.tables import write_table

BITS = 64
SEED = 42

# Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
RADIUS = 2

# Shingles that are hashed at once, so that a long text takes little memory.
HASHED_SHINGLES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    texts = len(offsets) - 1
    starts, ends = runs(IN_WORD[data], offsets)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    # The words joined by single spaces: each keeps its bytes and the byte after it.
    lengths = ends - starts + 1
    places = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=places[1:])
    joined = np.full(places[-1], 0x20, dtype=np.uint8)
    kept = np.ones(len(joined), dtype=bool)
    kept[places[1:] - 1] = False
    joined[kept] = _LOWER[data[IN_WORD[data]]]
    # A text has one shingle for each start of so many words; a shorter one is a single shingle.
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(texts), n_shingles)
    opening = np.concatenate([[0], np.cumsum(n_shingles)])
    word = first[:-1][text] + np.arange(len(text)) - opening[:-1][text]
    last = np.minimum(word + shingle_words, first[1:][text])
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    ones = np.zeros((texts, BITS), dtype=np.int64)
    for lo in range(0, len(text), HASHED_SHINGLES):
        now = slice(lo, lo + HASHED_SHINGLES)
        hashes = np.array([digest(raw[a:b], SEED) for a, b in zip(places[word[now]].tolist(), (places[last[now]] - 1).tolist())],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        changes = np.flatnonzero(np.diff(text[now], prepend=-1))
        ones[text[now][changes]] += np.add.reduceat(bits, changes, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n_shingles[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprints(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash ``fingerprint`` (as a signed 64-bit number) to the ``keep`` columns (default: all).

    Words are split at ASCII white space, with A-Z in lower case. Repeated shingles count each
    time. A text with fewer words than a shingle is hashed as one; a null text or one without
    words has fingerprint 0. An input column named ``fingerprint`` is replaced.
    """
    return map_texts(docs, text_col, docs.columns if keep is None else keep,
                     [T.StructField("fingerprint", T.LongType())],
                     lambda data, offsets: [_fingerprints(data, offsets, shingle_words).view(np.int64)])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one keeps none of any ``radius`` bit positions.

    Position ``i`` has a non-zero code of ``radius + 1`` bits, and mask ``v`` keeps the positions
    whose code has an odd number of bits in common with ``v``. As ``radius`` codes cannot span
    all ``radius + 1`` dimensions, some ``v`` is orthogonal to every one of them.
    """
    codes = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(distinct: DataFrame, fingerprint_col: str = "fingerprint") -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints within two bits of each other."""
    masks = covering_masks(RADIUS)
    value = F.col("value")
    tables = distinct.select(F.col(fingerprint_col).alias("value")).select(
        "value", F.posexplode(F.array(*[value.bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "bucket"))
    shared = (tables.groupBy("mask", "bucket").agg(F.min("value").alias("low"), F.max("value").alias("high"))
              .where("low <> high").select("mask", "bucket"))
    # Inside a bucket only the bits that its mask drops can differ.
    changes = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1])
                        for m in masks])
    centres = tables.join(shared, ["mask", "bucket"], "left_semi").select(
        "value", F.explode(F.get(changes, F.col("mask"))).alias("change")).select(
        "value", value.bitwiseXOR(F.col("change")).alias("centre")).distinct()
    smallest = centres.groupBy("centre").agg(F.min("value").alias("dst"), F.max("value").alias("high")).where("dst <> high")
    return (centres.join(smallest, "centre").where("value <> dst")
            .select(F.col("value").alias("src"), "dst").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows are connected if their fingerprints differ in at most ``RADIUS`` bits, directly or
    through others; ``component_id`` is the smallest id that can be reached. Rows with equal
    fingerprints, those without words among them, are connected. A row with a null id gets
    a component like any other, but never names one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    marked = write_table(fingerprints(docs, text_col, [id_col], shingle_words), work_dir(spark, "fingerprints"))
    distinct = write_table(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")),
                           work_dir(spark, "distinct-fingerprints"))
    group = connected_components(links(distinct))
    member = distinct.join(group, distinct["fingerprint"] == group["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    named = write_table(member.join(least, "component").select("fingerprint", "component_id"),
                        work_dir(spark, "fingerprint-components"))
    return marked.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{lake_dir}/documents.parquet"))
