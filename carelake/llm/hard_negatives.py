"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are scaled to whole numbers, and a row's score is its exact inner product with the anchor.
The products are taken modulo several small primes, as float32 matrix products that stay below
2**24 and are therefore exact, and put together by the Chinese remainder theorem. So scores, ties
and window edges are the same on every machine.

Anchors and rows meet in blocks of bounded size, twice: first each anchor's positives are found,
then the negatives in the window that each positive's score opens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.tables import write_table

# Rows and anchors of a block, about, and anchors scored at a time.
ROWS = 8192
ANCHORS = 4096
STRIP = 256

# Sums of 64 products of two remainders, each at most half a prime, stay below 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
COMPONENTS = 64

# Scaled vectors are shorter than this, so that a hundred times a score still fits in 64 bits.
LONGEST = 1 << 28

NO_SCORE = np.iinfo(np.int64).min


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo a prime, between minus and plus half of it."""
    return values - prime * np.rint(values / prime)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, whole numbers held as float64, as int64."""
    bound = math.sqrt((a * a).sum(axis=1).max(initial=0)) * math.sqrt((b * b).sum(axis=1).max(initial=0))
    total, weight = np.zeros((len(a), len(b)), dtype=np.int64), 1
    digits: list[tuple[np.ndarray, int]] = []
    for prime in PRIMES:
        left, right = (_remainders(x, prime).astype(np.float32) for x in (a, b))
        product = np.zeros(total.shape)
        for i in range(0, a.shape[1], COMPONENTS):
            product += _remainders((left[:, i:i + COMPONENTS] @ right[:, i:i + COMPONENTS].T).astype(np.float64), prime)
        # The next digit in the mixed base of the primes: what is left after taking off the earlier ones.
        for digit, earlier in digits:
            product = _remainders(_remainders(product - digit, prime) * pow(earlier, -1, prime), prime)
        digit = _remainders(product, prime)
        digits.append((digit, prime))
        total += digit.astype(np.int64) * weight
        weight *= prime
        if weight > 2 * bound + 2:
            break
    return total


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest allowed scores of each row; ties go to the first column."""
    left, rows = np.where(allowed, scores, NO_SCORE), np.arange(len(scores))
    found = []
    for _ in range(min(k, scores.shape[1])):
        column = left.argmax(axis=1)
        score = left[rows, column]
        some = score != NO_SCORE
        found.append((rows[some], column[some], score[some]))
        left[rows, column] = NO_SCORE
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _matrix(table: pa.Table, size: int, scale: int) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(table), size)


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, scale: int = 256,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are multiplied by ``scale`` and rounded down; scores are inner products of the results.
    The rows for which ``anchor`` is true are the anchors. The positives of one are the ``positives``
    other rows of its label with the highest scores. For each of these, the ``negatives`` rows of
    other labels with the highest scores are returned whose score is between the two percentages in
    ``window`` of the positive's. Ties go to the smaller id, and fewer rows than asked for are all
    returned.

    Rows without an id or a label, with a null vector or one with null or non-finite components take no
    part, nor do vectors with scaled lengths of 2**28 or more. Vectors of different lengths are not
    compared. Of rows with the same id one counts, that with the smallest label and vector.
    """
    spark = vectors.sparkSession
    c = F.col
    most = LONGEST / scale
    finite = F.forall(c("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * F.sqrt(F.size("vector")) < most - 1))
    given = vectors.select(c(id_col).alias("id"), c(label_col).alias("label"), c(vector_col).alias("vector"),
                           F.coalesce(anchor, F.lit(False)).alias("anchor"))
    one = F.min(F.struct("label", "vector", "anchor")).alias("row")
    rows = write_table(given.where(c("id").isNotNull() & c("label").isNotNull() & F.coalesce(finite, F.lit(False)))
                       .groupBy("id").agg(one).select("id", "row.*", F.size("row.vector").alias("size")),
                       work_dir(spark, "labelled-vectors"))
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(1, math.ceil(count / ROWS)), max(1, math.ceil(asked / ANCHORS))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    keys = ["size", "row_block", "anchor_block"]
    dealt = rows.select("size", "id", "label", "vector", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    anchors = rows.where("anchor").select("size", "id", "label", "vector", block(anchor_blocks).alias("anchor_block"))

    def scored(table: pa.Table, own: pa.Table):
        """For each strip of anchors: its first one, scores of all rows in the order of their ids, and which share its label."""
        size = table["size"][0].as_py()
        ids, labels, matrix = table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table, size, scale)
        own_labels, own_matrix = own["label"].to_numpy(), _matrix(own, size, scale)
        for a in range(0, len(own), STRIP):
            alike = own_labels[a:a + STRIP, None] == labels
            yield a, ids, exact_products(own_matrix[a:a + STRIP], matrix), alike

    def gather(found: list, names: list[str]) -> pa.Table:
        return pa.table([np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)] if found
                        else [np.empty(0, np.int64)] * len(names), names=names)

    def find_positives(table: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(own):
            table, names = table.sort_by("id"), own["id"].to_numpy()
            for a, ids, scores, alike in scored(table, own):
                row, column, score = best_columns(scores, alike & (names[a:a + STRIP, None] != ids), positives)
                found.append((names[a + row], ids[column], score))
        return gather(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(table: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(own):
            table, names = table.sort_by("id"), own["id"].to_numpy()
            chosen = own["positives"].to_pylist()
            for a, ids, scores, alike in scored(table, own):
                strip = chosen[a:a + STRIP]
                for slot in range(max(map(len, strip))):
                    rows = np.array([i for i, of_anchor in enumerate(strip) if slot < len(of_anchor)])
                    positive, least = (np.array([strip[i][slot][name] for i in rows]) for name in ("positive_id", "positive_score"))
                    own_scores = scores[rows]
                    inside = ((window[0] * least[:, None] <= 100 * own_scores) & (100 * own_scores <= window[1] * least[:, None]))
                    row, column, score = best_columns(own_scores, inside & ~alike[rows], negatives)
                    found.append((names[a + rows[row]], positive[row], least[row], ids[column], score))
        return gather(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def first(found: DataFrame, per: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*per).orderBy(c(f"{name}_score").desc(), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(c("rank") <= k)

    def meet(asked: DataFrame, function, schema: str) -> DataFrame:
        asked = asked.withColumn("row_block", every(row_blocks))
        return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(function, schema)

    near = first(meet(anchors, find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives)
    near = near.groupBy(c("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = write_table(anchors.join(near, "id"), work_dir(spark, "anchor-positives"))
    far = first(meet(ready, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"),
                ["anchor_id", "positive_id"], "negative", negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
