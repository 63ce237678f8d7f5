"""Link near-duplicate vectors by counting how often their projections fall close together.

Every vector gets a place on many lines: the signs of a few random projections choose a stretch
of the line, and one more projection the place on that stretch. Two similar vectors are close on
most lines, others on few. Each line is sorted, and a window around each vector holds those that
collide with it there. Pairs that collide on two lines or more are verified by their exact cosine.
The number of lines follows from the chance of a pair at the threshold to be missed.

Stretches are worked on apart from each other, and get shorter as the table grows. A pair is
handled on the first line on which it collides, where its collisions on all lines are counted
from the places that travel with the vectors. A task returns links per vector and one link to its
group, never pairs, so that a large group of near copies stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.neighbours import usable
from carelake.session import work_dir
from carelake.tables import write_table

# Vectors on a stretch of a line, on average. Longer stretches than the limit are split in parts.
STRETCH_VECTORS = 8192
MOST_VECTORS = 16384

# Lines on which a pair has to collide before it is verified, and the share of pairs at the threshold that do.
COLLISIONS = 2
RECALL = 0.999

# Share of similar pairs on one stretch that lie within the window.
WITHIN_WINDOW = 0.9

# Places are whole numbers. Stretches are further apart than any window.
STEPS = 1 << 10
STRETCH_STEPS = 1 << 15

STRIP = 256


def lines_needed(signs: int, cosine: float, recall: float = RECALL) -> int:
    """Lines on which a pair with this cosine collides twice or more, with a chance of ``recall``."""
    p = WITHIN_WINDOW * (1 - math.acos(cosine) / math.pi) ** signs
    lines = COLLISIONS
    while sum(math.comb(lines, i) * p ** i * (1 - p) ** (lines - i) for i in range(COLLISIONS)) > 1 - recall:
        lines += 1
    return lines


def window(cosine: float) -> int:
    """Half the width of a window, in steps: similar vectors differ by a normal variable on a projection."""
    # 1.645 standard deviations on both sides hold 90 %.
    return math.ceil(1.645 * math.sqrt(2 - 2 * cosine) * STEPS)


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def places_on_lines(points: np.ndarray, lines: int, signs: int, seed: int = 11) -> np.ndarray:
    """The place of each point on each line: a stretch, in the upper bits, and a place on it."""
    rng = np.random.default_rng([seed, points.shape[1]])
    places = np.empty((len(points), lines), dtype=np.int64)
    for line in range(lines):
        projected = points @ rng.standard_normal((points.shape[1], signs + 1))
        stretch = (projected[:, 1:] > 0) @ (1 << np.arange(signs))
        on_it = np.clip(projected[:, 0] * STEPS, -STRETCH_STEPS / 4, STRETCH_STEPS / 4).astype(np.int64)
        places[:, line] = stretch * STRETCH_STEPS + STRETCH_STEPS // 2 + on_it
    return places


def _united(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by a member, after linking ``a`` with ``b``."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (group[group] != group).any():
            group = group[group]


def colliding_links(points: np.ndarray, places: np.ndarray, copies: np.ndarray, line: int, reach: int, cosine: float,
                    part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links of each point to others on this line, and a member of its group.

    Counts a link once for each copy at its other end, and only pairs that collide on no earlier
    line. With a ``part``, only pairs of different parts count.
    """
    order = np.argsort(places[:, line], kind="stable")
    points, places, copies = points[order], np.ascontiguousarray(places[order].T), copies[order]
    part = None if part is None else part[order]
    links, group = np.zeros(len(order), dtype=np.int64), np.arange(len(order))
    for a in range(0, len(order), STRIP):
        b = min(a + STRIP, len(order))
        end = int(np.searchsorted(places[line], places[line, b - 1] + reach, "right"))
        # Each pair is met from the one further down the line.
        met = np.arange(a, end) > np.arange(a, b)[:, None]
        if part is not None:
            met &= part[a:end] != part[a:b, None]
        count = np.zeros(met.shape, dtype=np.int16)
        for i, on_line in enumerate(places):
            close = np.abs(on_line[a:end] - on_line[a:b, None]) <= reach
            if i < line:
                met &= ~close
            elif i == line:
                met &= close
            count += close
        met &= count >= COLLISIONS
        if not met.any():
            continue
        met &= points[a:b] @ points[a:end].T >= cosine
        links[a:b] += met @ copies[a:end]
        links[a:end] += copies[a:b] @ met
        one, other = np.nonzero(met)
        group = _united(group, one + a, other + a)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return links[back], order[group][back]


def _lines(distinct: DataFrame, cosine: float, recall: float) -> DataFrame:
    """One row per vector and line, with the places on all lines."""
    signs = max(0, round(math.log2(max(1, distinct.count()) / STRETCH_VECTORS)))
    lines = lines_needed(signs, cosine, recall)

    def place(batches):
        for batch in batches:
            for size in np.unique(batch.column("size").to_numpy()).tolist():
                own = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                places = places_on_lines(unit_vectors(own.column("vector"), size), lines, signs)
                yield own.append_column("places", pa.ListArray.from_arrays(
                    pa.array(np.arange(0, places.size + 1, lines, dtype=np.int32)), pa.array(places.ravel().astype(np.int32))))

    fields = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    placed = write_table(distinct.mapInArrow(place, f"{fields}, places array<int>"), work_dir(distinct.sparkSession, "vector-places"))
    stretch = F.transform("places", lambda place: F.floor(place / STRETCH_STEPS).cast("int"))
    return placed.select("*", F.posexplode(stretch).alias("line", "stretch"))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                    recall: float = RECALL) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each id in ``vectors``.

    Vectors are linked if their cosine, in double precision, is ``cosine`` or more; of pairs right at
    that threshold a share of ``recall`` is found, of closer ones more. ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the row that has it. Null vectors, those with null or
    non-finite components and those of zeros link with nothing; neither do vectors of different
    lengths. Rows without an id are left out. Of rows with the same id one counts: that with the smallest usable vector.
    """
    spark = vectors.sparkSession
    vector = F.when(usable(F.col(vector_col)), F.col(vector_col))
    rows = write_table(vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(vector).alias("vector")),
                       work_dir(spark, "vectors-by-id"))
    distinct = write_table(rows.where("vector is not null").groupBy("vector")
                           .agg(F.min("id").alias("first"), F.count("*").alias("copies")).withColumn("size", F.size("vector")),
                           work_dir(spark, "distinct-vectors"))
    lines = _lines(distinct, cosine, recall)
    stretch = ["size", "line", "stretch"]
    parts = (lines.groupBy(stretch).count().where(F.col("count") > MOST_VECTORS)
             .select(*stretch, F.ceil(F.col("count") / MOST_VECTORS).cast("int").alias("parts")))
    # Every two parts of a long stretch meet in one task, and so does each part with itself.
    own = F.pmod(F.xxhash64("first"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (lines.join(parts, stretch, "left").withColumn("part", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
             .select(*stretch, "low", "high", "part", "first", "copies", "vector", "places"))
    reach = window(cosine)

    def link(key: tuple, table: pa.Table) -> pa.Table:
        size, line, _, low, high = (k.as_py() for k in key)
        ids, table = table["first"].to_numpy(), table.combine_chunks()
        places = table["places"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        links, group = colliding_links(unit_vectors(table["vector"].combine_chunks(), size), places, table["copies"].to_numpy(),
                                       line, reach, cosine, None if low == high else table["part"].to_numpy())
        linked = links > 0
        return pa.table({"src": ids[linked], "dst": ids[group][linked], "links": links[linked]})

    found = write_table(dealt.groupBy(*stretch, "low", "high").applyInArrow(link, "src long, dst long, links long"),
                        work_dir(spark, "vector-links"))
    others = found.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("others"))
    groups = connected_components(found).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "id")
    known = distinct.join(others, "first", "left").join(groups, "first", "left").select("vector", "first", "copies", "others", "component")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicates(spark.read.parquet(f"{lake_dir}/embeddings.parquet"))
