"""Approximate nearest neighbours by search in pruned proximity graphs.

Distinct vectors are dealt to shards of a bounded size, and each shard gets a directed graph.
For every vector a greedy search proposes neighbours; pruning then keeps a near one only if no
kept neighbour is much closer to it, so that the edges point in different directions. Every
shard is indexed in full, in one task.

A query walks each shard's graph with a beam of the best vectors so far. Queries travel in
blocks, and the results of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.tables import write_table

# Distinct vectors in a shard, and queries in a block (about).
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 1_000

# Edges of a vector, width of the beam, and how much closer a kept neighbour has to be.
DEGREE = 32
BEAM = 64
RELAXATION = 1.2


def _distances(vectors: np.ndarray, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each point to the vectors in its row."""
    near = vectors[rows]
    return np.maximum(np.einsum("abd,abd->ab", near, near) - 2 * np.einsum("abd,ad->ab", near, points)
                      + np.einsum("ad,ad->a", points, points)[:, None], 0)


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, points: np.ndarray,
                width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best vectors that a walk from ``start`` meets for each point, nearest first.

    All points take a step together. Missing edges and results are the number of vectors.
    """
    n, count = len(vectors), len(points)
    padded = np.vstack([vectors, np.zeros_like(vectors[:1])])
    ids, dist = np.full((count, width), n), np.full((count, width), np.inf, dtype=np.float32)
    ids[:, 0] = start
    dist[:, 0] = _distances(padded, ids[:, :1], points)[:, 0]
    seen, done = np.zeros((count, n + 1), dtype=bool), np.zeros((count, width), dtype=bool)
    seen[:, [start, n]] = True
    while True:
        waiting = ~done & (ids < n)
        rows = np.flatnonzero(waiting.any(axis=1))
        if not len(rows):
            return ids, dist
        at = waiting[rows].argmax(axis=1)
        done[rows, at] = True
        near = np.sort(graph[ids[rows, at]], axis=1)
        new = ~seen[rows[:, None], near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows[:, None], near] = True
        far = np.where(new, _distances(padded, near, points[rows]), np.inf).astype(np.float32)
        all_dist = np.hstack([dist[rows], far])
        order = np.argsort(all_dist, axis=1, kind="stable")[:, :width]
        dist[rows] = np.take_along_axis(all_dist, order, 1)
        ids[rows] = np.take_along_axis(np.hstack([ids[rows], np.where(new, near, n)]), order, 1)
        done[rows] = np.take_along_axis(np.hstack([done[rows], np.zeros_like(new)]), order, 1)


def _prune(padded: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Up to ``degree`` diverse ones of the proposed neighbours ``near`` of each node."""
    n = len(padded) - 1
    dist = np.where((near < n) & (near != nodes[:, None]), _distances(padded, near, padded[nodes]), np.inf)
    order = np.argsort(dist, axis=1, kind="stable")
    near, dist = np.take_along_axis(near, order, 1), np.take_along_axis(dist, order, 1)
    again = np.zeros_like(near, dtype=bool)
    by_id = np.argsort(near, axis=1, kind="stable")
    sorted_ids = np.take_along_axis(near, by_id, 1)
    np.put_along_axis(again, by_id[:, 1:], sorted_ids[:, 1:] == sorted_ids[:, :-1], 1)
    open_ = np.isfinite(dist) & ~again
    vectors = padded[near]
    squares = np.einsum("abd,abd->ab", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    kept, rows = np.full((len(nodes), degree), n), np.arange(len(nodes))
    for k in range(degree):
        best = open_.argmax(axis=1)
        found = open_[rows, best]
        if not found.any():
            break
        kept[found, k] = near[found, best[found]]
        open_ &= relaxation ** 2 * between[rows, best] > dist
        open_[rows, best] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, width: int = BEAM, relaxation: float = RELAXATION,
                seed: int = 5) -> tuple[np.ndarray, int]:
    """Edges of each vector (the number of vectors where there is none) and the vector to start from."""
    n, rng = len(vectors), np.random.default_rng(seed)
    padded = np.vstack([vectors, np.zeros_like(vectors[:1])])
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    # Lists may grow to twice the degree before they are pruned.
    graph = np.full((n + 1, 2 * degree), n)
    graph[:n, :degree // 2] = rng.integers(0, n, (n, degree // 2))
    for nodes in np.array_split(rng.permutation(n), math.ceil(n / 500)):
        proposed, _ = beam_search(vectors, graph, start, vectors[nodes], width)
        chosen = _prune(padded, nodes, np.hstack([proposed, graph[nodes]]), degree, relaxation)
        graph[nodes] = n
        graph[nodes, :degree] = chosen
        # Each chosen neighbour gets an edge back; where its list is full, the list is pruned.
        back, to = chosen.ravel(), np.repeat(nodes, degree)
        to, back = to[back < n], back[back < n]
        order = np.argsort(back, kind="stable")
        to, back = to[order], back[order]
        targets, first, new = np.unique(back, return_index=True, return_counts=True)
        extra = np.full((len(targets), int(new.max(initial=0))), n)
        extra[np.repeat(np.arange(len(targets)), new), np.arange(len(back)) - np.repeat(first, new)] = to
        held = (graph[targets] < n).sum(axis=1)
        for part in np.array_split(np.flatnonzero(held + new > 2 * degree), 1 + len(targets) // 500):
            if len(part):
                lists = np.hstack([graph[targets[part]], extra[part]])
                graph[targets[part]] = n
                graph[targets[part], :degree] = _prune(padded, targets[part], lists, degree, relaxation)
        fits = np.flatnonzero(held + new <= 2 * degree)
        row = np.repeat(fits, new[fits])
        slot = np.arange(len(row)) - np.repeat(np.cumsum(new[fits]) - new[fits], new[fits])
        graph[targets[row], held[row] + slot] = extra[row, slot]
    return graph[:n], start


def usable(vector: F.Column) -> F.Column:
    """Whether a vector can be compared: not null, all components finite, and some not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, id_col: str, vector_col: str, members: int,
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard with its vectors, graph and ids; up to ``members`` smallest ids for equal vectors.

    Vectors of different lengths never share a shard. Unusable ones and rows without an id are left out.
    """
    spark = vectors.sparkSession
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    # Spark applies the limit on ranks before the shuffle too, so many equal vectors cost little.
    distinct = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("rank", rank).where(F.col("rank") <= members)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    distinct = write_table(distinct, work_dir(spark, "distinct-vectors"))
    shards = max(1, math.ceil(distinct.count() / shard_vectors))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.str[0])
        matrix = np.stack(rows["vector"].to_numpy()).astype(np.float32)
        graph, start = build_graph(matrix)
        ids = np.full((len(rows), members), -1, dtype=np.int64)
        held = np.zeros((len(rows), members), dtype=bool)
        for i, own in enumerate(rows["ids"]):
            ids[i, :len(own)], held[i, :len(own)] = own, True
        return pd.DataFrame([{
            "size": matrix.shape[1], "shard": int(rows["shard"].iloc[0]), "vectors": matrix.tobytes(),
            "graph": graph.astype(np.int32).tobytes(), "start": start, "ids": ids.tobytes(), "held": held.tobytes()}])

    dealt = distinct.select(F.size("vector").alias("size"), "vector", "ids",
                            F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    indexed = dealt.groupBy("size", "shard").applyInPandas(
        index, "size int, shard int, vectors binary, graph binary, start int, ids binary, held binary")
    return write_table(indexed, work_dir(spark, "vector-index"))


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact distance in double
    precision; ties go to the smaller id. A row is never its own neighbour: one with the query's
    id is passed over. Unusable vectors and rows without an id neither search nor are found, and only vectors of the
    query's length are compared. Fewer candidates than ``k`` are all returned.
    """
    spark = vectors.sparkSession
    index = build_index(vectors, id_col, vector_col, k + 1)
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).alias("block")
    asked = (asked.groupBy(F.size("vector").alias("size"), block)
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    # Every block visits every shard, each pair as a row of its own that Spark can give to any task.
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                points = np.array([q["vector"] for q in row["queries"]], dtype=np.float32)
                names = np.array([q["id"] for q in row["queries"]], dtype=np.int64)
                matrix = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["size"])
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(matrix), -1)
                ids = np.frombuffer(row["ids"], np.int64).reshape(len(matrix), -1)
                held = np.frombuffer(row["held"], bool).reshape(ids.shape)
                near, _ = beam_search(matrix, graph, row["start"], points, max(BEAM, 2 * k))
                out = []
                for name, point, found in zip(names, points, near):
                    found = found[found < len(matrix)]
                    exact = np.sqrt(((matrix[found].astype(np.float64) - point.astype(np.float64)) ** 2).sum(axis=1))
                    own, all_held = ids[found], held[found] & (ids[found] != name)
                    far = np.broadcast_to(exact[:, None], own.shape)[all_held]
                    own = own[all_held]
                    best = np.lexsort((own, far))[:k]
                    out.append((np.full(len(best), name), own[best], far[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    pairs = asked.join(index, ["size", "shard", "block"]).repartition(shards * blocks, "shard", "block")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{lake_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
