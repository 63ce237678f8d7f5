"""Periodic runs, near-duplicate vectors and hard negatives against brute-force versions.

All texts and vectors are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import hard_negatives, periodic_runs, vector_duplicates

VECTORS = "vec_id long, embedding array<float>, label int, id string, component_id int, rank string, size string"


def brute_runs(words):
    """All runs, found by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts(count, seed=2):
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [rng.choice("abcdefghijk"[:rng.choice([1, 2, 3, 10])]) for _ in range(rng.randrange(80))]
        start, period = rng.randrange(1 + len(words)), rng.randrange(1, 9)
        if start + period < len(words):
            words = [words[start + (i - start) % period] if i > start else w for i, w in enumerate(words)]
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in words))
    return texts


def test_runs_equal_brute_force(spark):
    # A no-break space is part of a word. Fibonacci words hold many overlapping repetitions.
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [None, "", " \n", "x", "x " * 5, "x " * 6, "x y x y x y x y x y", " ".join(fibonacci[-1]), *repetitive_texts(600)]
    rows = [(i, t, "kept", "replaced") for i, t in enumerate(texts)] + [(5, texts[5], "kept", "replaced")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, runs string")
    found = periodic_runs.collapse_runs(docs).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row in found:
        words = periodic_words(texts[row["doc_id"]])
        runs = brute_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row["n_words"], row["source"]) == (len(words), "kept")


def periodic_words(text):
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]


def test_runs_of_very_long_texts(spark):
    texts = ["a " * 300_000, "a b c " * 100_000, " ".join(random.Random(1).choices("ab", k=300_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows[:2]] == [(1, 0, 300_000, 1, 300_000_000), (1, 0, 300_000, 3, 100_000_000)]
    assert rows[2]["n_runs"] > 1000 and periodic_runs.run_digests(docs.limit(0)).collect() == []


def clustered(count, size=16, seed=4):
    """Vectors in groups of several sizes, at cosines from well below to well above 0.9."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((count // 8, size))
    points = centres[rng.integers(0, len(centres), count) ** 2 % len(centres)]
    return points + rng.standard_normal((count, size)) * rng.choice([0.01, 0.2, 0.35], (count, 1))


def brute_links(points):
    points = points.astype(np.float32).astype(np.float64)
    points /= np.linalg.norm(points, axis=1)[:, None]
    linked = points @ points.T >= 0.9
    component = np.arange(len(points))
    while True:
        least = np.where(linked, component, len(points)).min(axis=1)
        if (least == component).all():
            return linked.sum(axis=1) - 1, component
        component = least


@pytest.mark.parametrize("limits", [(8192, 16384), (100, 150)])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, limits):
    """Also with many short stretches of which some are split."""
    monkeypatch.setattr(vector_duplicates, "STRETCH_VECTORS", limits[0])
    monkeypatch.setattr(vector_duplicates, "MOST_VECTORS", limits[1])
    points = clustered(900)
    points[600:] = points[600]  # a third of all rows are copies of one vector
    rows = [(i, p.tolist(), 0, "x", 1, "x", "x") for i, p in enumerate(points)]
    found = vector_duplicates.near_duplicates(spark.createDataFrame(rows, VECTORS), recall=1 - 1e-9).orderBy("vec_id").collect()
    links, component = brute_links(points)
    assert [r["n_links"] for r in found] == links.tolist()
    assert [r["component_id"] for r in found] == component.tolist()
    assert [r["kept"] for r in found] == (component == np.arange(len(points))).tolist()


def test_lines_reach_the_recall():
    rng = np.random.default_rng(5)
    a, b = rng.standard_normal((2, 20_000, 32))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    for signs in (0, 4):
        lines = vector_duplicates.lines_needed(signs, 0.9)
        one, other = (vector_duplicates.places_on_lines(x, lines, signs) for x in (a, b))
        assert ((np.abs(one - other) <= vector_duplicates.window(0.9)).sum(axis=1) >= 2).mean() > 0.997


ODD_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [3e38, 3e38], [1e-40, 1e-40],
               [1.0, 1.0, 1.0], [-1.0, 0.0]]


def test_odd_vectors_link_with_nothing(spark):
    rows = [(i, v, None, None, None, None, None) for i, v in enumerate(ODD_VECTORS)]
    table = spark.createDataFrame(rows + rows + [(None, [1.0, 1.0], 1, "x", 1, "x", "x")], VECTORS)
    found = vector_duplicates.near_duplicates(table).orderBy("vec_id").collect()
    # Only the very long and the very short vector have the same direction.
    assert [(r["vec_id"], r["n_links"], r["component_id"]) for r in found] == [
        (i, int(i in (6, 7)), 6 if i == 7 else i) for i in range(len(ODD_VECTORS))]
    assert vector_duplicates.near_duplicates(table.limit(0)).collect() == []


def brute_negatives(rows, is_anchor):
    rows = sorted((i, np.floor(256 * np.array(v, dtype=np.float32).astype(np.float64)).astype(np.int64), label) for i, v, label in rows)
    found = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(8192, 4096), (50, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(6)
    points = clustered(400, seed=7) / 4
    points[250:] = points[250]  # many ties
    rows = [(i, p.tolist(), int(label)) for i, (p, label) in enumerate(zip(points, rng.integers(0, 3, 400)))]
    table = spark.createDataFrame([(*r, "x", 1, "x", "x") for r in rows], VECTORS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, lambda i: i % 10 == 0)


def test_products_are_exact():
    rng = np.random.default_rng(8)
    for most in (1, 300, 1 << 20, 1 << 27):
        a, b = rng.integers(-most, most + 1, (2, 9, 150))
        a[:, 2:] //= 64
        want = a.astype(object) @ b.astype(object).T
        assert (hard_negatives.exact_products(a.astype(float), b.astype(float)) == want).all()


def test_hard_negatives_of_odd_vectors(spark):
    rows = [(i, v, 1, None, None, None, None) for i, v in enumerate(ODD_VECTORS)]
    # Made-up rows: a positive with a score of 2 * 256**2 and, in its window, two equal negatives.
    more = [(20, [1.0, 1.0], 1), (21, [1.0, 1.0], 1), (23, [1.0, 0.5], 2), (22, [1.0, 0.5], 2), (24, [1.0, 0.5], None), (None, [1.0, 0.5], 2)]
    table = spark.createDataFrame(rows + [(*r, None, None, None, None) for r in more], VECTORS)
    found = hard_negatives.hard_negatives(table.union(table), F.col("vec_id") == 20).where("positive_id = 21").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(20, 21, 1, 22, 131072, 98304), (20, 21, 2, 23, 131072, 98304)]
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []
