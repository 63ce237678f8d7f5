"""Find stretches of a text that repeat themselves at once, and collapse them to one period.

Words are compared exactly. The suffixes of a text, one per word, are sorted, and neighbouring
ones are united in the order of their longest common prefix (LCP), the longest first. A class
of united suffixes is an ordered set of positions that continue alike for that many words. Two
positions that become neighbours in such a set, at a distance well within the LCP, start a
stretch with that distance as its smallest period.

Sorting and prefix lengths are array steps over a batch of texts. Uniting takes a few
microseconds per position, and is left out for texts in which no position comes again soon enough.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.textarrays import IN_WORD, map_texts, runs, scramble, span_hashes

# A run holds its period this often, and has this many words, at least.
MIN_REPEATS = 4
MIN_WORDS = 6

# Words that the first two periods of a run share with what follows, at least. Suffixes are told
# apart by their first 1, 2 and then 4 words before those without a match are let go.
LEAST_COMMON = 5
FIRST_WORDS = 4

# Words compared at a time.
STRIDE = 64

SPACE = 0x20


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose first four words occur again in their text, in the order of their suffixes.

    ``words`` are equal only within a text, and ``ends`` has the end of each position's text. Also
    returns, for each position, how far away the next such occurrence is (0 if there is none).
    """
    n = len(words)
    active, key, length = np.arange(n), words, 1
    rank, start, gap = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    kept = active
    while len(active):
        order = np.argsort(key, kind="stable")
        active, key, start = active[order], key[order], start[order]
        # Each class keeps the places that it had. A new class within it is named by its first place.
        at = np.arange(len(active))
        first = np.append(True, key[1:] != key[:-1])
        opens = np.append(True, start[1:] != start[:-1])
        start = start + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(opens, at, 0))
        rank[active] = start
        again = ~np.append(first[1:], True)
        if length == FIRST_WORDS:
            gap[active[:-1][again[:-1]]] = np.diff(active)[again[:-1]]
        shared = again | ~first
        active, start = active[shared], start[shared]
        if length == FIRST_WORDS:
            kept = active
        follows = active + length
        key = start * (n + 1) + np.where(follows < ends[active], rank[np.minimum(follows, n - 1)] + 1, 0)
        length *= 2
    if length <= FIRST_WORDS:
        kept = active
    return kept[np.argsort(rank[kept])], gap


def common_prefixes(words: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Number of words that each suffix in ``order`` shares with the one ahead of it; exact from five on.

    A suffix that follows a common word shares one word less than that word's suffix, so only
    the others are compared word by word.
    """
    n = len(words)
    ahead = np.full(n, -1)
    ahead[order[1:]] = order[:-1]
    at = np.flatnonzero(ahead >= 0)
    other = ahead[at]
    chained = (at > 0) & (other > 0) & (words[at - 1] == words[other - 1]) & (ahead[at - 1] == other - 1)
    common = np.zeros(len(at), dtype=np.int64)
    left, reach = np.flatnonzero(~chained), np.arange(STRIDE)
    while len(left):
        a, b = at[left] + common[left], other[left] + common[left]
        room = np.minimum(ends[at[left]] - a, ends[other[left]] - b)
        equal = ((words[np.minimum(a[:, None] + reach, n - 1)] == words[np.minimum(b[:, None] + reach, n - 1)])
                 & (reach < room[:, None]))
        more = np.where(equal.all(axis=1), STRIDE, equal.argmin(axis=1))
        common[left] += more
        left = left[more == STRIDE]
    head = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
    result = np.zeros(n, dtype=np.int64)
    result[at] = common[head] - (at - at[head])
    return result[order]


def unite(positions: list[int], common: list[int], places: list[int]) -> list[tuple[int, int, int]]:
    """``(start, distance, common words)`` of positions that become neighbours as classes are united.

    Each of ``places``, in the order of falling ``common``, unites the class of that place in
    ``positions`` with the class of the place ahead. Only distances of a third of the LCP or less count.
    """
    parent = list(range(len(positions)))
    members = [[p] for p in positions]
    found = []
    for place, shared in zip(places, common):
        a, b = place - 1, place
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        parent[b] = a
        large, small, members[b] = members[a], members[b], None
        reach = shared // (MIN_REPEATS - 1)
        before = None
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            # Neighbours from the smaller set itself were neighbours before.
            if at and large[at - 1] != before and position - large[at - 1] <= reach:
                found.append((large[at - 1], position - large[at - 1], shared))
            if (at < len(large) and large[at] - position <= reach
                    and (i + 1 == len(small) or small[i + 1] > large[at])):
                found.append((position, large[at] - position, shared))
            large.insert(at, position)
            before = position
    return found


def find_runs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and then period.

    Text ``i`` has the words from ``firsts[i]`` up to ``firsts[i + 1]``.
    """
    none = np.empty((0, 3), dtype=np.int64)
    count = np.diff(firsts)
    text = np.repeat(np.arange(len(count)), count)
    words = scramble(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ends = np.repeat(firsts[1:], count)
    order, gap = sorted_suffixes(words, ends)
    if not len(order):
        return none
    common = common_prefixes(words, ends, order)
    # A run's start comes again, for as long as the run lasts, after one period.
    longest = np.maximum(common, np.append(common[1:], 0))
    soon = (gap[order] > 0) & ((MIN_REPEATS - 1) * gap[order] <= longest)
    hopeful = np.zeros(len(count), dtype=bool)
    hopeful[text[order[soon]]] = True
    chosen = hopeful[text[order]]
    order, common = order[chosen], common[chosen]
    places = np.flatnonzero(common >= LEAST_COMMON)
    places = places[np.argsort(-common[places], kind="stable")]
    found = unite(order.tolist(), common[places].tolist(), places.tolist())
    if not found:
        return none
    start, period, shared = np.array(found, dtype=np.int64).T
    extends = (start > firsts[text[start]]) & (words[start - 1] == words[start + period - 1])
    whole = ~extends & (period + shared >= MIN_WORDS)
    made = np.stack([start, period + shared, period], axis=1)[whole]
    return made[np.lexsort((made[:, 2], made[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    starts, ends = runs(IN_WORD[data], offsets)
    firsts = np.searchsorted(starts, offsets)
    found = find_runs(span_hashes(data, starts, ends), firsts)
    # Words in a run behind its first period go.
    size = len(starts) + 1
    opened = np.bincount(found[:, 0] + found[:, 2], minlength=size) - np.bincount(found[:, 0] + found[:, 1], minlength=size)
    kept = np.flatnonzero(np.cumsum(opened[:-1]) == 0)
    # A kept word takes along the byte behind it, as a space, unless it is its text's last one.
    firsts_kept = np.searchsorted(kept, firsts)
    last = np.zeros(len(kept), dtype=bool)
    last[firsts_kept[1:][firsts_kept[1:] > firsts_kept[:-1]] - 1] = True
    stops = ends[kept] + ~last
    step = np.zeros(len(data) + 2, dtype=np.int8)
    step[starts[kept]] += 1
    step[stops] -= 1
    taken = np.cumsum(step[:-2], dtype=np.int8).astype(bool)
    text = np.where(IN_WORD[data], data, SPACE).astype(np.uint8)[taken]
    size = np.append(0, np.cumsum(stops - starts[kept]))[firsts_kept]
    collapsed = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(text))
    of_text = np.searchsorted(found[:, 0], firsts)
    rows = pa.StructArray.from_arrays(
        [pa.array(found[:, 0] - np.repeat(firsts[:-1], np.diff(of_text))), pa.array(found[:, 1]), pa.array(found[:, 2])],
        names=["start", "length", "period"])
    return [pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), rows), collapsed]


def collapse_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to the ``keep`` columns (default: all) of ``docs``.

    A run is a stretch of words that repeats its smallest period at least four times, over six
    words or more, and that no neighbouring word continues. ``runs`` has the ``start`` (a word
    number, from 0), ``length`` and ``period`` of each, by start. ``collapsed`` has the words that no
    run holds behind its first period, with a space between them. Words are separated by ASCII white
    space. A null text, like an empty one, has no words or runs and collapses to an empty text. Input
    columns named like a new one are replaced. Texts are processed whole.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)),
              T.StructField("collapsed", T.StringType())]
    return map_texts(docs, text_col, docs.columns if keep is None else keep, fields, _collapsed)


def longest_run(found: F.Column) -> F.Column:
    """The longest of an array of runs; of equal ones the first, then that of the smaller period."""
    return F.array_min(F.transform(found, lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, keep=["doc_id"]).withColumn("longest", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    exponent = F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        exponent.alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
