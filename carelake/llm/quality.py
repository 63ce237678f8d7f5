"""Quality rules whose cutoffs carry a bound on the clean documents they reject.

A rule rejects a document when one of its measures exceeds a cutoff. Labelled documents
choose the cutoffs: in each stratum (a language, say), a cutoff is allowed only if the exact
binomial upper bound on its share of rejected good documents stays within the rule's part of
the permitted rate. Cutoffs are tested from loose to strict up to the first that fails, and
the chance of a failing bound is shared among all strata and rules (Bonferroni), so that the
bounds hold for everything chosen at once.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.textarrays import IN_WORD, STARTS_CHARACTER, map_texts, runs, scramble, span_hashes, sums
from carelake.session import work_dir
from carelake.tables import write_table

# Words of a window whose repetition counts.
WINDOW = 8

SYMBOLS = b"#*$%&|<>"

# Base rule: too few words, or this percentage of the words lies in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Permitted share of good documents rejected in a stratum, and the chance that a bound fails.
FALSE_REJECTION = 0.02
FAILURE = 0.05

# Measures and the cutoffs tried, from strict to loose.
RULES = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
    "repeated_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeated_word_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25],
    "mean_word_length": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups equal items of a text, and whether each item but the first equals the one before."""
    keys = hashes ^ scramble(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    return order, keys[order][1:] == keys[order][:-1]


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1
    in_word = IN_WORD[data]
    starts, ends = runs(in_word, offsets)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)

    lines, line_ends = runs(data != 0x0A, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    lines, line_ends = lines[filled], line_ends[filled]
    line_text = np.searchsorted(offsets, lines, "right") - 1
    order, again = _repeats(span_hashes(data, lines, line_ends), line_text)
    n_dup_lines = np.bincount(line_text[order[1:][again]], minlength=texts)

    words = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(texts), n_words)
    n = max(0, len(words) - WINDOW + 1)
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    order, again = _repeats(scramble(windows[inside]), text[inside])
    found = np.zeros(len(inside), dtype=bool)
    found[order[1:][again]] = True
    found[order[:-1][again]] = True
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    cover[inside[found]] += 1
    cover[inside[found] + WINDOW] -= 1
    n_repeat_words = sums(np.cumsum(cover[:-1]) > 0, first)

    counts = [n_words, sums(in_word & STARTS_CHARACTER[data], offsets), sums(_IS_SYMBOL[data], offsets),
              np.bincount(line_text, minlength=texts), n_dup_lines, n_repeat_words]
    return [c.astype(np.int64) for c in counts]


def measure(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the ``COUNTS`` of each text to the ``keep`` columns (default: all).

    Words are split at ASCII white space. ``word_chars`` counts the code points in words,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` the words in ``WINDOW``-word windows that occur twice or more in the
    text. A null text has zeros throughout. Input columns named like a count are replaced.
    """
    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    return map_texts(docs, text_col, docs.columns if keep is None else keep, fields, _count)


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _measures() -> dict[str, F.Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
    }


def rate_bound(rejected: int, total: int, failure: float) -> float:
    """Exact binomial (Clopper-Pearson) upper bound on a rate of which ``rejected`` of ``total`` were seen."""
    if rejected >= total:
        return 1.0

    def at_most(p: float) -> float:
        logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                + k * math.log(p) + (total - k) * math.log1p(-p) for k in range(rejected + 1)]
        top = max(logs)
        return math.exp(top) * sum(math.exp(x - top) for x in logs)

    low, high = rejected / total, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > failure else (low, middle)
    return high


def choose_cutoffs(labelled: DataFrame, stratum_col: str, good_col: str,
                   false_rejection: float = FALSE_REJECTION, failure: float = FAILURE) -> dict[tuple, float]:
    """``{(stratum, rule): cutoff}`` from measured documents with a true or false ``good_col``.

    Of the allowed cutoffs, the one that rejects the most bad documents beyond good ones is
    taken, and the loosest among equals. A rule without an allowed cutoff that helps is off in
    that stratum. Rows without a label are left out; a null stratum is one of its own. Only
    strata with enough good documents for any bound to hold are sent to the driver.
    """
    part = false_rejection / len(RULES)
    enough = math.log(len(RULES) / failure) / -math.log1p(-part)
    measures = _measures()
    good = F.col(good_col)
    counts = [F.count_if(good).alias("good")]
    for rule, cutoffs in RULES.items():
        for i, cutoff in enumerate(cutoffs):
            counts += [F.count_if(good & (measures[rule] > cutoff)).alias(f"good_{rule}_{i}"),
                       F.count_if(~good & (measures[rule] > cutoff)).alias(f"bad_{rule}_{i}")]
    rows = (labelled.where(good.isNotNull() & ~base_failed()).groupBy(F.col(stratum_col).alias("stratum"))
            .agg(*counts).where(F.col("good") >= enough).collect())
    chosen = {}
    for row in rows:
        for rule, cutoffs in RULES.items():
            gain = 0
            for i in reversed(range(len(cutoffs))):
                rejected, caught = row[f"good_{rule}_{i}"], row[f"bad_{rule}_{i}"]
                if rate_bound(rejected, row["good"], failure / (len(RULES) * len(rows))) > part:
                    break
                if caught - rejected > gain:
                    gain = caught - rejected
                    chosen[row["stratum"], rule] = cutoffs[i]
    return chosen


def apply_cutoffs(measured: DataFrame, cutoffs: dict[tuple, float], stratum_col: str) -> DataFrame:
    """Add ``base_failed``, and ``kept``: neither the base rule nor a cutoff of the stratum rejects."""
    rejected = base_failed()
    for rule, value in _measures().items():
        own = {s: c for (s, r), c in cutoffs.items() if r == rule}
        if None in own:
            rejected = rejected | (F.col(stratum_col).isNull() & (value > own.pop(None)))
        if own:
            table = F.create_map(*[F.lit(x) for x in chain.from_iterable(own.items())])
            rejected = rejected | F.coalesce(value > F.try_element_at(table, F.col(stratum_col)), F.lit(False))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~rejected)


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Text counts and the verdict of every document, with cutoffs by language."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    measured = write_table(measure(docs, keep=["doc_id", "lang"]), work_dir(spark, "text-counts"))
    labels = spark.read.parquet(f"{lake_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = choose_cutoffs(measured.join(labels, "doc_id"), "lang", "good")
    return apply_cutoffs(measured, cutoffs, "lang").drop("lang", "n_lines")
