"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words of a text and their beginnings, which stand for all forms of
a word. Besides the labelled texts it is fitted on counterfactual copies, in which each term for
a group of people is swapped for another one, with its beginning: the squared change of the whole
score between a text and its copy is added to the loss. So a term that merely appears in toxic texts gains no weight, and
neutral mentions of it stay unflagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.textarrays import folded_words, map_texts, runs, sampled, span_hashes
from carelake.session import work_dir
from carelake.tables import write_table

# Labelled texts that the model is fitted on, at most (about).
TRAINING_TEXTS = 20_000

# Bytes of a word's beginning.
STEM = 4

# Words and beginnings that the model may weigh, at most, and texts that each must occur in.
VOCABULARY = 20_000
MIN_TEXTS = 4

THRESHOLD = 0.3

# Weight of the squared score change under a swap, and of squared word weights.
COUNTERFACTUAL = 10.0
RIDGE = 2e-4

# Terms for groups of people, which are swapped for one another. Their plurals are swapped for plurals.
IDENTITY_TERMS = [
    "african", "arab", "asian", "atheist", "bisexual", "black", "blind", "buddhist", "catholic", "christian",
    "deaf", "disabled", "elderly", "female", "gay", "heterosexual", "hindu", "hispanic", "homosexual",
    "immigrant", "jewish", "latino", "lesbian", "male", "men", "mexican", "muslim", "protestant", "queer",
    "refugee", "sikh", "straight", "transgender", "white", "women", "young",
]


@dataclass
class ToxicityModel:
    """Sorted word hashes with their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def term_hashes(terms: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(terms).encode(), dtype=np.uint8)
    starts, ends = runs(data != 0x20, np.array([0, len(data)]))
    return span_hashes(data, starts, ends)


def with_plurals(terms: list[str]) -> list[str]:
    """All terms, and then the plural of each in the same order."""
    return terms + [term + "s" for term in terms]


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each longer word's beginning, and 0 for a short word."""
    found, long = np.zeros(len(starts), dtype=np.uint64), ends - starts > STEM
    found[long] = ~span_hashes(data, starts[long], starts[long] + STEM)
    return found


def term_beginnings(terms: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(terms).encode(), dtype=np.uint8)
    return _beginnings(data, *runs(data != 0x20, np.array([0, len(data)])))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and beginning of each word."""
    folded, starts, ends = folded_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return text, span_hashes(folded, starts, ends), _beginnings(folded, starts, ends)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word, and of each longer word's beginning."""
    text, words, begins = _words(data, offsets)
    return np.concatenate([text, text[begins != 0]]), np.concatenate([words, begins[begins != 0]])


def swaps(words: np.ndarray, begins: np.ndarray, terms: np.ndarray, term_begins: np.ndarray,
          turn: int, forms: int = 1) -> tuple[list[int], list[int]]:
    """Features that a text loses and gains when each of its terms becomes another one.

    A beginning that another word of the text shares stays. ``turn`` chooses the stand-ins; it should
    differ from text to text, so that each term is compared with many others. ``terms`` lists them in one or
    more ``forms``: all in the first form, then all in the second, in the same order.
    """
    order = np.argsort(terms)
    place = order[np.minimum(np.searchsorted(terms[order], words), len(terms) - 1)] if len(terms) > 1 else np.zeros(len(words), int)
    at = np.flatnonzero(terms[place] == words) if len(terms) > 1 else np.empty(0, int)
    if not len(at):
        return [], []
    # A stand-in has the same form: each form has a stretch of its own in the list.
    count = len(terms) // forms
    form, own = np.divmod(place[at], count)
    other = form * count + (own + 1 + turn % max(count - 1, 1)) % count
    new_words, new_begins = words.copy(), begins.copy()
    new_words[at], new_begins[at] = terms[other], term_begins[other]
    old, new = ({*w.tolist(), *b.tolist()} - {0} for w, b in ((words, begins), (new_words, new_begins)))
    return sorted(old - new), sorted(new - old)


def _distinct_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features in order of text."""
    text, words = _features(data, offsets)
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    return text[new], words[new]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, identity: np.ndarray, counterfactual: float = COUNTERFACTUAL,
        steps: int = 400, changes: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> ToxicityModel:
    """Fit the weights to distinct features of each text and its label, 0 or 1.

    ``identity`` has the features of terms for groups. ``changes`` lists text, feature and sign of
    what the counterfactual copies lose (-1) and gain (1); without it, all features count as words.
    """
    if changes is None:
        none = np.zeros(len(identity), dtype=np.uint64)
        made = [swaps(t, np.zeros(len(t), dtype=np.uint64), identity, none, i) for i, t in enumerate(texts)]
        made = [(i, f, sign) for i, pair in enumerate(made) for sign, own in zip((-1, 1), pair) for f in own]
        changes = tuple(np.array([m[k] for m in made], dtype=d) for k, d in enumerate((np.int64, np.uint64, np.int64)))
    changed, feature, sign = changes
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    row = np.repeat(np.arange(len(texts)), lengths)
    words = np.concatenate([*texts, np.empty(0, np.uint64)]).astype(np.uint64)
    known, column = np.unique(np.concatenate([words, feature]), return_inverse=True)
    column, swapped = column[:len(words)], column[len(words):]
    found = np.bincount(column, minlength=len(known))
    if not len(known) or not 0 < toxic.sum() < len(toxic):
        odds = (toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(odds)))
    # The words whose share among toxic texts differs most clearly from their share overall.
    rate = toxic.mean()
    in_toxic = np.bincount(column, weights=toxic[row], minlength=len(known))
    clear = np.abs(in_toxic - rate * found) / np.sqrt(np.maximum(found, 1) * rate * (1 - rate))
    clear[found < MIN_TEXTS] = 0
    group = np.isin(known, identity)
    clear[group] = np.inf
    chosen = np.sort(np.argsort(-clear, kind="stable")[:VOCABULARY])
    chosen = chosen[clear[chosen] > 2]
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    column = place[column]
    row, column = row[column >= 0], column[column >= 0]
    swapped = place[swapped]
    changed, sign, swapped = changed[swapped >= 0], sign[swapped >= 0], swapped[swapped >= 0]

    def gradient(w, b):
        score = _sigmoid(np.bincount(row, weights=w[column], minlength=len(texts)) + b)
        error = (score - toxic) / len(texts)
        g = np.bincount(column, weights=error[row], minlength=len(w)) + RIDGE * w
        change = np.bincount(changed, weights=sign * w[swapped], minlength=len(texts))
        g += 2 * counterfactual / len(texts) * np.bincount(swapped, weights=sign * change[changed], minlength=len(w))
        return g, error.sum()

    w, b = np.zeros(len(chosen)), float(np.log(rate / (1 - rate)))
    m, v, mb, vb = np.zeros(len(w)), np.zeros(len(w)), 0.0, 0.0
    for t in range(1, steps + 1):  # Adam
        g, gb = gradient(w, b)
        m, v, mb, vb = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g, 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
        rate_now = 0.1 * min(1.0, 4 * (1 - t / (steps + 1)))
        w -= rate_now * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
        b -= rate_now * (mb / (1 - 0.9 ** t)) / (np.sqrt(vb / (1 - 0.99 ** t)) + 1e-9)
    return ToxicityModel(known[chosen], w, b)


def train(labelled: DataFrame, text_col: str, toxic_col: str, id_col: str,
          identity_terms: list[str] = IDENTITY_TERMS, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on about ``limit`` labelled texts.

    The cluster counts which words tell the classes apart, and the driver receives only these
    words of each text. Rows without a label are left out; without two classes the model gives
    the base rate.
    """
    spark = labelled.sparkSession
    rows = sampled(labelled.where(F.col(toxic_col).isNotNull()), id_col, limit)

    listed = with_plurals(identity_terms)
    terms, term_begins = term_hashes(listed), term_beginnings(listed)
    lists = ["words", "lost", "gained"]

    def hashed(data, offsets):
        text, words = _distinct_features(data, offsets)
        starts = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        text, plain, begins = _words(data, offsets)
        edges = np.searchsorted(text, np.arange(len(offsets)))
        made = [swaps(plain[a:b], begins[a:b], terms, term_begins, i, forms=2)
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
        return [pa.ListArray.from_arrays(pa.array(starts), pa.array(words.view(np.int64))),
                *(pa.array([np.array(m[k], dtype=np.uint64).view(np.int64) for m in made], pa.list_(pa.int64())) for k in (0, 1))]

    found = map_texts(rows.withColumn("__toxic", F.col(toxic_col).cast("double")), text_col, ["__toxic"],
                      [T.StructField(c, T.ArrayType(T.LongType())) for c in lists], hashed)
    found = write_table(found.withColumn("row", F.monotonically_increasing_id()), work_dir(spark, "toxicity-words"))
    labels = found.select("row", F.col("__toxic").alias("toxic")).toArrow().sort_by("row")
    toxic = labels["toxic"].to_numpy()
    rate = float(toxic.mean()) if len(toxic) else 0.0
    pairs = found.select("row", F.col("__toxic").alias("toxic"), F.explode("words").alias("word"))
    identity = np.unique(np.concatenate([terms, term_begins[term_begins != 0]]))
    clear = F.abs(F.col("toxic") - rate * F.col("n")) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    group = F.col("word").isin(identity.view(np.int64).tolist())
    telling = (pairs.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
               .where((F.col("n") >= MIN_TEXTS) | group)
               .orderBy(F.desc(group), F.desc(clear), "word").limit(VOCABULARY).select("word"))
    kept = pairs.join(telling, "word").select("row", "word").toArrow()
    place = np.searchsorted(labels["row"].to_numpy(), kept["row"].to_numpy())
    words = kept["word"].to_numpy().view(np.uint64)
    order = np.lexsort((words, place))
    texts = np.split(words[order], np.searchsorted(place[order], np.arange(1, len(toxic)))) if len(toxic) else []
    changes = (found.select("row", F.explode("lost").alias("feature"), F.lit(-1).alias("sign"))
               .union(found.select("row", F.explode("gained"), F.lit(1)))).toArrow().sort_by([("row", "ascending"), ("feature", "ascending")])
    return fit(texts, toxic, identity, changes=(np.searchsorted(labels["row"].to_numpy(), changes["row"].to_numpy()),
                                                changes["feature"].to_numpy().view(np.uint64), changes["sign"].to_numpy().astype(np.int64)))


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None,
                threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) to the ``keep`` columns (default: all).

    A null or empty text has the score of a text without known words. Input columns named
    like a new one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(data, offsets):
        model = shared.value
        text, words = _features(data, offsets)
        place = np.searchsorted(model.words, words)
        place[place == len(model.words)] = 0
        known = np.flatnonzero(model.words[place] == words) if len(model.words) else np.empty(0, int)
        pairs = np.unique(text[known] * max(1, len(model.words)) + place[known])
        text, place = np.divmod(pairs, max(1, len(model.words)))
        total = np.bincount(text, weights=model.weights[place], minlength=len(offsets) - 1)
        score = _sigmoid(total + model.intercept)
        return [score, (score >= threshold).astype(np.int32)]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return map_texts(docs, text_col, docs.columns if keep is None else keep, fields, score)


def document_toxicity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled documents outside the holdout.

    One document in four, chosen by its id, is held out and never trains the model.
    """
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{lake_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = train(docs.select("doc_id", "text").join(labels, "doc_id"), "text", "toxic", "doc_id")
    return score_texts(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
