"""Language identification with labelled spans for mixed-language text.

A model holds, for each language, log-probabilities of letter trigrams and the scripts that
the language is written in. In a text, the script of a word narrows its candidate languages;
each candidate scores the word by its trigrams; and a Viterbi pass over the words, in which
changing the language costs ``SWITCH_PENALTY``, labels spans of one language. The language
of the text is the one whose spans hold most letters.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.textarrays import STARTS_CHARACTER, map_texts, runs, sampled_per, sums, text_chunks

UNDETERMINED = "und"

# Labelled texts that the model is fitted on, at most (about).
TRAINING_TEXTS = 20_000

# Cost of a change of language between two words, in nats.
SWITCH_PENALTY = 12.0

# A language uses a script if it holds this share of the language's letters.
SCRIPT_SHARE = 0.01

# Texts are labelled in groups of about this many bytes, so that one step serves many texts.
GROUP_BYTES = 12 << 20

TRIGRAM_BITS = 16

# First code point of each script's range, and the script's number; 0 is for all others.
SCRIPT_RANGES = [
    (0x0000, 1),   # Latin
    (0x0370, 2),   # Greek
    (0x0400, 3),   # Cyrillic
    (0x0530, 4),   # Armenian
    (0x0590, 5),   # Hebrew
    (0x0600, 6),   # Arabic
    (0x0700, 0),
    (0x0900, 7),   # Devanagari
    (0x0980, 8),   # Bengali
    (0x0A00, 0),
    (0x0B80, 9),   # Tamil
    (0x0C00, 0),
    (0x0E00, 10),  # Thai
    (0x0E80, 0),
    (0x10A0, 11),  # Georgian
    (0x1100, 12),  # Hangul
    (0x1200, 0),
    (0x1E00, 1),   # Latin
    (0x1F00, 2),   # Greek
    (0x2000, 0),
    (0x3040, 13),  # Kana
    (0x3100, 0),
    (0x3400, 14),  # Han
    (0xA000, 0),
    (0xAC00, 12),  # Hangul
    (0xD7B0, 0),
    (0xF900, 14),  # Han
    (0xFB00, 0),
    (0x20000, 14),  # Han
]
SCRIPTS = 15
CODE_POINTS = 0x110000


@dataclass
class LanguageModel:
    """Languages in order, trigram log-probabilities and the languages of each script."""

    languages: list[str]
    scores: np.ndarray      # trigram slot x language
    candidates: np.ndarray  # script x language


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case form of each letter or mark, 0 for anything else; and which are marks."""
    table, marks = np.zeros(CODE_POINTS, dtype=np.uint32), np.zeros(CODE_POINTS, dtype=bool)
    for i in range(CODE_POINTS):
        kind = unicodedata.category(chr(i))[0]
        if kind in "LM":
            lower = chr(i).lower()
            table[i] = ord(lower) if len(lower) == 1 else i
            marks[i] = kind == "M"
    return table, marks


def _words(data: np.ndarray, offsets: np.ndarray):
    """Letters (0 elsewhere), word starts and ends, trigram slots, scripts, code point offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    place = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(STARTS_CHARACTER[data], out=place[1:])
    offsets = place[offsets]
    table, marks = _letters()
    letters = table[points]
    starts, ends = runs(letters != 0, offsets)
    if marks[points[starts]].any():
        # Marks belong to a letter; on their own, as behind a symbol, they make no word.
        own = sums((~marks[points] & (letters != 0)).astype(np.int64), np.append(starts, len(letters)))
        for start, end in zip(starts[own == 0].tolist(), ends[own == 0].tolist()):
            letters[start:end] = 0
        starts, ends = starts[own > 0], ends[own > 0]
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    before[starts] = 0
    after[ends - 1] = 0
    slots = before * np.uint32(0x9E3779B1) + letters * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    slots = (slots ^ (slots >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TRIGRAM_BITS)
    first = np.array([r[0] for r in SCRIPT_RANGES])
    kinds = np.array([r[1] for r in SCRIPT_RANGES])
    scripts = kinds[np.searchsorted(first, letters[starts], "right") - 1]
    return letters, starts, ends, slots, scripts, offsets


def train(labelled: DataFrame, text_col: str, lang_col: str, id_col: str,
          limit: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on about ``limit`` labelled texts; rows without a language are left out.

    Each language has an equal part in the limit, so that rare ones are learned from large tables too.

    Trigram and script counts are added up per language on the cluster; the driver receives
    at most ``2**TRIGRAM_BITS + SCRIPTS`` sums per language.
    """
    rows = sampled_per(labelled.where(F.col(lang_col).isNotNull()), lang_col, id_col, limit)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for row, data, offsets in text_chunks(batch.column("text")):
                letters, starts, ends, slots, scripts, offsets = _words(data, offsets)
                first = np.searchsorted(starts, offsets)
                for i, name in enumerate(names[row:row + len(offsets) - 1]):
                    total = totals.setdefault(name, np.zeros((1 << TRIGRAM_BITS) + SCRIPTS, dtype=np.int64))
                    inside = slice(offsets[i], offsets[i + 1])
                    total[:1 << TRIGRAM_BITS] += np.bincount(slots[inside][letters[inside] != 0],
                                                             minlength=1 << TRIGRAM_BITS)
                    own = slice(first[i], first[i + 1])
                    total[1 << TRIGRAM_BITS:] += np.bincount(
                        scripts[own], weights=(ends - starts)[own], minlength=SCRIPTS).astype(np.int64)
        for name, total in totals.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slot)), pa.array(slot.astype(np.int32)), pa.array(total[slot])],
                names=["lang", "slot", "n"])

    counts = (rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(count, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros(((1 << TRIGRAM_BITS) + SCRIPTS, max(1, len(languages))))
    if languages:
        column = np.searchsorted(np.array(languages, dtype=object), np.array(counts["lang"].to_pylist(), dtype=object))
        table[counts["slot"].to_numpy(), column] = counts["n"].to_numpy()
    trigrams, scripts = table[:1 << TRIGRAM_BITS] + 0.1, table[1 << TRIGRAM_BITS:]
    candidates = scripts > SCRIPT_SHARE * scripts.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), candidates)


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word, for texts whose words start at ``first`` (one more than texts).

    All texts take a step together, the longest first, so a step is one array operation.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    best = np.zeros(len(scores), dtype=np.int16)       # best language before the word
    switched = np.zeros(scores.shape, dtype=bool)      # the word's path comes from `best`
    total = np.zeros((len(lengths), scores.shape[1]), dtype=np.float64)
    for t in range(steps):
        n = active[t]
        at, now = begin[:n] + t, total[:n]
        if t:
            top = now.argmax(axis=1)
            change = (now[np.arange(n), top] - penalty)[:, None]
            best[at] = top
            switched[at] = now < change
            np.maximum(now, change, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    current = total.argmax(axis=1) if len(lengths) else np.zeros(0, int)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at, now = begin[:n] + t, current[:n]
        labels[at] = now
        current[:n] = np.where(switched[at, now], best[at], now)
    return labels


SPAN = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())]))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None,
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to the ``keep`` columns (default: all).

    ``lang_spans`` lists start and end (code points, end exclusive) and language of each span.
    ``score`` is the share of the letters that lie in spans of ``lang_pred``. A null text, one
    without letters, and any text under a model without languages is ``und`` with score 0 and
    no spans. Ties go to the language that comes first by name. Input columns named like a
    new one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(data, offsets):
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        parts, shift, words = [], 0, 0
        lo = 0
        while lo < len(offsets) - 1:  # word scores, a few texts at a time
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + (1 << 20), "right")) - 1)
            letters, starts, ends, slots, scripts, inner = _words(data[offsets[lo]:offsets[hi]],
                                                                  offsets[lo:hi + 1] - offsets[lo])
            word_of = np.concatenate([starts, [len(letters)]])
            scores = np.empty((len(starts), model.scores.shape[1]), dtype=np.float32)
            for k in range(scores.shape[1]):
                values = model.scores[:, k][slots]
                values[letters == 0] = 0
                scores[:, k] = sums(values, word_of)
            scores[~model.candidates[scripts]] -= 1e4
            first = np.searchsorted(starts, inner)
            text = np.repeat(np.arange(hi - lo), np.diff(first))
            parts.append((scores, starts - inner[text], ends - inner[text], first[:-1] + words))
            words, lo = words + len(starts), hi
        scores, starts, ends, first = (np.concatenate(x) for x in zip(*parts))
        first = np.append(first, words)
        texts = len(first) - 1
        text = np.repeat(np.arange(texts), np.diff(first))
        labels = viterbi(scores, first, penalty)
        letters = np.zeros((texts, max(1, len(model.languages))))
        np.add.at(letters, (text, labels), ends - starts)
        total = letters.sum(axis=1)
        top = letters.argmax(axis=1)
        found = (total > 0) & bool(model.languages)
        score = np.where(found, letters[np.arange(texts), top] / np.maximum(total, 1), 0.0)
        opens = np.ones(words, dtype=bool)
        opens[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
        opens &= bool(model.languages)
        at = np.flatnonzero(opens)
        closes = np.append(at[1:], words) - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[at]), pa.array(ends[closes] if len(at) else ends[:0]),
             pa.array(names[labels[at]], pa.string())], names=["start", "end", "lang"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), spans)
        return [pa.array(names[np.where(found, top, -1)], pa.string()), score, lists]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("lang_spans", SPAN)]
    return map_texts(docs, text_col, docs.columns if keep is None else keep, fields, label, GROUP_BYTES)


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on the labelled documents outside the holdout.

    One document in five, chosen by its id, is held out and never trains the model.
    """
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out), "text", "lang", "doc_id")
    return identify(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
