"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for packing, so the plan is made from that
histogram. A pattern is a set of lengths that fit one sequence. How often to use each is a
linear program with one covering constraint per length. Multiplicative weights solve it: in
each round a knapsack dynamic program finds the patterns of most weight, they serve what they
can of the demand, and the weights of lengths that lag behind grow. With these weights, whole
uses of the heaviest patterns are taken that never exceed the demand, and the pieces that no
such pattern serves go to the fullest sequence with room.

Pieces then take their places by rank within their length, in parallel.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.textarrays import text_chunks
from carelake.session import work_dir
from carelake.tables import write_table

SEQUENCE_TOKENS = 1024

# Token that ends each document, and the one that this text stands for in a document.
END_TOKEN = 2
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
LONG_RUN_TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces of one length are ranked in so many groups at once.
RANK_GROUPS = 256

# Rounds that set the weights of the lengths, and rounds that then use patterns for good.
PRICE_ROUNDS = 50
USE_ROUNDS = 60

# How strongly weights react to lagging service, how much lighter than the heaviest a pattern in
# use may be, and the part of the open demand that it serves at once.
RATE = 0.3
SLACK = 0.01
STEP = 0.25


@lru_cache(maxsize=1)
def _encoder(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=1)
def _long_run_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """Ids of a text.

    The fast tokenizer gives up on runs of about a million blanks; the slower one with the same
    vocabulary takes the texts that hold one.
    """
    try:
        return _encoder(os.path.join(tokenizer_dir, TOKENIZER_FILE)).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        tokenizer = _long_run_encoder(os.path.join(tokenizer_dir, LONG_RUN_TOKENIZER_FILE))
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def token_pieces(docs: DataFrame, tokenizer_dir: str, text_col: str = "text", keep: list[str] | None = None,
                 most: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece of each text: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids``.

    The ids of a text end with ``END_TOKEN``. Only a text of more than ``most`` ids is cut, so that
    every piece but the first has exactly ``most``. A null text is empty and has the end token
    alone. The ``keep`` columns (default: all but the text) are repeated for each piece; those
    named like a new column are replaced. ``tokenizer_dir`` must be readable on every worker.
    """
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    names = [f.name for f in fields]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in [*names, text_col]]

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("__text")):
                raw = data.tobytes()
                rows, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    found = token_ids(raw[a:b].decode("utf-8", "replace"), tokenizer_dir)
                    found = np.append(found, END_TOKEN).astype("<u4")
                    at, k = 0, 0
                    while at < len(found):
                        end = at + ((len(found) - at) % most or most)
                        own = found[at:end]
                        rows.append(i), piece.append(k), start.append(at), length.append(end - at)
                        crc.append(zlib.crc32(own.tobytes()))
                        if with_ids:
                            ids.append(own.astype(np.int32))
                        at, k = end, k + 1
                columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                           pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                taken = pa.array(rows, pa.int64()) if rows else pa.array([], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, len(offsets) - 1).take(taken) for c in keep] + columns, names=keep + names)

    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    return docs.select(*keep, F.col(text_col).cast("string").alias("__text")).mapInArrow(run, schema)


def _price(lengths: np.ndarray, weights: np.ndarray, room: int) -> list[tuple[float, dict[int, int]]]:
    """For each length the pattern of most weight that uses it, by one knapsack dynamic program.

    A pattern maps positions in ``lengths`` to counts.
    """
    best, chosen = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(room + 1), "right").tolist()
    for space in range(int(lengths[0]), room + 1):
        values = best[space - lengths[:fitting[space]]] + weights[:fitting[space]]
        top = int(values.argmax())
        best[space], chosen[space] = values[top], top
    chosen, sizes, patterns = chosen.tolist(), lengths.tolist(), []
    for first, size in enumerate(sizes):
        pattern, space = {first: 1}, room - size
        while chosen[space] >= 0:
            pattern[chosen[space]] = pattern.get(chosen[space], 0) + 1
            space -= sizes[chosen[space]]
        patterns.append((float(weights[first] + best[room - size]), pattern))
    return patterns


def _serve(lengths: np.ndarray, weights: np.ndarray, left: np.ndarray, part: float, room: int,
           whole: bool) -> list[tuple[dict[int, int], float]]:
    """Uses of the heaviest patterns, each up to a part of what is left of its lengths, which they reduce."""
    uses, priced = [], sorted(_price(lengths, weights, room), key=lambda p: -p[0])
    for weight, pattern in priced:
        if weight < (1 - SLACK) * priced[0][0]:
            break
        times = min(min(left[k] / n, np.ceil(left[k] * part / n)) for k, n in pattern.items())
        times = np.floor(times) if whole else times
        if times > 0:
            for k, n in pattern.items():
                left[k] -= times * n
            uses.append((pattern, times))
    return uses


def _best_fit(left: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Put each piece, the longest first, into the fullest sequence with room; equal ones go together."""
    by_free: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            free = next((f for f in range(length, room) if by_free.get(f)), room)
            pattern, sequences = by_free[free].pop() if free < room else ({}, count)
            each = min(free // length, count)
            filled = min(sequences, count // each)
            if free < room and sequences > filled:
                by_free[free].append((pattern, sequences - filled))
            by_free.setdefault(free - each * length, []).append((pattern | {length: each}, filled))
            count -= each * filled
    return [group for groups in by_free.values() for group in groups]


def plan(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """``(pattern, uses)`` that place every piece of the histogram; a pattern maps lengths to counts."""
    full = [({room: 1}, histogram[room])] if histogram.get(room) else []
    result = full.copy()
    lengths = np.array(sorted(n for n, count in histogram.items() if count and n < room), dtype=np.int64)
    if not len(lengths):
        return result
    demand = np.array([histogram[n] for n in lengths.tolist()], dtype=float)

    def behind(left: np.ndarray) -> np.ndarray:
        """How much less of each length is served than of all tokens."""
        return left / demand - (left @ lengths) / (demand @ lengths)

    # Weights start at the share of a sequence that a piece fills. The fractional solution of each
    # round shows which lengths are hard to serve.
    weights = lengths / room
    for t in range(PRICE_ROUNDS):
        left = demand.copy()
        _serve(lengths, weights, left, 1.0, room, whole=False)
        weights *= np.exp(RATE * behind(left) / np.sqrt(1 + t))
    left = demand.copy()
    for _ in range(USE_ROUNDS):
        weights *= np.exp(RATE * behind(left))
        open_ = np.flatnonzero(left)
        if not len(open_):
            break
        now = left[open_]
        for pattern, times in _serve(lengths[open_], weights[open_], now, STEP, room, whole=True):
            result.append(({int(lengths[open_[k]]): n for k, n in pattern.items()}, int(times)))
        left[open_] = now
    result += _best_fit({int(n): int(count) for n, count in zip(lengths, left) if count}, room)
    # For some spreads of lengths, plain best fit leaves less room.
    plain = full + _best_fit({n: histogram[n] for n in lengths.tolist()}, room)
    return min(result, plain, key=lambda patterns: sum(times for _, times in patterns))


def pack(pieces: DataFrame, order_by: list[str], room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``room``.

    Sequences are filled from 0 without gaps, and no piece is split. A piece of ``room`` is a sequence by itself
    and is not moved; its sequence has a negative number. ``order_by`` names columns
    that tell other pieces apart; equal rows may trade places. ``pieces`` is read several times and has to be
    a written table. Columns named like a new one are replaced. At most ``room * RANK_GROUPS`` counts reach the driver, and the plan that
    goes to the workers at most ``USE_ROUNDS`` patterns per length, whatever the number of pieces.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    whole = (pieces.where(F.col("length") == room)
             .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    grouped = pieces.where(F.col("length") < room).withColumn("__group", F.pmod(F.xxhash64(*order_by), F.lit(RANK_GROUPS)).cast("int"))
    counts = np.zeros((room + 1, RANK_GROUPS), dtype=np.int64)
    for row in grouped.groupBy("length", "__group").count().collect():
        counts[row["length"], row["__group"]] = row["count"]
    before = np.cumsum(counts, axis=1) - counts
    totals = counts.sum(axis=1)

    # For each length, runs of ranks with the first sequence, uses per sequence and offset of each.
    entries, sequence, taken = [], 0, np.zeros(room + 1, dtype=np.int64)
    for pattern, times in plan({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, room):
        offset = 0
        for length, each in pattern.items():
            entries.append((length, taken[length], sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast((before, table))
    names = pieces.columns

    def place(batches):
        before, table = shared.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, group, rank = (batch.column(c).to_numpy() for c in ("length", "__group", "__rank"))
            rank = rank + before[length, group] - 1
            _, first, sequence, each, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            turn, slot = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(sequence + turn), pa.array(offset + slot * length)],
                names=[*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    rank = F.row_number().over(Window.partitionBy("length", "__group").orderBy(*order_by))
    return grouped.withColumn("__rank", rank.cast("long")).mapInArrow(place, schema).unionByName(whole)


def packed_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all texts with their token ids and places; repeated rows are packed as often as they occur."""
    pieces = write_table(token_pieces(docs, tokenizer_dir, text_col, [id_col]),
                         work_dir(docs.sparkSession, "token-pieces"))
    return pack(pieces, [id_col, "piece", "ids_crc32"])


def document_packing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document, with the tokenizer in the folder ``TOKENIZER_DIR`` names."""
    return packed_documents(spark.read.parquet(f"{lake_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"]).drop("ids")
