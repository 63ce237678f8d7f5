"""Texts of an Arrow batch as flat numpy arrays: words, hashes and sums per text.

A batch of UTF-8 texts is one byte array with an offset per text. Word boundaries, word
hashes and per-text sums are then a few passes over that array, with no Python work per
word. Batches are cut into chunks of ``CHUNK_BYTES`` so that the passes stay small; a longer
text is a chunk of its own and is processed whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 2 << 20

# White space is the ASCII set: space and 0x09 to 0x0D. All else belongs to a word.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

# First byte of a UTF-8 character.
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

# For word features: A-Z in lower case, other ASCII signs than letters and digits are 0.
FOLDED = np.array([b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` of consecutive texts; a null text is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data if data is not None else b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses from one text to the next."""
    if not len(mask):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    filled = offsets[:-1] < offsets[1:]
    first = mask.copy()
    first[1:] &= ~mask[:-1]
    opening = offsets[:-1][filled]
    first[opening] = mask[opening]
    last = mask.copy()
    last[:-1] &= ~mask[1:]
    closing = offsets[1:][filled] - 1
    last[closing] = mask[closing]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring offsets."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, from one running sum over all bytes."""
    size = 1 << max(21, int(len(data)).bit_length())
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[:len(data)], out=running[1:])
    return scramble((running[ends] - running[starts]) * _powers(_BASE_INVERSE, size)[starts])


def folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts, and starts and ends of their words of letters and digits."""
    folded = FOLDED[data]
    starts, ends = runs(folded != 0, offsets)
    return folded, starts, ends


def map_texts(docs: DataFrame, text_col: str, keep: list[str], fields: list[T.StructField],
              function: Callable[..., list], chunk_bytes: int = CHUNK_BYTES, flag: F.Column | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``fields`` as ``function(bytes, offsets)`` gives them.

    With a ``flag``, the function also gets its value for each text, as a boolean array. A kept
    column that has the name of a new field is replaced by it.
    """
    names = [f.name for f in fields]
    keep = [c for c in keep if c not in names]
    text, flagged = "__text", flag is not None

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(text), chunk_bytes):
                flags = [] if not flagged else [
                    batch.column("__flag").slice(row, len(offsets) - 1).to_numpy(zero_copy_only=False).astype(bool)]
                made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in function(data, offsets, *flags)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, len(offsets) - 1) for c in keep] + made, names=keep + names)

    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    given = [] if not flagged else [F.coalesce(flag, F.lit(False)).alias("__flag")]
    return docs.select(*keep, *given, F.col(text_col).cast("string").alias(text)).mapInArrow(run, schema)


def sampled(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows, the same ones on every run: those whose id hashes low enough."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1_000_003))
                      < F.lit(int(1_000_003 * limit / count)))


def sampled_per(rows: DataFrame, column: str, id_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows, as many of each value of ``column`` if there are enough; the same ones on every run.

    The driver receives the values with their counts, so they should be few.
    """
    counts = rows.groupBy(column).count().collect()
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for value, count in counts for x in (value, limit / len(counts) / count)])
    drawn = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return rows.where(drawn < shares[F.col(column)])
