"""Words of a text column as NumPy arrays, for code that runs inside Arrow batches.

A word is a run of ``a-z``, digits and non-ASCII characters after lower-casing
``A-Z``.  Texts are read in place from the Arrow buffer, a slice of rows at a
time, so memory follows ``SLICE_BYTES`` or the longest single text.  NULL texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 18
SLICE_ROWS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow_powers(n: int) -> None:
    """Make the tables of powers of the hash base (and of its inverse) reach ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, 2 * len(_powers)), base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes of one Arrow batch, which Spark otherwise bounds by its number of rows alone.
BATCH_BYTES = 2 << 20


def bound_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting the session's Arrow batches to ``BATCH_BYTES``.

    A batch of long texts would otherwise take several hundred megabytes in every worker.  A
    lower limit in bytes that the session already has is kept.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    held = conf.get(key).removesuffix("b")
    if not (held.isdigit() and 0 < int(held) <= BATCH_BYTES):
        conf.set(key, str(BATCH_BYTES))
    return df


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the bytes of ``column`` and each row's bounds in them."""
    for batch in batches:
        text = batch.column(column).cast(pa.large_string())
        if text.null_count:
            text = text.fill_null("")
        bounds = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        data = text.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            end = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1
            end = min(max(end, at + 1), at + SLICE_ROWS, len(text))
            own = bounds[at:end + 1]
            yield batch.slice(at, end - at), data[own[0]:own[-1]], own - own[0]
            at = end


class Words:
    """The words of consecutive texts: byte ``start`` and ``end``, ``row`` and 64-bit ``hash``.

    ``first[r]`` is the index of row ``r``'s first word; ``first[rows]`` the number of words.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        low = _LOWER[data]
        inside = _IN_WORD[low]
        # A text's first byte never continues the word before it.
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[bounds] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | cut[1:-1]
        closes[:-1] &= ~inside[1:] | cut[1:-1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.row = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))
        self.hash = mix(span_hashes(low, self.start, self.end))

    def __len__(self) -> int:
        return len(self.start)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte spans ``[start, end)``, equal for equal bytes anywhere."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=sums[1:])
    return (sums[end] - sums[start]) * _inverses[start]


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words; a shorter text that has words is one shingle."""
    counts = np.diff(words.first)
    per_row = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), per_row)
    at = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + words.first[row]
    out = np.zeros(len(row), dtype=np.uint64)
    stop = words.first[row + 1]
    for k in range(n):
        there = at + k < stop
        word = words.hash[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(there, mix(out + word + np.uint64(k + 1)), out)
    return row, out
