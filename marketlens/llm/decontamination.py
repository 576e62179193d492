"""Finding and removing documents that contain benchmark passages verbatim.

Every slice of the training texts gets a suffix array over its words, cut at the
window length, since deeper order decides nothing.  Every test suffix is then
binary-searched in it; runs of matching suffixes join into the longest verbatim
matches.  A suffix that leaves the benchmark's vocabulary within the shortest window
cannot match and is not sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import few
from marketlens.llm.words import Words, bound_batches, slices
from marketlens.session import Staged

WINDOW = 13
#: A document is contaminated if at least this share of its words is in a match.
LEAST_SHARE = 20  # one in so many
#: Test text searched at once; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20

_MATCH = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


@dataclass(frozen=True)
class TestSuffixes:
    """Distinct windows of the test items, sorted, with the places that each comes from."""

    vocabulary: np.ndarray  # sorted word hashes
    keys: np.ndarray        # windows as fixed-width strings in suffix order
    lengths: np.ndarray     # words in each window
    places: np.ndarray      # rows of (item, first word), by window
    first: np.ndarray       # bounds of each window's places
    items: list[str]
    window: int


def _keys(ids: np.ndarray) -> np.ndarray:
    """Fixed-width byte strings that sort as the rows of word numbers do; 0 ends a row."""
    out = np.zeros((*ids.shape, 4), dtype=np.uint8)
    rest = ids.astype(np.int64)
    for digit in (3, 2, 1, 0):
        # Digits 1 to 255: a zero byte would read as the end.
        out[..., digit] = np.where(ids > 0, rest % 255 + 1, 0)
        rest //= 255
    return np.ascontiguousarray(out.reshape(len(ids), -1)).view(f"S{4 * ids.shape[1]}").ravel()


def index_tests(items: list[tuple[str, str]], window: int = WINDOW) -> TestSuffixes | None:
    """Sort the windows of ``(item_id, text)`` items; None if no item has a word."""
    texts = [(t or "").encode() for _, t in items]
    words = Words(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))
    if not len(words):
        return None
    vocabulary = np.unique(words.hash)
    ids = np.searchsorted(vocabulary, words.hash) + 1
    counts = np.diff(words.first)
    length = np.minimum(counts, window)
    per_item = np.where(counts > 0, counts - length + 1, 0)
    item = np.repeat(np.arange(len(counts)), per_item)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    columns = np.arange(window)[None, :]
    at = np.minimum((words.first[item] + offset)[:, None] + columns, len(ids) - 1)
    rows = np.where(columns < length[item][:, None], ids[at], 0)
    keys, at = np.unique(_keys(rows), return_inverse=True)
    order = np.argsort(at, kind="stable")
    first = np.searchsorted(at[order], np.arange(len(keys) + 1))
    return TestSuffixes(vocabulary, keys, length[item][order[first[:-1]]],
                        np.stack([item[order], offset[order]], 1), first, [i for i, _ in items], window)


def search(words: Words, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a test window: first word in the texts, and the window's number."""
    none = np.zeros(0, int), np.zeros(0, int)
    if not len(words):
        return none
    at = np.minimum(np.searchsorted(tests.vocabulary, words.hash), len(tests.vocabulary) - 1)
    known = tests.vocabulary[at] == words.hash
    ids = np.where(known, at + 1, 0)
    # Words until the text leaves the vocabulary or ends.
    breaks = np.flatnonzero(~known)
    stop = np.append(breaks, len(ids))[np.searchsorted(breaks, np.arange(len(ids)))]
    run = np.minimum(stop, words.first[words.row + 1]) - np.arange(len(ids))
    starts = np.flatnonzero(run >= tests.lengths.min())
    if not len(starts):
        return none
    columns = np.arange(tests.window)[None, :]
    inside = columns < run[starts][:, None]
    suffixes = _keys(np.where(inside, ids[np.minimum(starts[:, None] + columns, len(ids) - 1)], 0))
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    # All suffixes that begin with a window lie between it and it followed by the highest words.
    width = suffixes.dtype.itemsize
    ends = np.frombuffer(b"".join(k.ljust(width, b"\xff") for k in tests.keys.tolist()), dtype=suffixes.dtype)
    low = np.searchsorted(suffixes, tests.keys, "left")
    count = np.searchsorted(suffixes, ends, "right") - low
    window = np.repeat(np.arange(len(low)), count)
    within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    return starts[order[low[window] + within]], window


def longest_matches(first: np.ndarray, window: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """Maximal verbatim matches as rows of (first word in the texts, item, item word, words)."""
    count = tests.first[window + 1] - tests.first[window]
    at = np.repeat(np.arange(len(window)), count)
    within = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    place = tests.places[tests.first[window[at]] + within]
    if not len(at):
        return np.zeros((0, 4), dtype=np.int64)
    hits = np.stack([first[at], place[:, 0], place[:, 1], tests.lengths[window[at]]], 1)
    # Windows that follow each other in both texts are one match.
    hits = hits[np.lexsort((hits[:, 0], hits[:, 0] - hits[:, 2], hits[:, 1]))]
    new = np.ones(len(hits), dtype=bool)
    new[1:] = (np.diff(hits[:, 0]) != 1) | (np.diff(hits[:, 2]) != 1) | (np.diff(hits[:, 1]) != 0)
    heads = np.flatnonzero(new)
    lasts = np.append(heads[1:], len(hits)) - 1
    out = hits[heads]
    out[:, 3] += hits[lasts, 0] - hits[heads, 0]
    return out


def _test_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The distinct test items in blocks of bounded size."""
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield [tuple(r) for r in part.orderBy("item_id", "text").collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Longest verbatim matches of test items in every document.

    Returns ``doc_id, n_words, n_hit, matches, contaminated`` for each row.  ``n_hit``
    counts the words inside any occurrence of ``window`` consecutive item words (of the
    whole item, if it is shorter); ``matches`` lists item, place and length of each
    maximal match; ``contaminated`` means that at least a twentieth of the words is hit.
    NULL and empty texts have no words and are clean; items without id or text are left
    out; repeated rows are judged each.
    """
    columns = f"n_words long, n_hit long, matches {_MATCH}"
    found = bound_batches(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.lit(None).cast(_MATCH).alias("matches"))
    id_type = found.schema["doc_id"].dataType.simpleString()
    blocks = _test_blocks(benchmark, block_bytes)
    tests = index_tests(next(blocks, []), window)
    for later in blocks:
        # A large benchmark: the matches so far travel with the texts to the next pass.
        found = Staged(found.mapInArrow(_scan(found, tests, keep_text=True),
                                        f"doc_id {id_type}, text string, {columns}"), "benchmark_matches").df
        tests = index_tests(later, window)
    return (found.mapInArrow(_scan(found, tests, keep_text=False), f"doc_id {id_type}, {columns}")
            .withColumn("contaminated", F.expr(f"n_hit > 0 AND {LEAST_SHARE} * n_hit >= n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = benchmark_matches(docs.withColumn(id_col, F.xxhash64(id_col, text_col)), benchmark, id_col=id_col, text_col=text_col)
    gone = few(found.where("contaminated").select(F.col("doc_id").alias("contaminated_row")).distinct())
    return docs.join(gone, F.xxhash64(docs[id_col], docs[text_col]) == F.col("contaminated_row"), "left_anti")


def _scan(docs: DataFrame, tests: TestSuffixes | None, keep_text: bool):
    """A pass over Arrow batches that adds the matches with ``tests`` to those found before."""
    shared = docs.sparkSession.sparkContext.broadcast(tests)

    def scan(batches):
        own = shared.value
        for batch, data, bounds in slices(batches, "text"):
            words = Words(data, bounds)
            matches = [found or [] for found in batch.column("matches").to_pylist()]
            if own:
                for word, item, item_word, n in longest_matches(*search(words, own), own).tolist():
                    row = int(words.row[word])
                    matches[row].append({"item_id": own.items[item], "item_word": item_word,
                                         "doc_word": word - int(words.first[row]), "n_words": n})
            step = np.zeros(len(words) + 1, dtype=np.int64)
            for row, found in enumerate(matches):
                for m in found:
                    step[words.first[row] + m["doc_word"]] += 1
                    step[words.first[row] + m["doc_word"] + m["n_words"]] -= 1
            covered = np.concatenate([[0], np.cumsum(np.cumsum(step[:-1]) > 0)])
            out = {"doc_id": batch.column("doc_id")} | ({"text": batch.column("text")} if keep_text else {}) | {
                "n_words": pa.array(np.diff(words.first)),
                "n_hit": pa.array(covered[words.first[1:]] - covered[words.first[:-1]]),
                "matches": pa.array(matches, _MATCH_TYPE)}
            yield pa.record_batch(list(out.values()), list(out))

    return scan


_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()),
                                  ("doc_word", pa.int32()), ("n_words", pa.int32())]))
