"""Removing lines that repeat, exactly or within a few edits, across all documents.

Two lines within ``k`` edits share at least one of the ``k + 1`` segments into which the
shorter is split, at nearly the same place.  Each line's segments are indexed by its
length, each line probes the index for every length that a partner can have, and the
pairs found are checked with a bit-parallel edit distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.blocks import compare_in_blocks
from marketlens.llm.components import few
from marketlens.llm.words import bound_batches, mix, slices, span_hashes
from marketlens.session import Staged

MAX_EDITS = 2
#: Shorter lines only go if they are equal: two edits turn "Yes." into "No.".
LEAST_CHARS = 20


def within_edits(a: str, b: str, k: int) -> bool:
    """Whether ``k`` insertions, deletions and substitutions at most turn ``a`` into ``b``.

    ``reached[e]`` has a bit for each of the ``2 k + 1`` diagonals around the main one: set if
    ``e`` edits lead there.  Each character of ``b`` moves all of them at once.
    """
    if abs(len(a) - len(b)) > k:
        return False
    start, least = 0, min(len(a), len(b))
    while start < least and a[start] == b[start]:
        start += 1
    end = 0
    while end < least - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    band = (1 << 2 * k + 1) - 1
    reached = [((1 << e + 1) - 1) << k for e in range(k + 1)]
    for j, c in enumerate(b):
        equal = places.get(c, 0) << k >> j & band
        before, reached[0] = reached[0], reached[0] & equal
        for e in range(1, k + 1):
            # Equal characters; a substitution or an insertion before; a deletion now.
            now = (reached[e] & equal | before | before >> 1 | reached[e - 1] << 1) & band
            before, reached[e] = reached[e], now
        if not reached[k]:
            return False
    return bool(reached[k] >> (len(a) - len(b) + k) & 1)


def _segments(length: np.ndarray, k: int, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``i`` (from 0) of lines of ``length``; the last ones are longer by one."""
    base, longer = length // (k + 1), length % (k + 1)
    return i * base + np.maximum(0, i - (k + 1 - longer)), base + (i >= k + 1 - longer)


def _segment_keys(k: int):
    def cut(batches):
        for batch, data, bounds in slices(batches, "line"):
            line = batch.column("line_id").to_numpy()
            _, first = np.unique(line, return_index=True)
            chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            begin = np.searchsorted(chars, bounds)
            length, begin, line = np.diff(begin)[first], begin[:-1][first], line[first]
            # For each span: place, size, length of the shorter line and segment number.
            spans = []
            for i in range(k + 1):
                for shorter in range(k + 1):
                    start, size = _segments(length - shorter, k, i)
                    # A shift beyond these bounds would leave more edits to the other segments than they can
                    # have.  The line's own segments, which partners find it by, are those without a shift.
                    for shift in range(max(-i, shorter - (k - i)), min(i, shorter + (k - i)) + 1):
                        spans.append((start + shift, size, length - shorter, i))
            place, size, target = (np.concatenate([span[x] for span in spans]) for x in range(3))
            segment = np.repeat([i for *_, i in spans], len(line))
            owner = np.tile(np.arange(len(line)), len(spans))
            fits = np.flatnonzero((place >= 0) & (place + size <= length[owner]) & (size > 0))
            owner, size = owner[fits], size[fits]
            at = begin[owner] + place[fits]
            key = mix(span_hashes(data, chars[at], chars[at + size])
                      + mix((target[fits] * (k + 1) + segment[fits]).astype(np.uint64)))
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(line[owner])], ["bucket", "node"])
    return cut


def first_alike(lines: DataFrame, places: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each line with an earlier one within ``max_edits`` edits, the first such line.

    ``lines`` holds ``line_id, line``, also repeatedly; ``places`` holds each ``line_id`` once with its
    ``place``, whose order says which line is earlier.  Returns ``line_id, alike`` (the other's
    ``line_id``).  Only lines that share a segment with another are shuffled with their text.
    """
    keys = bound_batches(lines.select("line_id", "line")).mapInArrow(_segment_keys(max_edits), "bucket long, node long")
    # Nearly all segments belong to one line; the sort that finds them out is the only large shuffle.
    order = W.partitionBy("bucket").orderBy("node")
    shared = (keys.withColumns({"before": F.lag("node").over(order), "after": F.lead("node").over(order)})
              .where("before <> node OR after <> node").select("bucket", F.col("node").alias("line_id")))
    shared = Staged(shared.distinct(), "line_segments").df
    sizes = shared.groupBy("bucket").agg(F.count("*").alias("n"))
    needed = few(shared.select("line_id").distinct())
    texts = lines.join(needed, "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line"))
    texts = Staged(texts.join(places, "line_id").select("line_id", "line", "place.*"), "line_texts").df
    places = [c for c in texts.columns if c not in ("line_id", "line")]
    rows = shared.join(sizes, "bucket").join(texts, "line_id")

    def compare(table: pa.Table, left: np.ndarray, right: np.ndarray | None) -> pa.RecordBatch | None:
        order = pc.sort_indices(table, [(c, "ascending") for c in places], null_placement="at_start").to_numpy()
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        texts, ids = table.column("line").to_pylist(), table.column("line_id").to_numpy()
        letters = _letter_counts(texts)
        sides = [(left, left)] if right is None else [(left, right), (right, left)]
        links = [pair for earlier, later in sides for pair in _first_partners(texts, letters, rank, earlier, later, max_edits)]
        later, earlier = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.record_batch([pa.array(ids[later]), pa.array(ids[earlier])], ["line_id", "alike"]) if links else None

    # A line has one partner at most in each pair of blocks; the earliest of them counts.
    found = compare_in_blocks(rows, compare, "line_id long, alike long").distinct()
    where = texts.select(F.col("line_id").alias("alike"), F.struct(*places).alias("place"))
    return found.join(where, "alike").groupBy("line_id").agg(F.min_by("alike", "place").alias("alike"))


def _first_partners(texts: list[str], letters: np.ndarray, rank: np.ndarray, earlier: np.ndarray, later: np.ndarray,
                    max_edits: int) -> list[tuple[int, int]]:
    """Each of the ``later`` rows with the first of the ``earlier`` ones that is before it and within reach."""
    earlier, links = earlier[np.argsort(rank[earlier])], []
    for part in np.array_split(earlier, -(-len(earlier) // 64)):
        later = later[rank[later] > rank[part[0]]]
        if not len(later):
            break
        # An edit changes two of the counts at most, by one.
        apart = np.abs(letters[later][:, None, :] - letters[part][None, :, :]).sum(2)
        row, column = np.nonzero((apart <= 2 * max_edits) & (rank[later][:, None] > rank[part][None, :]))
        done = np.zeros(len(later), dtype=bool)
        for i, j in zip(row.tolist(), column.tolist()):
            if not done[i] and within_edits(texts[later[i]], texts[part[j]], max_edits):
                done[i] = True
                links.append((int(later[i]), int(part[j])))
        later = later[~done]
    return links


def _letter_counts(texts: list[str]) -> np.ndarray:
    """How often each text has characters of 16 kinds."""
    codes = [np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32) & 15 for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    return np.bincount(row * 16 + np.concatenate(codes), minlength=16 * len(texts)).reshape(-1, 16).astype(np.int32)


def deduplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS, least_chars: int = LEAST_CHARS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the lines that an earlier line repeats.

    Earlier means by ``id_col`` and place.  Of equal lines only the first stays.  It goes too if
    the first line within ``max_edits`` edits of it stays; for this, both must have
    ``least_chars`` characters.  So whatever goes, a line like it stays: in a chain of lines that
    each resemble the one before, only those like its beginning go.  Lines without a
    visible character always stay.

    Adds ``n_lines`` and ``n_removed``; columns of these names are replaced, all others kept.
    Rows that repeat both id and text are judged alike; rows without an id come first; NULL
    texts stay NULL and have no lines; an empty table stays empty.  Texts are read in whole,
    whatever their length.
    """
    docs = docs.drop("n_lines", "n_removed")
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    lines = (docs.select(F.col(id_col).alias("doc_id"), key.alias("row_key"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike("\\S")).withColumn("line_id", F.xxhash64("line")))
    place = F.struct("doc_id", "row_key", "line_no")
    first = Staged(lines.groupBy("line_id").agg(F.min(place).alias("place"), F.count("*").alias("n")), "first_lines").df
    long = lines.where(F.length("line") >= least_chars).select("line_id", "line")
    alike = Staged(first_alike(long, first.select("line_id", "place"), max_edits), "similar_lines").df
    # A line goes in whole if the line that it resembles stays itself.
    gone = alike.join(alike.select(F.col("line_id").alias("alike")), "alike", "left_anti").select("line_id", F.lit(True).alias("whole"))
    judged = first.join(gone, "line_id", "left").where("n > 1 OR whole").select("line_id", "place", "whole")
    gone = (lines.select("line_id", "row_key", "line_no", place.alias("own")).join(judged, "line_id").where("whole OR own <> place")
            .groupBy(F.col("row_key").alias("line_dedup_key")).agg(F.collect_set("line_no").alias("line_dedup_gone")))
    gone = few(gone, F.size("line_dedup_gone"))

    @F.pandas_udf("string")
    def without(text: pd.Series, gone: pd.Series) -> pd.Series:
        def keep(t, lines):
            if t is None or lines is None or not len(lines):
                return t
            lines = set(lines)
            return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in lines)
        return pd.Series([keep(t, g) for t, g in zip(text, gone)], dtype=object)

    joined = docs.withColumn("line_dedup_key", key).join(gone, "line_dedup_key", "left")
    return joined.select(
        *[without(text_col, "line_dedup_gone").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(text_col).isNull(), 0).otherwise(F.size(F.split(text_col, "\n"))).alias("n_lines"),
        F.coalesce(F.array_size("line_dedup_gone"), F.lit(0)).alias("n_removed"))
