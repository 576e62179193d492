"""Removing passages that already stand earlier in the corpus, to the byte.

A suffix array of the whole corpus is out of reach of one task, so texts are first cut where
equal passages are sure to be cut alike: consecutive passages of ``LENGTH`` bytes whose
smallest 32-byte hash is the same form a stretch, and equal passages always lie in stretches
with the same smallest hash.  Stretches that share it with no other are unique.  Of equal
stretches the first is kept as a candidate and the others go.  The different stretches of one
hash are sorted as suffixes, which brings their equal passages together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.blocks import compare_in_blocks
from marketlens.llm.components import one_of_each
from marketlens.llm.suffix_sort import suffix_array
from marketlens.session import Staged

LENGTH = 100
SEED_BYTES = 32


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Row, first byte, number of passages, smallest hash and content hash of each stretch.

    ``repeats`` marks stretches in which the smallest hash occurs twice: they may hold equal
    passages themselves.
    """
    k = min(SEED_BYTES, length)
    span = length - k + 1
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return dict(row=none, start=none, n=none, bucket=none, content=none, repeats=none > 0)
    at = np.arange(len(data) - k + 1)
    seeds = words.mix(words.span_hashes(data, at, at + k))
    # Smallest hash of each passage: from running minima of blocks, forwards and backwards.
    blocks = np.append(seeds, np.full(-len(seeds) % span, 2 ** 64 - 1, np.uint64)).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    passages = len(data) - length + 1
    least = np.minimum(back[:passages], ahead[span - 1:span - 1 + passages])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:passages]
    whole = np.arange(passages) + length <= bounds[row + 1]
    new = np.ones(passages, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    cuts = np.flatnonzero(new)
    start, end = cuts[whole[cuts]], np.append(cuts[1:], passages)[whole[cuts]]
    if not len(start):
        return dict(row=none, start=none, n=none, bucket=none, content=none, repeats=none > 0)
    seeds_in = end - start + span - 1
    offset = np.cumsum(seeds_in) - seeds_in
    inside = np.arange(seeds_in.sum()) + np.repeat(start - offset, seeds_in)
    times = np.add.reduceat((seeds[inside] == np.repeat(least[start], seeds_in)).astype(np.int64), offset)
    content = words.mix(words.span_hashes(data, start, end - 1 + length) + (end - start).astype(np.uint64))
    return dict(row=row[start], start=start - bounds[row[start]], n=end - start,
                bucket=least[start].view(np.int64), content=content.view(np.int64), repeats=times > 1)


def repeated_passages(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Spans (piece, start, end) covered by passages that also start earlier in ``pieces``."""
    parts, spans = [], []
    for number, piece in enumerate(pieces):
        own, runs = _without_runs(piece, length)
        parts += [(number, start, part) for start, part in own]
        spans += [(number, start, end) for start, end in runs]
    parts = _with_repeats(parts, length)
    if not parts:
        return spans
    joined = b"\0".join(part for *_, part in parts) + b"\0"
    sizes = np.array([len(part) + 1 for *_, part in parts])
    ends = np.cumsum(sizes) - 1
    first = (ends + 1 - sizes).tolist()
    symbols = np.frombuffer(joined, dtype=np.uint8).astype(np.int64) + len(parts)
    symbols[ends] = np.arange(len(parts))[::-1]  # ends differ, so no match runs over them
    owner = np.repeat(np.arange(len(parts)), sizes)
    left = ends[owner] - np.arange(len(symbols))
    order = np.array(suffix_array(symbols.tolist()), dtype=np.int64)
    order = order[left[order] >= length]
    # Passages that follow each other in order and are equal form a run; its first place stays.
    run, last, again = [], None, []
    for i in order.tolist():
        passage = joined[i:i + length]
        if passage != last:
            run, last = [i], passage
        else:
            again.append(max(i, run[0]))
            run[0] = min(i, run[0])
    for i in sorted(again):
        number, offset, _ = parts[owner[i]]
        start = i - first[owner[i]] + offset
        if spans and spans[-1][0] == number and spans[-1][1] <= start <= spans[-1][2]:
            spans[-1] = (number, spans[-1][1], max(start + length, spans[-1][2]))
        else:
            spans.append((number, start, start + length))
    return spans


def _without_runs(piece: bytes, length: int) -> tuple[list[tuple[int, bytes]], list[tuple[int, int]]]:
    """A piece without the insides of runs, such as blanks, that repeat one string many times.

    Returns what is left as (start, bytes), and the spans that the run covers.  Sorting the
    suffixes of a long run would take many times its memory; within it, every passage that
    starts after the first period is a copy.
    """
    parts, spans, todo = [], [], [(0, piece)]
    while todo:
        offset, part = todo.pop()
        centre = len(part) // 2
        period = part.find(part[centre:centre + length], centre + 1) - centre if len(part) > 8 * length else 0
        if period <= 0:
            parts.append((offset, part))
            continue
        data = np.frombuffer(part, dtype=np.uint8)
        breaks = np.flatnonzero(data[period:] != data[:-period])
        at = np.searchsorted(breaks, centre)
        begin = int(breaks[at - 1]) + 1 if at else 0
        end = (int(breaks[at]) if at < len(breaks) else len(part) - period) + period
        if end - begin < 2 * (period + length):
            parts.append((offset, part))
            continue
        spans.append((offset + begin + period, offset + end))
        todo += [(offset, part[:begin + period + length - 1]), (offset + end - length + 1, part[end - length + 1:])]
    return sorted(parts), spans


def _with_repeats(parts: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, bytes]]:
    """What the parts hold from the first to the last passage whose hash occurs again.

    Passages of different hashes differ, so nothing else needs sorting.  Where ``length`` or more
    passages in between are unique, they are left out too.
    """
    parts = [p for p in parts if len(p[2]) >= length]
    data = np.frombuffer(b"".join(part for *_, part in parts), dtype=np.uint8)
    passages = np.array([len(part) - length + 1 for *_, part in parts], dtype=np.int64)
    owner = np.repeat(np.arange(len(parts)), passages)
    at = np.arange(len(owner)) + owner * (length - 1)
    hashes = words.span_hashes(data, at, at + length)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(owner), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again = np.flatnonzero(again)
    if not len(again):
        return []
    cuts = np.flatnonzero((np.diff(again) > length) | (np.diff(owner[again]) > 0))
    first, last = again[np.append(0, cuts + 1)], again[np.append(cuts, len(again) - 1)]
    begin = (np.cumsum(passages) - passages)[owner[first]]
    return [(parts[i][0], parts[i][1] + start, parts[i][2][start:end + length])
            for i, start, end in zip(owner[first].tolist(), (first - begin).tolist(), (last - begin).tolist())]


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes covered by ``length``-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one; strings do not
    cross documents and are judged on the input.  Returns ``doc_id, n_bytes, spans, kept`` for
    each row: the removed runs as byte ranges and the remaining bytes, which may begin or end
    within a character.  NULL counts as empty; rows without an id come first; rows that repeat
    both id and text are judged alike, as one.

    Texts are shuffled once, however many they are: cutting out the stretches to compare and
    taking out the spans found join the same rows by the same key in one plan.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = words.bound_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text).alias("row_key"), text.alias("text"))
    # A repeated row is no earlier copy of itself; its spans are joined back to all of its rows.
    once = one_of_each(rows, "row_key")

    def cut(batches):
        for batch, data, bounds in words.slices(batches, "text"):
            found = stretches(data, bounds, length)
            own = batch.select(["doc_id", "row_key"]).take(pa.array(found.pop("row")))
            yield pa.record_batch([*own.columns, *[pa.array(c) for c in found.values()]], ["doc_id", "row_key", *found])

    found = once.mapInArrow(cut, "doc_id long, row_key long, start long, n long, bucket long, content long, repeats boolean")
    near = W.partitionBy("bucket").orderBy("content", "doc_id", "row_key", "start")
    found = found.withColumns({"before": F.lag("content").over(near), "after": F.lead("content").over(near)})
    found = Staged(found.where("before IS NOT NULL OR after IS NOT NULL OR repeats").drop("after"), "stretches").df

    copies = found.where("before = content").select("row_key", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    firsts = found.where("before IS NULL OR before <> content")
    sizes = firsts.groupBy("bucket").agg(F.count("*").alias("size"), F.max("repeats").alias("any")).where("size > 1 OR any").drop("any")
    wanted = firsts.join(sizes, "bucket").groupBy("row_key").agg(F.collect_list(F.struct("bucket", "size", "start", "n")).alias("wanted"))

    def take(batches):
        names = ["bucket", "n", "doc_id", "row_key", "start", "piece"]
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*[
                    (w["bucket"], w["size"], row["doc_id"], row["row_key"], w["start"], data[w["start"]:w["start"] + w["n"] + length - 1])
                    for w in row["wanted"]]), [pa.int64()] * 5 + [pa.binary()])], names)

    # Both joins of texts take ``rows`` with all columns, or Spark could not use one shuffle for the two.
    pieces = rows.join(wanted, "row_key").dropDuplicates(["row_key"]).mapInArrow(
        take, "bucket long, n long, doc_id long, row_key long, start long, piece binary")

    def compare(table: pa.Table, left: np.ndarray, right: np.ndarray | None) -> pa.RecordBatch | None:
        rows = zip(*[table.column(c).to_pylist() for c in ("doc_id", "row_key", "start", "piece")])
        # Rows without an id come first, as in Spark.
        rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        spans = [(rows[i][1], rows[i][2] + start, rows[i][2] + end) for i, start, end in repeated_passages([row[3] for row in rows], length)]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*spans)], ["row_key", "start", "end"]) if spans else None

    covered = copies.unionByName(compare_in_blocks(pieces, compare, "row_key long, start long, end long"))
    reach = F.max("end").over(W.partitionBy("row_key").orderBy("start").rowsBetween(W.unboundedPreceding, -1))
    runs = covered.withColumn("new", F.when(F.col("start") > F.coalesce(reach, F.lit(-1)), 1).otherwise(0))
    runs = runs.withColumn("run", F.sum("new").over(W.partitionBy("row_key").orderBy("start").rowsBetween(W.unboundedPreceding, 0)))
    spans = (runs.groupBy("row_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))

    def keep(batches):
        for batch in batches:
            sizes, kept = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, at, parts = text.encode(), 0, []
                for span in spans or []:
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                sizes.append(len(data))
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), batch.column("spans"), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "spans", "kept"])

    spans_type = "array<struct<start:bigint,end:bigint>>"
    left = rows.join(spans, "row_key", "left").mapInArrow(keep, f"doc_id long, n_bytes long, spans {spans_type}, kept binary")
    return left.withColumn("spans", F.coalesce("spans", F.array().cast(spans_type)))
