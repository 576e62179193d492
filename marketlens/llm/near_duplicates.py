"""Near-duplicate documents by weighted MinHash.

A text is a set of five-word shingles, each weighing ``1 + ln(count)``.  Every shingle
sends arrivals at exponential intervals, the faster the more it weighs, to random
registers of the text's signature; a register keeps the shingle that arrived first, and a
shingle stops once its next arrival would be later than all of them.  Two signatures agree
in a register with the texts' probability Jaccard similarity.  Texts that agree in a whole
band of registers are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import BLOCK_ROWS, Forest, compare_in_blocks
from marketlens.llm.components import bucket_classes, few
from marketlens.llm.words import Words, bound_batches, mix, shingles, slices
from marketlens.session import Staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: At the threshold a pair misses all bands with a chance of 1 in 14,000.
BANDS, BAND_ROWS = 24, 5
#: Bytes of shingle sets to expect in a block of texts that are compared with each other.
BLOCK_BYTES = 2 << 20


def weighted_shingles(data: np.ndarray, bounds: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash (52 bits) and weight of each distinct shingle, by row and hash."""
    row, hashes = shingles(Words(data, bounds), n)
    # A slice has at most 4096 rows: row and hash share one sortable number.
    keys = np.sort((row.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1), 1 + np.log(count)


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """One signature for each row; rows without shingles keep zeros."""
    earliest = np.full(rows * registers, np.inf)
    out = np.zeros(rows * registers, dtype=np.uint64)
    time = np.zeros(len(row))
    arrival = 0
    while len(row):
        arrival += 1
        draw = mix(shingle + np.uint64(arrival * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight
        register = row * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        out[register[won]] = shingle[won]
        still = time < earliest.reshape(rows, registers).max(1)[row]
        row, shingle, weight, time = row[still], shingle[still], weight[still], time[still]
    return out.reshape(rows, registers)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two (sorted hashes, weights): how often both pick the same shingle.

    It is the sum, over shared shingles i, of ``1 / sum_j max(a_j / a_i, b_j / b_i)``.
    """
    shared, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    wa, wb = a[1][at_a], b[1][at_b]
    ratio = wb / wa
    order = np.argsort(ratio)
    sum_a = np.concatenate([[0], np.cumsum(wa[order])])
    sum_b = np.concatenate([[0], np.cumsum(wb[order])])
    # Shingles whose ratio is at most i's count by a's weights, the others by b's.
    upto = np.searchsorted(ratio[order], ratio, "right")
    by_a = sum_a[upto] + a[1].sum() - wa.sum()
    by_b = sum_b[-1] - sum_b[upto] + b[1].sum() - wb.sum()
    return float((1 / (by_a / wa + by_b / wb)).sum())


def _sign(batches):
    for batch, data, bounds in slices(batches, "text"):
        rows = len(bounds) - 1
        row, shingle, weight = weighted_shingles(data, bounds)
        registers = signatures(row, shingle, weight, rows, BANDS * BAND_ROWS).reshape(rows, BANDS, BAND_ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS)).copy()
        for k in range(BAND_ROWS):
            bands = mix(bands + registers[:, :, k])
        there = np.isin(np.arange(rows), row)
        ends = np.concatenate([[0], np.cumsum(there * BANDS)]).astype(np.int32)
        yield pa.record_batch([batch.column("content"), batch.column("doc_id"),
                               pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[there].ravel().view(np.int64)))],
                              ["content", "doc_id", "bands"])


def _shingle_sets(batches):
    for batch, data, bounds in slices(batches, "text"):
        row, shingle, weight = weighted_shingles(data, bounds)
        cut = np.searchsorted(row, np.arange(len(bounds)))
        pairs = list(zip(cut[:-1], cut[1:]))
        yield pa.record_batch([batch.column("content"), pa.array([shingle[i:j].tobytes() for i, j in pairs], pa.binary()),
                               pa.array([weight[i:j].astype(np.float32).tobytes() for i, j in pairs], pa.binary())],
                              ["content", "hashes", "weights"])


def _similar(threshold: float):
    def compare(batches):
        for batch in batches:
            # One pair at a time, read in place: sets of a whole batch as Python values would take several times its size.
            sides = [zip(batch.column(f"hashes_{s}"), batch.column(f"weights_{s}")) for s in "ab"]
            linked = [probability_jaccard(_set(*x), _set(*y)) >= threshold for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return compare


def _set(hashes: pa.Scalar, weights: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """One text's shingles and weights from their binary columns."""
    return np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)


def _sets(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """The shingle sets of those texts whose hashes are among ``contents``."""
    needed = few(contents.distinct())
    own = texts.join(needed, "content", "left_semi").groupBy("content").agg(F.first("text").alias("text"))
    return Staged(own.mapInArrow(_shingle_sets, "content long, hashes binary, weights binary"), "shingle_sets").df


def _linked(texts: DataFrame, threshold: float):
    """Picks those of the candidate pairs (a, b) whose ``texts`` are similar enough."""
    def links(pairs: DataFrame) -> DataFrame:
        sets = _sets(texts, pairs.select(F.col("a").alias("content")).union(pairs.select("b")))
        side = lambda s: sets.select(F.col("content").alias(s), F.col("hashes").alias(f"hashes_{s}"),
                                     F.col("weights").alias(f"weights_{s}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(threshold), "a long, b long")
    return links


def similar_pairs(table: pa.Table, left: np.ndarray, right: np.ndarray | None, threshold: float) -> list[tuple[int, int]]:
    """Similar rows of different components, as far as they join what is not yet joined.

    A pair that shares several buckets is compared in that of its first common band.
    """
    component = table.column("component").to_numpy()
    if (component == component[0]).all():
        return []
    bucket = table.column("bucket")[0].as_py()
    bands = np.array(table.column("bands").to_pylist(), dtype=np.int64)
    hashes, weights = zip(*[_set(h, w) for h, w in zip(table.column("hashes"), table.column("weights"))])
    size = np.array([len(h) for h in hashes])
    begin = np.cumsum(size) - size
    known, shingle = np.unique(np.concatenate(hashes), return_inverse=True)
    weight = np.concatenate(weights)
    total = np.array([w.sum() for w in weights])
    own = np.zeros(len(known))
    forest, links = Forest(len(size)), []
    for x in left.tolist():
        others = left[left > x] if right is None else right
        others = others[component[others] != component[x]]
        others = others[bands[x][(bands[others] == bands[x]).argmax(1)] == bucket]
        if not len(others):
            continue
        mine = slice(begin[x], begin[x] + size[x])
        own[shingle[mine]] = weight[mine]
        row = np.repeat(np.arange(len(others)), size[others])
        at = np.arange(len(row)) + np.repeat(begin[others] - np.cumsum(size[others]) + size[others], size[others])
        a = own[shingle[at]]
        shared = np.flatnonzero(a)
        row, a, b = row[shared], a[shared], weight[at[shared]]
        own[shingle[mine]] = 0
        # No less than the similarity, and equal to it if all weights are: shared shingles count by x's weights.
        only = total[others] - np.bincount(row, b, len(others))
        most = np.bincount(row, 1 / (total[x] / a + only[row] / b), len(others))
        for y in others[most >= threshold - 1e-6].tolist():
            if forest.root(x) != forest.root(y) and probability_jaccard((hashes[x], weights[x]), (hashes[y], weights[y])) >= threshold:
                forest.join(x, y)
                links.append((x, y))
    return links


def _linked_in_full(texts: DataFrame, bands: DataFrame, threshold: float):
    """Compares all texts of a bucket that are of different components."""
    def compare(table: pa.Table, left: np.ndarray, right: np.ndarray | None) -> pa.RecordBatch | None:
        a, b = np.array(similar_pairs(table, left, right, threshold), dtype=np.int64).reshape(-1, 2).T
        ids = table.column("node").to_numpy()
        return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"]) if len(a) else None

    def links(placed: DataFrame) -> DataFrame:
        sets = _sets(texts, placed.select(F.col("node").alias("content"))).join(bands, "content").withColumnRenamed("content", "node")
        rows = placed.join(sets, "node")
        # Long texts make smaller blocks.
        held = F.sum(F.octet_length("hashes") + F.octet_length("weights")) * BLOCK_ROWS / BLOCK_BYTES
        sizes = rows.groupBy("bucket").agg(F.greatest(F.count("*"), F.ceil(held)).cast("long").alias("n"))
        return compare_in_blocks(rows.join(sizes, "bucket"), compare, "a long, b long")
    return links


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of every document: those linked, directly or through others, by near-equal texts.

    Returns ``content, doc_id, class_id, kept`` for each distinct text and id:
    ``content`` is the text's 64-bit hash, ``class_id`` the smallest id of the class, and
    ``kept`` marks the document that has it.  Equal texts, empty ones included, are one
    class, and NULL counts as empty.  A class whose rows all lack an id has a NULL
    ``class_id``.  Among several texts of that id, or of none, the one of smallest hash is
    kept, so each class keeps one row.  Extra columns play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("content"), F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    signed = bound_batches(texts).mapInArrow(_sign, "content long, doc_id long, bands array<long>")
    # Partial aggregation leaves one row for each text and task of even the largest group of copies.
    contents = Staged(signed.groupBy("content").agg(F.first("bands").alias("bands")), "signatures").df

    classes = bucket_classes(contents.select(F.explode("bands").alias("bucket"), F.col("content").alias("node")),
                             _linked(texts, threshold), _linked_in_full(texts, contents, threshold))
    named = (docs.select(F.xxhash64(text).alias("content"), F.col(id_col).cast("long").alias("doc_id")).distinct()
             .join(classes, F.col("content") == F.col("node"), "left")
             .select("content", "doc_id", F.coalesce("component", "content").alias("component")))
    named = Staged(named, "document_classes").df
    # Rows without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    first = named.groupBy("component").agg(F.min(place).alias("first"))
    return (named.join(first, "component")
            .select("content", "doc_id", F.col("first.doc_id").alias("class_id"),
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("content") == F.col("first.content"))).alias("kept")))
