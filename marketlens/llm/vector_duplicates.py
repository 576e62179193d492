"""Near-duplicate vectors by binary codes of randomly rotated coordinates.

A unit vector is rotated at random and stored as the signs of its coordinates with one
correction factor, its inner product with that sign vector.  Signs against another vector's
coordinates, which are rounded to four bits, give an unbiased estimate of the cosine with a
known error.  Only pairs whose upper confidence bound reaches the threshold are computed
exactly.  Pairs are looked for in buckets of equal random-hyperplane signs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import Forest, compare_in_blocks
from marketlens.llm.components import components
from marketlens.session import Staged

THRESHOLD = 0.9
#: Vectors to expect in a bucket, and the chance that a pair at the threshold shares none.
BUCKET_ROWS, LEAST_MISS = 512, 0.002
#: Standard errors in a confidence bound.
SIGMAS = 4.0
QUERY_BITS = 4


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same for all tasks."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class Codes:
    """Sign codes, correction factors and rounded coordinates of unit vectors (rows)."""

    def __init__(self, unit: np.ndarray):
        turned = unit @ rotation(unit.shape[1])
        self.dimensions = d = unit.shape[1]
        self.signs = self._pack(turned > 0)
        self.ones = np.bitwise_count(self.signs).sum(1)
        self.factor = np.abs(turned).sum(1) / math.sqrt(d)
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, 1e-12) / (2 ** QUERY_BITS - 1)
        # Random rounding keeps the estimate unbiased.
        rounded = np.floor((turned - self.low[:, None]) / self.step[:, None] + np.random.default_rng(1).random(turned.shape))
        self.planes = [self._pack(rounded.astype(np.int64) >> p & 1 > 0) for p in range(QUERY_BITS)]
        self.total = turned.sum(1)

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, axis=1)
        return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    def estimates(self, queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosine of each query (by row) with each row, and the standard error."""
        d = self.dimensions
        dots = np.zeros((len(queries), len(rows)))
        for p, plane in enumerate(self.planes):
            for word in range(plane.shape[1]):
                dots += np.bitwise_count(plane[queries, word][:, None] & self.signs[rows, word][None, :]).astype(np.float64) * 2 ** p
        signed = 2 * (dots * self.step[queries, None] + self.low[queries, None] * self.ones[rows][None, :]) - self.total[queries, None]
        factor = self.factor[rows][None, :]
        error = np.sqrt((1 - np.minimum(factor, 1) ** 2) / max(d - 1, 1) + self.step[queries, None] ** 2 / 4) / factor
        return signed / math.sqrt(d) / factor, error


def vector_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """Links of every vector with a cosine of at least ``threshold``, and the classes they form.

    Returns ``vec_id, n_links, component_id, kept`` for each id: how many other vectors it is
    linked to, the smallest id that it can reach, and whether that is its own.  NULL, empty and
    zero vectors and those with NULL or non-finite components have no links; vectors of
    different lengths are not linked.  Rows that repeat an id count once, with the largest
    vector; rows without an id stay, unlinked, with a NULL class.

    No pair below the threshold is linked.  A pair at the threshold is missed with a chance of
    about ``LEAST_MISS``, closer ones hardly ever.
    """
    named = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")))
    rows = named.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = Staged(rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)), "vectors").df

    n = usable.count()
    bits = max(0, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = 1 if agree == 1 else math.ceil(math.log(LEAST_MISS) / math.log(1 - agree))

    def keys_of(vectors: np.ndarray) -> np.ndarray:
        """The bucket number of each vector in each table."""
        planes = np.random.default_rng(0).standard_normal((vectors.shape[1], tables * bits))
        signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
        return signs @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros((len(vectors), tables), np.int64)

    def place(batches):
        for batch in batches:
            lists = batch.column("vector")
            lengths = np.asarray(lists.value_lengths())
            for d in np.unique(lengths):
                part = batch.filter(pa.array(lengths == d))
                unit = _unit(part.column("vector"), int(d))
                keys = (keys_of(unit) * tables + np.arange(tables)) * 65536 + int(d)
                yield pa.record_batch([pa.array(keys.ravel()), part.column("vec_id").take(pa.array(np.repeat(np.arange(len(part)), tables))),
                                       part.column("vector").take(pa.array(np.repeat(np.arange(len(part)), tables)))],
                                      ["bucket", "vec_id", "vector"])

    def compare(table: pa.Table, left: np.ndarray, right: np.ndarray | None) -> pa.RecordBatch | None:
        bucket = int(table.column("bucket")[0].as_py())
        d, own = bucket % 65536, bucket // 65536 % tables
        ids = table.column("vec_id").to_numpy()
        unit = _unit(table.column("vector").combine_chunks(), d)
        keys, codes = keys_of(unit), Codes(unit)
        others = left if right is None else right
        count, forest, links = np.zeros(len(ids), np.int64), Forest(len(ids)), []
        for part in np.array_split(left, -(-len(left) // 256)):
            estimate, error = codes.estimates(part, others)
            i, j = np.nonzero(estimate + SIGMAS * error >= threshold)
            i, j = part[i], others[j]
            if right is None:
                i, j = i[i < j], j[i < j]
            # A pair counts in the first table that has it in one bucket.
            first = (keys[i] == keys[j]).argmax(1) == own
            i, j = i[first], j[first]
            for at in range(0, len(i), 1 << 16):
                a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[near], b[near]
                count += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                links += [(x, y) for x, y in zip(a.tolist(), b.tolist()) if forest.join(x, y)]
        has = np.flatnonzero(count)
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.record_batch([pa.array(np.concatenate([ids[has], ids[a]])), pa.array(np.concatenate([ids[has], ids[b]])),
                                pa.array(np.concatenate([count[has], np.zeros(len(a), np.int64)]))], ["a", "b", "n_links"])

    placed = usable.mapInArrow(place, "bucket long, vec_id long, vector array<double>")
    placed = Staged(placed, "vector_buckets").df
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n"))
    found = Staged(compare_in_blocks(placed.join(sizes.where("n > 1"), "bucket"), compare, "a long, b long, n_links long"), "vector_links").df
    counts = found.where("a = b").groupBy("a").agg(F.sum("n_links").alias("n_links"))
    classes = components(found.where("a <> b").select("a", "b"))
    ids = rows.select("vec_id").unionByName(named.where("vec_id IS NULL").select("vec_id"))
    return (ids.join(counts, F.col("vec_id") == F.col("a"), "left").join(classes, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept")))


def _unit(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so that no square overflows."""
    rows = np.asarray(vectors.flatten()).reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))
