"""Compressing vectors into a few bytes by product quantisation.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in
that part's codebook.  Codebooks are learnt from all vectors in rounds: assign every part,
then move each entry to the mean of its parts.

Most parts keep their entry from one round to the next, and bounds show it without comparing.
Each part remembers how far its own entry and the second nearest were when last compared,
and in which round that was.  The codebooks of all rounds are kept, so the distance that an
entry has really moved since that round is known; it is never more, and often much less, than the sum
of its single steps.  Only if an entry may have come nearer than the own one are all compared.

Arithmetic is in whole numbers, so results do not depend on the order of rows or tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketlens.llm.words import bound_batches
from marketlens.session import Staged

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are rounded down to multiples of one in so many.
SCALE = 4096
#: Largest component after scaling: squared distances of a part stay within 62 bits up to 256 components.
LARGEST = 1 << 26
#: What bounds must differ by, relative to their size, to be sure despite rounding.
MARGIN = 1e-9

_STATE = "code binary, own binary, second binary, compared binary"


def _rows(column: pa.Array, dtype) -> np.ndarray:
    """A binary column of equally long values as one row of numbers each."""
    width = len(column[0].as_py())
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    at = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset]
    return data[at:at + width * len(column)].view(dtype).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.dtype.itemsize * rows.shape[1]
    ends = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


class Codebooks:
    """The codebooks of all rounds so far, as an array (round, part, entry, component)."""

    def __init__(self, history: np.ndarray):
        self.history = history
        # How far each entry has moved from every earlier round to the last, and the most by another one.
        self.moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(3))
        highest = np.partition(np.pad(self.moved, ((0, 0), (0, 0), (1, 0))), -2, 2)[..., -2:]
        self.others_moved = np.where(self.moved == highest[..., 1:], highest[..., :1], highest[..., 1:])

    def nearest(self, vectors: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry (the first of several), its squared distance, and the distance of the second nearest."""
        apart = vectors[:, None, :] - self.history[-1, part][None, :, :]
        squared = np.einsum("nkd,nkd->nk", apart, apart)
        code = squared.argmin(1)
        rows = np.arange(len(vectors))
        least = squared[rows, code]
        squared[rows, code] = np.iinfo(np.int64).max
        return code, least, np.sqrt(squared.min(1).astype(np.float64))

    def assign(self, vectors: np.ndarray, state: tuple[np.ndarray, ...]) -> int:
        """Bring the state of all parts up to the last round; returns how many parts were compared.

        ``vectors`` is (row, part, component); the state holds each part's code, distance to
        its own entry and to the second nearest, and the round in which they were measured.
        """
        code, own, second, compared = state
        last, compared_parts = len(self.history) - 1, 0
        for part in range(vectors.shape[1]):
            since, entry = compared[:, part], code[:, part]
            most = own[:, part] + self.moved[since, part, entry]
            least = second[:, part] - self.others_moved[since, part, entry]
            unsure = np.flatnonzero(~(most * (1 + MARGIN) + MARGIN < least))
            compared_parts += len(unsure)
            if len(unsure):
                found, squared, other = self.nearest(vectors[unsure, part], part)
                code[unsure, part], own[unsure, part] = found, np.sqrt(squared.astype(np.float64))
                second[unsure, part], compared[unsure, part] = other, last
        return compared_parts


def _sums(vectors: np.ndarray, code: np.ndarray, entries: int) -> np.ndarray:
    """For each part and entry, the sum of its vectors' parts and their number."""
    _, parts, size = vectors.shape
    out = np.zeros((parts * entries, size + 1), dtype=np.int64)
    counted = np.concatenate([vectors, np.ones((*vectors.shape[:2], 1), np.int64)], 2)
    np.add.at(out, (code + np.arange(parts) * entries).ravel(), counted.reshape(-1, size + 1))
    return out


def scaled_vectors(vectors: DataFrame, parts: int, scale: int, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """Usable vectors in whole numbers, and the number of components in a part."""
    named = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = named.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    size = max(1, -(-(usable.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))

    def run(batches):
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            whole = np.zeros((len(batch), parts * size))
            whole[np.arange(parts * size) < lengths[:, None]] = batch.column("vector").flatten().to_numpy()
            scaled = np.floor(np.clip(whole * scale, -LARGEST, LARGEST)).astype(np.int32)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), _binary(scaled)], ["vec_id", "label", "vector"])

    label = named.schema["label"].dataType.simpleString()
    return bound_batches(usable).mapInArrow(run, f"vec_id long, label {label}, vector binary"), size


def learn_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    The table has ``vec_id, label, code, error, label_error`` for each row: ``code`` holds one
    byte for each part, ``error`` is the squared distance between vector and code, and
    ``label_error`` its sum over the rows of equal label (NULL if it exceeds 64 bits).

    Codebooks start as the vectors of the smallest ids; fewer vectors give fewer entries.  Of
    equally near entries the first counts, and an entry without vectors stays where it is.
    Vectors that are NULL or hold NULL or non-finite components are left out.  Vectors shorter
    than the longest, or whose length ``parts`` does not divide, count as ending in zeros;
    components beyond 16,384 count as that.  Of rows that share an id the one that
    comes first by its bytes can start a codebook, but all are coded; rows without an id come last.  An empty table gives
    an empty one.  Other columns play no part.
    """
    spark = vectors.sparkSession
    scaled, size = scaled_vectors(vectors, parts, scale, id_col, vector_col, label_col)
    current = Staged(scaled, "scaled_vectors")
    in_order = F.col("vec_id").asc_nulls_last()
    ids = current.df.select(F.col("vec_id").alias("first_id")).distinct().orderBy(F.col("first_id").asc_nulls_last()).limit(entries)
    first = (current.df.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("first_id")))
             .groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(in_order).collect())
    books = np.array([np.frombuffer(r.vector, np.int32) for r in first], dtype=np.int64).reshape(-1, parts, size).transpose(1, 0, 2)
    history = books[None]
    label = scaled.schema["label"].dataType.simpleString()
    columns = ["vec_id", "label", "vector", "code", "own", "second", "compared", "sums"]
    types = [pa.int64(), to_arrow_type(scaled.schema["label"].dataType), *[pa.binary()] * 5, pa.list_(pa.int64())]

    for step in range(rounds + 1 if first else 0):
        shared = spark.sparkContext.broadcast(history)
        final = step == rounds

        def assign(batches, step=step, shared=shared, final=final):
            books = Codebooks(shared.value)
            entries = books.history.shape[2]
            total = np.zeros((parts * entries, size + 1), dtype=np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                own = _rows(batch.column("vector"), np.int32).astype(np.int64).reshape(len(batch), parts, size)
                if step:
                    state = tuple(_rows(batch.column(c), t).copy() for c, t in
                                  (("code", np.uint8), ("own", np.float64), ("second", np.float64), ("compared", np.uint8)))
                else:
                    # No distance is known yet, so nothing is sure.
                    shape = (len(batch), parts)
                    state = np.zeros(shape, np.uint8), np.zeros(shape), np.zeros(shape), np.zeros(shape, np.uint8)
                books.assign(own, state)
                code = state[0]
                kept = [batch.column("vec_id"), batch.column("label")]
                if final:
                    apart = own - books.history[-1][np.arange(parts), code]
                    yield pa.record_batch([*kept, _binary(code), pa.array((apart ** 2).sum((1, 2)))], ["vec_id", "label", "code", "error"])
                else:
                    total += _sums(own, code, entries)
                    yield pa.record_batch([*kept, batch.column("vector"), *map(_binary, state), pa.nulls(len(batch), types[-1])], columns)
            if not final:
                # A task's last row holds its sums, so that they are not read out of the vectors again.
                row = [None] * (len(types) - 1) + [total.ravel().tolist()]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types)], columns)

        source = current.df if not step else current.df.where("sums IS NULL").drop("sums")
        added = "code binary, error long" if final else f"vector binary, {_STATE}, sums array<long>"
        following = Staged(source.mapInArrow(assign, f"vec_id long, label {label}, {added}"), "vector_codes")
        current.release()
        current = following
        if not final:
            sums = (current.df.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "value"))
                    .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
            sums = np.array([r["value"] for r in sums], dtype=np.int64).reshape(parts, len(first), size + 1)
            used = sums[..., -1:] > 0
            history = np.concatenate([history, np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), history[-1])[None]])

    if not first:
        coded = current.df.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        coded = current.df
    by_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "own_label")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("own_label")))
            .select("vec_id", "label", "code", "error", "label_error")), history[-1]

