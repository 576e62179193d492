"""Comparing the rows of a bucket with each other inside tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def compare_in_blocks(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray | None], pa.RecordBatch | None],
                      schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run ``compare`` so that each two rows of a bucket meet once.

    ``rows`` holds ``bucket``, the bucket's size ``n`` and what ``compare`` needs.  A bucket of
    more than ``block_rows`` rows is dealt into blocks, and each pair of blocks is a group of
    its own, so no task ever holds more than two blocks and a large bucket spreads over many
    tasks.  ``compare(table, left, right)`` gets row numbers: all pairs within ``left`` if
    ``right`` is None, else those between the two.  What it returns stays inside the result;
    pairs are never rows of a shuffle.
    """
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    dealt = (rows.withColumn("block", F.when(blocks > 1, F.floor(F.rand(7) * blocks)).otherwise(0).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
            left = np.flatnonzero(block == low[0])
            out = compare(table, left, None if low[0] == high[0] else np.flatnonzero(block == high[0]))
            if out is not None:
                yield out

    keys = ["bucket", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Groups of equal (bucket, low, high) from sorted batches; only the open group is held."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "low", "high")]
        new = np.zeros(batch.num_rows, dtype=bool)
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        if held and last != tuple(k[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(k[-1] for k in keys)
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over the rows of one group, to report one link for each merge."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Merge the two classes; False if they were one."""
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j
