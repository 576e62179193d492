"""Packing documents into training sequences of several permitted lengths.

Lengths are counted in byte-level tokens: the UTF-8 bytes of a text plus one end
mark.  Best fit is sequential, so documents are dealt at random into groups of a
bounded number of pieces, and each group is packed in one task; what this costs is
at most a few part-filled sequences for each group.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import Staged

CAPACITIES = (2048, 4096, 8192, 16384)
#: Length at which attention, whose cost grows with the square, costs as much as all else.
ATTENTION_LENGTH = 16384
GROUP_PIECES = 50_000

PACKED = "doc_id long, start long, length int, sequence_id long, capacity int, position int"


def sequence_cost(capacity: int, attention_length: int = ATTENTION_LENGTH) -> float:
    """What training on a sequence of this length costs, in units of one token without attention."""
    return capacity * (1 + capacity / attention_length)


def best_fit(lengths: Sequence[int], capacities: Sequence[int], attention_length: int = ATTENTION_LENGTH) -> tuple[list[int], list[int], list[int]]:
    """Pack ``lengths`` (in descending order); returns each item's bin and position, and each bin's capacity.

    An item goes to the open bin that it fills best.  If none can take it, a bin
    opens with the capacity whose cost for each token that it can expect to hold is
    least.  What is still to come, all of it shorter, fills a bin up; once it no
    longer can, only the tokens left count.  In the end each bin shrinks to the
    smallest capacity that holds its contents.
    """
    sizes = sorted(capacities)
    free: list[tuple[int, int]] = []
    room: list[int] = []
    opened: list[int] = []
    bins, positions = [], []
    left = sum(lengths)
    for length in lengths:
        at = bisect_left(free, (length, -1))
        if at < len(free):
            _, b = free.pop(at)
        else:
            b = len(room)
            fits = [c for c in sizes if c >= length]
            opened.append(min(fits, key=lambda c: (sequence_cost(c, attention_length) / min(c, left), c)))
            room.append(opened[b])
        bins.append(b)
        positions.append(opened[b] - room[b])
        room[b] -= length
        left -= length
        if room[b]:
            insort(free, (room[b], b))
    return bins, positions, [next(c for c in sizes if c >= o - r) for o, r in zip(opened, room)]


def pack(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, attention_length: int = ATTENTION_LENGTH,
         group_pieces: int = GROUP_PIECES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of a permitted length.

    Returns a row for each piece: bytes ``[start, start + length)`` of the document
    (the end mark included) lie at ``position`` of ``sequence_id``, whose length is
    ``capacity``.  Texts beyond the largest capacity are cut into full sequences and
    a rest.  NULL and empty texts are one end mark; repeated rows are packed each;
    an empty table gives an empty result.
    """
    largest = max(capacities)
    total = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), total.alias("total"))
    n_pieces = sized.agg(F.sum(F.ceil(F.col("total") / largest))).first()[0] or 0
    groups = max(1, math.ceil(n_pieces / group_pieces))
    pieces = (sized.select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(largest).cast("long"))).alias("start"))
              .select("doc_id", "start", F.least(F.lit(largest), F.col("total") - F.col("start")).cast("int").alias("length"),
                      F.monotonically_increasing_id().alias("number")))
    # Written, the numbers stay as they are if a task is run again; dealt by them, equal rows spread too.
    pieces = Staged(pieces, "pieces").df.withColumn("pack_group", F.pmod(F.xxhash64("number"), F.lit(groups)))

    def pack_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, positions, held = best_fit(pdf["length"].tolist(), capacities, attention_length)
        first = int(pdf["pack_group"].iloc[0]) << 32
        return pdf.assign(sequence_id=[first + b for b in bins], capacity=[held[b] for b in bins],
                          position=positions)[["doc_id", "start", "length", "sequence_id", "capacity", "position"]]

    return pieces.groupBy("pack_group").applyInPandas(pack_group, PACKED)
