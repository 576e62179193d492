"""Contiguous shards of near-equal size in bytes.

Rows are put in global order over range partitions.  Each partition's byte total
gives the offset at which it starts, a running sum places each row on one global
line of bytes, and that line is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.session import Staged


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` contiguous ranges of ``id_col``.

    Returns ``doc_id, size, text_crc32, shard, slot`` for each row: ``size`` is the
    UTF-8 length of the text plus one, ``slot`` the row's position in its shard
    from 0.  A row goes where its middle byte falls, so a shard's size is off its
    target by at most half a row at each end.  NULL texts have size 1; rows with a
    NULL id come first; repeated rows are kept and lie side by side; an empty
    table gives an empty result.  Texts are never shuffled, only their sizes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["doc_id", "text_crc32", "arrival"]
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival"))
    # Written once: the bounds of a range partitioning are sampled anew in each run.
    placed = Staged(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shards").df

    # One row for each partition, so these windows stay small at any size.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("part",
                       F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(W.partitionBy()).alias("total")))
    within = W.partitionBy("part").orderBy(*order)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within.rowsBetween(W.unboundedPreceding, 0))) - F.col("size")
    lined = placed.join(offsets, "part").select(
        "doc_id", "size", "text_crc32",
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("line_no"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * F.col("total")))).cast("int").alias("shard"))
    starts = lined.groupBy("shard").agg(F.min("line_no").alias("shard_start"))
    return lined.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("line_no") - F.col("shard_start")).alias("slot"))
