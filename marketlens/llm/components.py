"""Classes of linked rows: connected components, and links found through shared buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import Forest
from marketlens.session import Staged


#: Most values that are sent to every executor.
FEW = 1_000_000


def few(rows: DataFrame, values: Column | None = None) -> DataFrame:
    """The rows, written, and marked for a broadcast if a count shows that they hold few values.

    ``values`` counts those of a row with an array (default: 1).  Spares a filter by ids the
    shuffle of the texts that it filters; beyond ``FEW`` values the join shuffles both sides.
    """
    rows = Staged(rows, "ids").df
    held = rows.agg(F.count("*") if values is None else F.sum(values + 1)).first()[0] or 0
    return F.broadcast(rows) if held <= FEW else rows


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``; only rows whose value repeats are shuffled."""
    again = few(rows.groupBy(key).count().where("count > 1").select(key))
    return (rows.join(again, key, "left_anti")
            .unionByName(rows.join(again, key, "left_semi").dropDuplicates([key])))


#: Most links that one task joins by itself, in some 100 MB.
ONE_TASK_LINKS = 500_000


def components(links: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """Smallest node that each node of ``links`` (columns ``a, b``) can reach.

    Returns ``node, component``.  Each step ties every node's larger neighbours, then its
    smaller ones, to the smallest neighbour, until only stars are left; that takes about
    as many steps as the logarithm of the longest path.  Steps are written to the shared
    folder, so a lost executor costs one step, and a node with very many links is
    aggregated before it is shuffled.  Up to ``one_task_links`` different links, whose number is known by
    then, take a single task instead of many shuffles of next to nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = _staged(edges)
    if before[0] <= one_task_links:
        return Staged(edges.coalesce(1).mapInArrow(_join_all, "node long, component long"), "components").df
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, now = _staged(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links in the batches."""
    pairs = [np.stack([batch.column(c).to_numpy() for c in "ab"]) for batch in batches if len(batch)]
    if pairs:
        nodes, at = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
        forest = Forest(len(nodes))
        for a, b in at.reshape(2, -1).T.tolist():
            forest.join(a, b)
        lowest = [forest.root(i) for i in range(len(nodes))]
        yield pa.record_batch([pa.array(nodes), pa.array(nodes[lowest])], ["node", "component"])


def _staged(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges, written, with a count and a sum that tell whether they changed."""
    edges = Staged(edges, "components").df
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


#: Nodes of a bucket with which the others are compared in one round.
LEADERS = 4


def bucket_classes(buckets: DataFrame, linked: Callable[[DataFrame], DataFrame],
                   linked_in_full: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classes of nodes that are linked, directly or through others, within shared buckets.

    ``buckets`` holds ``bucket, node``; ``linked`` returns those of the candidate pairs
    (``a, b``) that are links; ``linked_in_full`` gets ``bucket, node, component`` and returns
    links that join all components with linked nodes in a shared bucket.  Returns ``node,
    component`` for all nodes with a link.

    Comparing all pairs of a bucket would cost the square of a group of copies.  Instead some
    leaders are compared with all nodes outside their class: in each round those that share
    the most bucket places with others, each out of a random part of the bucket.  Such nodes
    lie in the middle of their group, where most links end.  Buckets of one class are done;
    the others get new leaders for as long as a round finds a link.  What is left of several
    classes then is compared in full, so that no link between two nodes of low rank is missed.
    """
    sizes = (buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
             .where("low < high").select("bucket", "n"))
    shared = Staged(buckets.join(sizes, "bucket"), "buckets").df
    ranks = shared.groupBy("node").agg(F.sum("n").alias("rank"))
    shared = Staged(shared.select("bucket", "node").distinct().join(ranks, "node"), "buckets").df

    schema = "a long, b long"
    links = compared = buckets.sparkSession.createDataFrame([], schema)
    classes = buckets.sparkSession.createDataFrame([], "node long, component long")
    for attempt in count():
        placed = (shared.join(classes, "node", "left")
                  .select("bucket", "node", "rank", F.coalesce("component", "node").alias("component")))
        mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = Staged(placed.join(mixed.select("bucket"), "bucket", "left_semi"), "mixed_buckets").df
        part = F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(LEADERS))
        leaders = (placed.groupBy("bucket", part.alias("part"))
                   .agg(F.max_by(F.struct("node", "component"), F.struct("rank", "node")).alias("leader")))
        pairs = (placed.join(leaders, "bucket").where("component <> leader.component")
                 .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct())
        pairs = Staged(pairs.join(compared, ["a", "b"], "left_anti"), "pairs").df
        found = Staged(linked(pairs), "links").df
        if found.isEmpty():
            # One of two nodes was a leader, so only larger buckets can hide a link.
            large = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 2").select("bucket")
            rest = Staged(placed.join(large, "bucket", "left_semi").select("bucket", "node", "component"), "rest").df
            if rest.isEmpty():
                return classes
            missed = Staged(linked_in_full(rest), "links").df
            return classes if missed.isEmpty() else Staged(components(links.unionByName(missed)), "classes").df
        links, compared = links.unionByName(found), compared.unionByName(pairs)
        classes = Staged(components(links), "classes").df
