"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.scratch import Scratch


def stars_of_part(batches):
    """Union-find over one partition's links: each node but the smallest of a group, linked with the smallest."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in above]
    pairs = [(x, top) for x, top in pairs if x != top]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every node that isn't the smallest of its component; ``links`` has whole numbers a and b.

    Partitions first reduce their own links to stars.  Then two steps alternate
    until nothing changes: every node passes its larger neighbours to its
    smallest neighbour, then its smaller ones.  What remains are stars around
    the smallest nodes.  Links with a null end are ignored.
    """
    pairs = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    edges = scratch.write(pairs.mapInArrow(stars_of_part, "a bigint, b bigint").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        for larger in (True, False):
            near = both if larger else edges
            # Stored first, so that the join below can split the neighbours of a very frequent node.
            least = scratch.write(near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
            passed = near.where("b > a") if larger else near
            linked = passed.join(least, "a")
            moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            own = least.select("a", F.col("least").alias("b")).where("a <> b")
            after = scratch.write(moved.unionByName(own).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
            scratch.drop(edges, least)
            edges = after
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
