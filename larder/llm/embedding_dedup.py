"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions and the projections cut
into steps.  Vectors that agree in all steps of a table share a bucket; several
tables make it likely that any close pair shares one.  Every pair in a bucket is
then compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.components import connected_components
from larder.llm.scratch import Scratch

LEAST_COSINE = 0.95
RECALL = 0.99
"""Share of pairs at the least cosine that the tables should find; closer pairs are found more surely."""
STEP = 1.5
CHANCE_MATES = 400
"""Unrelated vectors that may share a bucket; more vectors need more projections in a table."""
BLOCK = 1_000
"""Vectors compared at once; a larger bucket is split into blocks, and every pair of blocks is a group of its own."""


def same_step(distance: float) -> float:
    """Chance that two vectors at a distance fall into the same step of one projection."""
    r = STEP / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(count: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """(tables, projections in each) for so many vectors."""
    projections = max(1, math.ceil(math.log(max(count / CHANCE_MATES, 1.1)) / -math.log(same_step(math.sqrt(2)))))
    found = same_step(math.sqrt(max(2 - 2 * least_cosine, 1e-9))) ** projections
    return max(1, math.ceil(math.log(1 - recall) / math.log1p(-found))), projections


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def bucket_numbers(units: np.ndarray, tables: int, projections: int, seed: int = 5) -> np.ndarray:
    """One 32-bit number for each vector and table."""
    rng = np.random.default_rng([seed, units.shape[1]])
    directions = rng.normal(size=(units.shape[1], tables * projections))
    steps = np.floor((units @ directions + rng.uniform(0, STEP, tables * projections)) / STEP).astype(np.int64)
    factors = rng.integers(1 << 62, size=projections) * 2 + 1
    return ((steps.reshape(len(units), tables, projections) * factors).sum(axis=2) >> 32).astype(np.int32)


def compare_bucket(table: int, group: pa.Table, first: int, second: int, least_cosine: float) -> pa.Table:
    """Linked weight of each vector (b null), and enough links (a, b) to join the linked ones.

    A pair that an earlier table has brought together counts there.
    """
    part = group["part"].to_numpy()
    units, ids, weights = unit_vectors(group["embedding"].combine_chunks()), group["id"].to_numpy(), group["weight"].to_numpy()
    buckets = group["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    x, y = np.nonzero(units[left] @ units[right].T >= least_cosine)
    x, y = left[x], right[y]
    keep = (x < y) if first == second else np.ones(len(x), bool)
    for t in range(table):
        keep &= buckets[x, t] != buckets[y, t]
    x, y = x[keep], y[keep]
    gained = np.bincount(x, weights[y], len(ids)) + np.bincount(y, weights[x], len(ids))
    above = np.arange(len(ids))

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    links = []
    for i, j in zip(x.tolist(), y.tolist(), strict=True):
        i, j = root(i), root(j)
        if i != j:
            above[j] = i
            links.append((ids[i], ids[j]))
    some = np.flatnonzero(gained)
    return pa.table({
        "a": pa.array([*ids[some].tolist(), *(a for a, _ in links)], pa.int64()),
        "b": pa.array([*[None] * len(some), *(b for _, b in links)], pa.int64()),
        "gained": pa.array([*gained[some].astype(np.int64).tolist(), *[0] * len(links)], pa.int64())})


def link_embeddings(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked if their cosine is at least ``least_cosine``.  Null and
    zero vectors and those with null or non-finite parts link with nothing, and
    vectors of different lengths never link.  Equal vectors are compared once and
    counted as often as they occur.  A row without id is linked and counted, but
    never stands for its component.
    """
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", usable.alias("usable"),
                          F.xxhash64("embedding").alias("key1"), F.xxhash64(F.lit(1), "embedding").alias("key2"))
    keys = scratch.write(rows.select("vec_id", "usable", "key1", "key2"))
    distinct = scratch.write(rows.where("usable").groupBy("key1", "key2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")).where("id is not null"))
    tables, projections = table_sizes(distinct.count(), least_cosine, recall)

    def hashed(batches):
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                numbers = bucket_numbers(unit_vectors(part["embedding"]), tables, projections)
                lists = pa.ListArray.from_arrays(np.arange(len(numbers) + 1, dtype=np.int32) * tables, numbers.ravel())
                yield pa.RecordBatch.from_arrays([part["id"], part["weight"], part["embedding"], lists], names=["id", "weight", "embedding", "buckets"])

    kind = dict(distinct.dtypes)["embedding"]
    marked = scratch.write(distinct.select("id", "weight", "embedding").mapInArrow(hashed, f"id bigint, weight bigint, embedding {kind}, buckets array<int>"))
    bucket = [F.size("embedding").alias("length"), F.posexplode("buckets").alias("table", "bucket")]
    sizes = marked.select(*bucket).groupBy("length", "table", "bucket").count().where("count > 1")
    parts = scratch.write(sizes.select("length", "table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    members = marked.select("*", *bucket).join(parts, ["length", "table", "bucket"])
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # A vector meets every block of its bucket once: as the first of the pair or as the second.
    blocks = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        _, table, _, first, second = (k.as_py() for k in key)
        return compare_bucket(table, group, first, second, least_cosine)

    found = scratch.write(blocks.select("length", "table", "bucket", "first", "second", "part", "id", "weight", "embedding", "buckets")
                          .groupBy("length", "table", "bucket", "first", "second").applyInArrow(compare, "a bigint, b bigint, gained bigint"))
    components = connected_components(found.where("b is not null").select("a", "b"), scratch)
    gained = found.where("b is null").groupBy("a").agg(F.sum("gained").alias("gained")).withColumnRenamed("a", "id")
    classes = scratch.write(distinct.drop("embedding").join(gained, "id", "left").join(components, "id", "left").select(
        "key1", "key2", (F.coalesce("gained", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    joined = keys.join(classes, ["key1", "key2"], "left")
    component = F.when(F.col("usable"), F.col("component"))
    return joined.select("vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
                         F.coalesce(component, "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
