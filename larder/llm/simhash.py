"""Near-duplicate documents by SimHash, paired through a vantage-point tree.

Fingerprints are split by their distance from chosen vantage points.  By the
triangle inequality two fingerprints that differ in few bits have almost the
same distance from any point, so only those just inside a boundary must also be
compared beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from larder.llm.components import connected_components
from larder.llm.scratch import Scratch
from larder.llm.textbytes import LOWER, text_blocks, word_spans

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
SAMPLE = 20_000
"""Fingerprints from which the tree's vantage points and boundaries are taken; all others only pass through it."""
LEAF = 1_000
"""Fingerprints that a shard should hold."""


def shingle_hashes(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of a block of texts, and where each text's begin; a short text is one shingle."""
    data = LOWER[data]
    first, last, of_text = word_spans(data, at)
    lengths = last - first
    # The words again, with exactly one blank after each.
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = np.full(begins[-1], 32, np.uint8)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[inside + np.repeat(begins[:-1], lengths)] = data[inside + np.repeat(first, lengths)]
    counts = np.diff(of_text)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(out[-1]) - np.repeat(out[:-1], shingles) + np.repeat(of_text[:-1], shingles)
    end = np.minimum(start + size, np.repeat(of_text[1:], shingles))
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], HASH_SEED) for a, b in zip(begins[start].tolist(), (begins[end] - 1).tolist(), strict=True)]
    return np.array(hashes, np.uint64), out


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """Bits that more than half of a text's shingle hashes have; 0 for a text without words."""
    out = np.zeros(len(texts), np.uint64)
    for row, end, data, at in text_blocks(texts, 1 << 18):
        hashes, begins = shingle_hashes(data, at, size)
        full = np.flatnonzero(np.diff(begins))
        if len(full):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int64)
            most = ones * 2 > np.diff(begins)[full, None]
            out[row + full] = np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


@dataclass
class Node:
    """``point`` None: a shard with its ``number``."""

    number: int = 0
    point: int | None = None
    radius: int = 0
    near: Node | None = None
    far: Node | None = None


def distances(points: np.ndarray, point: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(point))


def boundary(points: np.ndarray, point: int) -> int | None:
    """The distance that halves the points; None where one side would be empty."""
    far = distances(points, point)
    radius = int(np.median(far))
    if radius == far.max():
        radius -= 1
    return radius if far.min() <= radius else None


def build_tree(points: np.ndarray, leaf: int, seed: int = 1) -> tuple[Node, int]:
    """The tree over a sample, and how many shards it has."""
    rng, count = np.random.default_rng(seed), 0

    def build(own: np.ndarray) -> Node:
        nonlocal count
        if len(own) > leaf:
            point = int(own[rng.integers(len(own))])
            radius = boundary(own, point)
            if radius is not None:
                far = distances(own, point) > radius
                return Node(point=point, radius=radius, near=build(own[~far]), far=build(own[far]))
        count += 1
        return Node(number=count - 1)

    return build(points), count


def shards(node: Node, points: np.ndarray, rows: np.ndarray, most: int):
    """(shard, rows) so that any two points at most ``most`` bits apart share one."""
    if not len(rows):
        return
    if node.point is None:
        yield node.number, rows
        return
    far = distances(points[rows], node.point).astype(np.int16)
    yield from shards(node.near, points, rows[far <= node.radius], most)
    yield from shards(node.far, points, rows[far > node.radius - most], most)


def link_points(points: np.ndarray, ids: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all points connected by steps of at most ``most`` bits: one fewer than points in a group."""
    links, rest = [], np.arange(len(points))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            close = distances(points[rest], points[at]) <= most
            if close.any():
                found, rest = rest[close], rest[~close]
                links += [(int(ids[at]), int(ids[x])) for x in found]
                queue += found.tolist()
    return links


def similar_fingerprints(groups: DataFrame, scratch: Scratch, most: int) -> DataFrame:
    """Links (a, b) between the ids of fingerprints; ``groups`` has one row (fingerprint, id) for each fingerprint."""
    total = groups.count()
    sample = groups.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()["fingerprint"].to_numpy()
    tree, count = build_tree(sample.view(np.uint64), max(4, int(LEAF * len(sample) / max(total, 1))))

    def route(batches):
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard, rows in shards(tree, points, np.arange(len(points)), most):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard, np.int32)), part["fingerprint"], part["id"]], names=["shard", "fingerprint", "id"])

    def link(shard: pa.Table) -> pa.Table:
        found = link_points(shard["fingerprint"].to_numpy().view(np.uint64), shard["id"].to_numpy(), most)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    routed = groups.mapInArrow(route, "shard int, fingerprint bigint, id bigint")
    return routed.groupBy("shard").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents joined by chains of fingerprints at most ``most_bits`` apart.

    The component is the smallest doc_id in it.  Texts without words, null and
    empty ones included, have fingerprint 0 and link like any other.  Rows that
    share an id are one document with several texts.  Rows without id get a
    component only from documents with one.
    """
    scratch = Scratch(documents.sparkSession)

    def mark(batches):
        for batch in batches:
            values = fingerprints(batch["text"], shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values)], names=["doc_id", "fingerprint"])

    marked = scratch.write(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(mark, "doc_id bigint, fingerprint bigint"))
    groups = scratch.write(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"))
    components = connected_components(similar_fingerprints(groups, scratch, most_bits), scratch)
    classes = scratch.write(groups.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return marked.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_each(documents: DataFrame, **settings) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group; those without id stay.

    Among rows with the same id all stay.
    """
    found = near_duplicates(documents, **settings)
    gone = found.where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
