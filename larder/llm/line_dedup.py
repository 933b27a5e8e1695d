"""Lines that are equal or nearly equal to an earlier line, found by MinHash.

Equal lines are one line from the start.  Signatures of character shingles put
lines that may be similar into common buckets, the shingle sets of lines in a
bucket are compared exactly, and of each group of linked lines the first in the
corpus stays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.components import connected_components
from larder.llm.repeats import told_apart
from larder.llm.scratch import Scratch
from larder.llm.textbytes import Passages, content_names, mixed, text_blocks

SHINGLE_CHARS = 5
"""One changed character touches as many shingles: with five, lines from about 50 characters on still link."""
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 10, 4
"""Buckets for each line and hashes in each: 99.5 % of pairs with a similarity of 0.8 share one."""
LIKELY = 25
"""Of all hashes, how many must agree before texts are compared: 99.5 % of pairs with a similarity of 0.8 have as many."""
SKETCH_BLOCK, TEXT_BLOCK = 4000, 500
"""Lines compared at once; a larger group is split into blocks, and every pair of blocks is a group of its own."""
CHAR_BITS = 12
"""Five characters of so many bits fit into one number: enough for Latin, Greek, Cyrillic, Hebrew, Arabic and Indic letters."""
BLANKS = (0x20, *range(0x09, 0x0E))


def line_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, begin and end of each line that isn't blank, its text and its number there."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    breaks = np.flatnonzero(points == 10)
    text_begins = at[:-1]
    begins = np.concatenate([text_begins, breaks + 1])
    ends = np.concatenate([at[1:], breaks])
    text = np.concatenate([np.arange(len(text_begins)), np.searchsorted(at, breaks, "right") - 1])
    order = np.lexsort((np.arange(len(begins)), begins, text))
    begins, text = begins[order], text[order]
    # A line ends at the next break of its text, or with the text.
    ends = np.where(np.append(np.diff(text) == 0, False), np.append(begins[1:] - 1, 0), at[1:][text])
    number = np.arange(len(text)) - np.searchsorted(text, text)
    solid = np.concatenate([[0], np.cumsum(~np.isin(points, BLANKS))])
    keep = solid[ends] > solid[begins]
    return points, begins[keep], ends[keep], text[keep], number[keep]


def signatures(points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least of all shingle hashes of each line, for BANDS * ROWS hash functions: a row of low bytes, then high bytes.

    A line shorter than a shingle is one shingle.
    """
    counts = np.maximum(ends - begins - SHINGLE_CHARS + 1, 1)
    offsets = np.cumsum(counts) - counts
    start = np.arange(counts.sum()) + np.repeat(begins - offsets, counts)
    # Items after the last make a stretch begin at every place.
    passages = Passages(np.append(points, np.zeros(SHINGLE_CHARS - 1, points.dtype)))
    hashes = passages.names_everywhere(SHINGLE_CHARS).astype(np.uint32)[start]
    short = np.flatnonzero(ends - begins < SHINGLE_CHARS)
    hashes[offsets[short]] = passages.names(begins[short], ends[short]).astype(np.uint32)
    factors, masks = np.random.default_rng(3).integers(1 << 32, size=(2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)
    least = np.empty((BANDS * ROWS, len(begins)), np.uint32)
    for k, (factor, mask) in enumerate(zip(factors, masks, strict=True)):
        least[k] = np.minimum.reduceat((hashes ^ mask) * factor, offsets)
    short = mixed(least.T.astype(np.uint64))
    return np.concatenate([short.astype(np.uint8), (short >> np.uint64(8)).astype(np.uint8)], axis=1)


def bucket_numbers(signs: np.ndarray) -> np.ndarray:
    """BANDS buckets for each signature, each named by all bytes of its ROWS hashes."""
    low, high = (x.reshape(len(signs), BANDS, ROWS) for x in np.split(signs, 2, axis=1))
    return mixed(np.concatenate([low, high], axis=2).view(np.uint64)[:, :, 0] ^ mixed(np.arange(1, BANDS + 1, dtype=np.uint64))).view(np.int64)


def as_binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of bytes."""
    at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(rows))])


def byte_rows(values: pa.ChunkedArray) -> np.ndarray:
    """The matrix of binary values of equal length."""
    values = values.combine_chunks()
    at = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[at[0] : at[-1]].reshape(len(values), -1)


def first_of_each(names: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Row of the earliest occurrence of every name."""
    order = np.lexsort((places, docs, names))
    return order[np.concatenate([[True], np.diff(names[order]) != 0])[: len(order)]]


def first_lines(batches):
    """The first row of every name, from rows sorted by name."""
    before = None
    for batch in batches:
        if batch.num_rows:
            names = batch["name"].to_numpy()
            yield batch.filter(pa.array(np.append(names[0] != before, names[1:] != names[:-1])))
            before = names[-1]


def shared_buckets(batches):
    """Rows whose bucket holds another row, from rows sorted by bucket; the last row waits for its successor."""
    held, joined = None, False
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            numbers = rows["bucket"].to_numpy()
            same = np.concatenate([[joined], numbers[1:] == numbers[:-1], [False]])
            yield from rows.slice(0, len(rows) - 1).filter(pa.array((same[:-1] | same[1:])[:-1])).to_batches()
            held, joined = rows.slice(len(rows) - 1).to_batches()[0], bool(same[-2])
    if joined:
        yield held


def whole_groups(batches):
    """Tables of complete groups, from rows sorted by group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            groups = batch["group"].to_numpy()
            if held and held[-1]["group"][0].as_py() != groups[0]:
                yield pa.Table.from_batches(held)
                held = []
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between rows 0 to n - 1 that join all rows connected by steps between rows that are alike."""
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = alike(at, rest)
            found = rest[near].tolist()
            links += [(at, x) for x in found]
            queue += found
            rest = rest[~near]
    return links


def linked(batches, compare: Callable):
    """(a, b) names of lines to be joined, from rows sorted by group.

    ``compare`` takes a table of whole groups and returns a function that takes
    a group's first and end row and returns what ``spanning_links`` needs.
    """
    for rows in whole_groups(batches):
        groups, names, alike_in, links = rows["group"].to_numpy(), rows["name"].to_numpy(), compare(rows), []
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]]).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                links += [(a + x, a + y) for x, y in spanning_links(b - a, alike_in(a, b))]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(names[ends[:, k]]) for k in (0, 1)], names=["a", "b"])


def by_sketch(rows: pa.Table) -> Callable:
    """Lines are likely to be similar if enough of their hashes agree."""
    sketches = byte_rows(rows["sketch"])
    like_next = np.count_nonzero(sketches[1:] == sketches[:-1], axis=1) >= LIKELY

    def alike_in(a: int, b: int) -> Callable:
        if b - a == 2:
            return lambda at, rest: like_next[a : a + 1]
        part = sketches[a:b]
        return lambda at, rest: np.count_nonzero(part[rest] == part[at], axis=1) >= LIKELY

    return alike_in


def shingles(line: str) -> frozenset[str]:
    return frozenset(line[i : i + SHINGLE_CHARS] for i in range(max(1, len(line) - SHINGLE_CHARS + 1)))


def shingle_numbers(lines: list[str]) -> list[np.ndarray] | None:
    """The shingles of each line as sorted numbers; None if a character is too high for five of them to fit into one."""
    numbers = []
    for line in lines:
        points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        if len(points) and points.max() >= 1 << CHAR_BITS:
            return None
        count = max(1, len(points) - SHINGLE_CHARS + 1)
        found = np.zeros(count, np.uint64)
        for k in range(min(len(points), SHINGLE_CHARS)):
            found = found << np.uint64(CHAR_BITS) | points[k : k + count]
        found = np.sort(found)
        numbers.append(found[np.append(True, found[1:] != found[:-1])])
    return numbers


def in_common(one: np.ndarray | frozenset[str], other: np.ndarray | frozenset[str]) -> int:
    """How many shingles two lines share."""
    if isinstance(one, frozenset):
        return len(one & other)
    both = np.sort(np.concatenate([one, other]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def by_text(least: float) -> Callable:
    """Lines are similar if the Jaccard index of their shingles is at least ``least``."""

    def compare(rows: pa.Table) -> Callable:
        def alike_in(a: int, b: int) -> Callable:
            lines = rows["line"].slice(a, b - a).to_pylist()
            sets = shingle_numbers(lines) or [shingles(x) for x in lines]

            def similar(one: np.ndarray | frozenset[str], other: np.ndarray | frozenset[str]) -> bool:
                a, b = len(one), len(other)
                # Sets of too different sizes can't be similar.
                common = in_common(one, other) if min(a, b) >= least * max(a, b) else 0
                return common > 0 and common >= least * (a + b - common)

            return lambda at, rest: np.array([similar(sets[at], sets[x]) for x in rest.tolist()], bool)

        return alike_in

    return compare


def in_blocks(members: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """The members sorted by group, with each group of over ``size`` rows replaced by one group for every two of its blocks."""
    large = scratch.write(members.groupBy("group").agg(F.ceil(F.count("*") / size).cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    split = members.join(large, "group", "left").withColumn("part", F.pmod(F.xxhash64("name"), parts).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    pair = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
    return split.withColumn("group", pair).select(members.columns).repartition("group").sortWithinPartitions("group")


def dedup_lines(documents: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The documents without lines that equal or resemble an earlier one, with ``n_lines`` and ``n_lines_removed``.

    Lines are similar if the Jaccard index of their shingles of five characters
    is at least ``least_similarity``; groups are joined by chains of similar
    lines.  The first by doc_id and place stays.  Blank lines always stay.  Null
    texts stay null and have no lines, empty texts have one.  Rows that repeat
    both id and text count as one document.  Other columns stay; columns of the
    two names are replaced.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    kept = documents.drop("n_lines", "n_lines_removed")
    texts = told_apart(documents.select("doc_id", "text")).drop("doc_id")

    def sign(batches):
        for batch in batches:
            doc, tie, parts = batch["doc"].to_numpy(), batch["tie"].to_numpy(), []
            for row, _, data, at in text_blocks(batch["text"]):
                points, begins, ends, text, number = line_spans(data, at)
                if len(begins):
                    names, place = content_names(points, begins, ends).view(np.int64), number << 32 | tie[row + text]
                    rows = first_of_each(names, doc[row + text], place)
                    parts.append((names[rows], doc[row + text][rows], place[rows], signatures(points, begins[rows], ends[rows])))
            if parts:
                names, docs, places, signs = (np.concatenate([p[k] for p in parts]) for k in range(4))
                rows = first_of_each(names, docs, places)
                yield pa.RecordBatch.from_arrays([pa.array(names[rows]), pa.array(docs[rows]), pa.array(places[rows]), as_binary(signs[rows])],
                                                 names=["name", "doc", "place", "signature"])

    def buckets(batches):
        for batch in batches:
            if batch.num_rows:
                numbers = bucket_numbers(byte_rows(pa.chunked_array([batch["signature"]])))
                yield pa.RecordBatch.from_arrays([pa.array(numbers.ravel()), pa.array(np.repeat(batch["name"].to_numpy(), BANDS))], names=["bucket", "name"])

    schema, link = "name bigint, doc bigint, place bigint, signature binary", "a bigint, b bigint"
    signed = scratch.write(texts.mapInArrow(sign, schema).repartition("name").sortWithinPartitions("name", "doc", "place").mapInArrow(first_lines, schema))
    lines = scratch.write(signed.drop("signature"))
    sets = scratch.write(signed.select("name", "signature").mapInArrow(buckets, "bucket bigint, name bigint").repartition("bucket")
                         .sortWithinPartitions("bucket").mapInArrow(shared_buckets, "bucket bigint, name bigint"))

    # Signatures decide which lines are worth comparing, so each text travels once and not once for each bucket.
    sketches = signed.select("name", F.substring("signature", 1, BANDS * ROWS).alias("sketch"))
    members = sets.select(F.col("bucket").alias("group"), "name").join(sketches, "name")
    likely = scratch.write(in_blocks(members, SKETCH_BLOCK, scratch).mapInArrow(lambda x: linked(x, by_sketch), link))
    scratch.drop(signed, sets)
    groups = connected_components(likely, scratch)
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct()).select(F.col("id").alias("name"), F.col("component").alias("group"))

    # Only these lines are read again, each from the one place where it occurs first.
    number, tie = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND((1 << 32) - 1)
    wanted = (lines.join(groups, "name").select("doc", tie.alias("tie"), F.struct("name", "group", number.alias("number")).alias("line"))
              .groupBy("doc", "tie").agg(F.collect_list("line").alias("wanted")))
    pieces = texts.join(wanted, ["doc", "tie"]).dropDuplicates(["doc", "tie"]).select("wanted", F.split("text", "\n").alias("lines"))
    found = pieces.select(F.explode(F.transform("wanted", lambda w: F.struct(w["name"].alias("name"), w["group"].alias("group"), F.col("lines")[w["number"]].alias("line")))).alias("found"))
    read = scratch.write(found.select("found.*"))
    links = scratch.write(in_blocks(read, TEXT_BLOCK, scratch).mapInArrow(lambda x: linked(x, by_text(least_similarity)), link))
    scratch.drop(read)
    groups = connected_components(links, scratch).withColumnRenamed("id", "name")
    first = (lines.select("name", "doc", "place").join(groups, "name", "left").groupBy(F.coalesce("component", "name").alias("group"))
             .agg(F.min(F.struct("doc", "place")).alias("at")).select("at.*"))
    staying = scratch.write(first.select("doc", tie.alias("tie"), number.alias("number")).groupBy("doc", "tie").agg(F.collect_list("number").alias("staying")))

    names = kept.columns
    schema = kept.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_lines_removed": F.lit(0).cast("bigint")}).schema

    def rebuild(batches):
        for batch in batches:
            out, counts, removed = [], [], []
            for text, stay in zip(batch["row"].field("text").to_pylist(), batch["staying"].to_pylist(), strict=True):
                pieces, stay = [] if text is None else text.split("\n"), set(stay or ())
                left = [x for n, x in enumerate(pieces) if n in stay or not x.strip(" \t\n\v\f\r")]
                out.append(None if text is None else "\n".join(left))
                counts.append(len(pieces))
                removed.append(len(pieces) - len(left))
            columns = dict(zip(names, batch["row"].flatten(), strict=True)) | {"text": pa.array(out, pa.string())}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=[*names, "n_lines", "n_lines_removed"])

    rows = told_apart(kept.select(F.struct(*names).alias("row"), "doc_id", "text")).select("row", "doc", "tie")
    return rows.join(staying, ["doc", "tie"], "left").select("row", "staying").mapInArrow(rebuild, schema)
