"""A prefix trie over conversations: which beginnings they share, and what sharing them saves.

Each turn is named by 16 bytes of a hash of its content, so a conversation is a
byte string and its turns end at multiples of 16.  The sorted conversations are
dealt out by ranges; a task puts one batch of them at a time into an adaptive
radix tree and reports the tree's turn-aligned depths as nodes.  All figures of
a node add up over batches, so no beginning has to fit into one task, however
many conversations share it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.scratch import Scratch
from larder.session import materialize

TURN_BYTES = 16
LAYOUTS = (4, 16, 48, 256)
"""Children that a node of each layout can hold."""
WORD = r"[^\x20\x09-\x0D]+"


class Branches:
    """A node's children by their first byte.

    Up to 16 children are searched in a short list of bytes; up to 48 are found
    through an index with one byte for each possible value; more have a slot each.
    """

    __slots__ = ("layout", "keys", "nodes")

    def __init__(self):
        self.layout, self.keys, self.nodes = LAYOUTS[0], bytearray(), []

    def find(self, byte: int) -> Node | None:
        if self.layout == LAYOUTS[3]:
            return self.nodes[byte]
        if self.layout == LAYOUTS[2]:
            at = self.keys[byte] - 1
        else:
            at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        if self.layout == LAYOUTS[3]:
            self.nodes[byte] = node
            return
        at = self.keys[byte] - 1 if self.layout == LAYOUTS[2] else self.keys.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return
        if len(self.nodes) == self.layout:
            self.grow()
            self.put(byte, node)
            return
        self.nodes.append(node)
        if self.layout == LAYOUTS[2]:
            self.keys[byte] = len(self.nodes)
        else:
            self.keys.append(byte)

    def grow(self) -> None:
        """Change to the next larger layout."""
        if self.layout == LAYOUTS[1]:
            index = bytearray(256)
            for at, byte in enumerate(self.keys):
                index[byte] = at + 1
            self.keys = index
        elif self.layout == LAYOUTS[2]:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.keys]
        self.layout = LAYOUTS[LAYOUTS.index(self.layout) + 1]

    def all(self) -> list[Node]:
        return [node for node in self.nodes if node]


class Node:
    """A stretch of bytes without a fork, the rows that end after it, and what follows."""

    __slots__ = ("stretch", "rows", "branches")

    def __init__(self, stretch: bytes, rows: list[int]):
        self.stretch, self.rows, self.branches = stretch, rows, Branches()


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two byte strings share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, row: int) -> None:
    """Put ``row`` at the end of the path ``key``, splitting a stretch where the path leaves it."""
    node, at = root, 0
    while True:
        same = common_length(node.stretch, key[at : at + len(node.stretch)])
        if same < len(node.stretch):
            below = Node(node.stretch[same + 1 :], node.rows)
            below.branches = node.branches
            fork = node.stretch[same]
            node.stretch, node.rows, node.branches = node.stretch[:same], [], Branches()
            node.branches.put(fork, below)
        at += same
        if at == len(key):
            node.rows.append(row)
            return
        child = node.branches.find(key[at])
        if child is None:
            node.branches.put(key[at], Node(key[at + 1 :], [row]))
            return
        node, at = child, at + 1


def aligned_nodes(paths: list[bytes], words: list[list[int]], ids: list[int], shared: int, goes_on: bool) -> list[tuple]:
    """What one batch of sorted conversations adds to each node of the whole trie.

    ``shared`` is how many turns the first path has in common with the one before
    the batch: those nodes are already counted as children and their words as
    needed once.  ``goes_on`` says that the path after the batch begins with the
    batch's last one, whose end is then no leaf, or is counted later.
    """
    root = Node(b"", [])
    for row, path in enumerate(paths):
        insert(root, path, row)
    # Parents come before their children: (node, parent's number, first and last byte depth, names of its turn ends).
    order, queue = [], [(root, -1, 0, b"", b"")]
    while queue:
        node, parent, begin, name, rest = queue.pop()
        data = rest + node.stretch
        names, end = [name], begin + len(data)
        for at in range(0, len(data) - TURN_BYTES + 1, TURN_BYTES):
            names.append(hashlib.blake2b(names[-1] + data[at : at + TURN_BYTES], digest_size=TURN_BYTES).digest())
        # Bytes of a turn that has begun but not ended go on to the children.
        rest = data[len(data) - len(data) % TURN_BYTES :]
        number = len(order)
        order.append((node, parent, begin // TURN_BYTES, names))
        for child in node.branches.all():
            byte = paths[first_row(child)][end : end + 1]
            queue.append((child, number, end - len(rest), names[-1], rest + byte))

    out, last = [], len(paths) - 1
    totals = [[0, None, len(paths), 0, 0, 0] for _ in order]  # conversations, least id, first row, children, leaves, saved words
    for number in range(len(order) - 1, -1, -1):
        node, parent, depth, names = order[number]
        count, least, first, children, leaves, saved = totals[number]
        ends = None
        if node.rows:
            count += len(node.rows)
            own = [ids[row] for row in node.rows]
            least = min(own) if least is None else min(least, *own)
            first = min(first, node.rows[0])
            ends = ",".join(map(str, own))
            if not node.branches.nodes and not (goes_on and node.rows[-1] == last):
                leaves = 1
        for turns in range(depth + len(names) - 1, depth, -1):
            new = first > 0 or turns > shared
            cost = words[first][turns - 1]
            saved += count * cost - new * cost
            out.append((names[turns - depth], names[turns - depth - 1], turns, least, count, children, leaves, saved, ends, own[0] if ends else None))
            children, ends = int(new), None
        if parent < 0:
            out.append((b"", None, 0, least, count, children, leaves, saved, ends, own[0] if ends else None))
            break
        above = totals[parent]
        above[0] += count
        above[1] = least if above[1] is None else min(above[1], least)
        above[2] = min(above[2], first)
        above[3] += children
        above[4] += leaves
        above[5] += saved
    return out


def first_row(node: Node) -> int:
    """Some row below a node."""
    while not node.rows:
        node = next(n for n in node.branches.nodes if n)
    return node.rows[0]


NODE_SCHEMA = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
               "saved_tokens bigint, ends string, first_end bigint")
NODE_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string(), pa.int64()]


def nodes_of_part(batches):
    """The nodes of one range of sorted conversations, batch by batch; a batch waits until the next path is known."""
    names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]

    def rows(held, shared, goes_on):
        columns = zip(*aligned_nodes(*held, shared, goes_on), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE_TYPES, strict=True)], names=names)

    held, shared, goes_on = None, 0, False
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = [b"".join(p) for p in batch["path"].to_pylist()]
        if held:
            before = held[0][-1]
            yield rows(held, shared, paths[0].startswith(before))
            shared = common_length(before, paths[0]) // TURN_BYTES
        else:
            shared, goes_on = batch["shared"][0].as_py(), batch["goes_on"][0].as_py()
        held = paths, batch["words"].to_pylist(), batch["conv_id"].to_pylist()
    if held:
        yield rows(held, shared, goes_on)


def ends_of_part(batches):
    """(node, ends_sha256) from pieces of id lists that arrive in order; only the running hash is kept."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if name == node:
                running.update(b"," + ends.encode())
                continue
            if running:
                done.append((node, running.hexdigest()))
            node, running = name, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def turn_name(role: Column, text: Column) -> Column:
    """16 bytes that name a turn by its role and text."""
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * TURN_BYTES))


def range_edges(ordered: DataFrame) -> DataFrame:
    """For each range of sorted paths, what its first and last path have in common with the neighbouring ranges.

    There is one row for each range, so one task can look at all of them.
    """
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_part = Window.orderBy("part")
    edges = edges.withColumns({"before": F.lag("last").over(by_part), "after": F.lead("first").over(by_part)})
    differs = F.array_position(F.zip_with("before", "first", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(F.col("before").isNull(), 0).when(differs == 0, F.size("first")).otherwise(differs - 1)
    goes_on = F.coalesce(F.slice("after", 1, F.size("last")) == F.col("last"), F.lit(False))
    return edges.select("part", shared.cast("int").alias("shared"), goes_on.alias("goes_on"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation: a node of the prefix trie.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` may name
    conv_ids that count even if they have no turns.  A node stands for the first
    ``depth`` turns; the root has none.  Columns: ``conv_id``, the smallest id of
    the conversations that begin so; ``depth``; ``parent_conv_id``, that of the
    node one turn shorter, null for the root; ``n_convs``, ``n_children`` and
    ``n_leaves``, the childless nodes from here on; ``saved_tokens``, the words
    that needn't be processed again if every beginning from here on is processed
    once; ``ends_sha256``, the hash of the ids of conversations that end here, in
    order.

    Turns come in the order of their number, null first; equal numbers are
    ordered by role and content, and repeated rows are turns of their own.  A
    null role or text counts as empty.  Rows without a conv_id don't count.  An
    empty table has no nodes.  Other columns are ignored.  A conversation takes
    20 bytes for each turn, and that much must fit into one row.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct("turn", role.alias("role"), turn_name(role, text).alias("name"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select("conv_id", one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").withColumn("one", F.lit(None).cast(rows.schema["one"].dataType)))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    paths = scratch.write(grouped.select(F.col("conv_id").cast("bigint"), F.col("turns.name").alias("path"), F.col("turns.words").alias("words")))

    order = ["path", "conv_id"]
    ordered = materialize(paths.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    pieces = scratch.write(ordered.join(F.broadcast(range_edges(ordered)), "part").select("path", "words", "conv_id", "shared", "goes_on")
                           .mapInArrow(nodes_of_part, NODE_SCHEMA))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = pieces.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    ends = (pieces.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
            .mapInArrow(ends_of_part, "node binary, ends_sha256 string"))
    # Stored first, so that the join below can split the children of a very common beginning.
    nodes = scratch.write(nodes.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
