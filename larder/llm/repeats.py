"""Which fixed-length windows of the texts occur elsewhere: what both passage deduplications share.

Each window is named after one landmark inside it, chosen by the window's
content alone, so equal windows have equal landmarks at the same distance.
Neighbouring windows share a landmark and form a stretch.  Stretches are matched
first, as a whole; single windows are compared only where a landmark occurs in
different surroundings, and then once for each different stretch.  Every question
goes from a document to the place where equal content meets, and only the answer
for the first occurrence goes back, so no group of copies is ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.scratch import Scratch
from larder.llm.textbytes import Passages, mixed, text_blocks

SHARED, SEVERAL = 1, 2
"""A first stretch's landmark also occurs in other surroundings; the stretch itself occurs again."""
SECOND_BASE = 0xD6E8FEB86659FD93


def told_apart(documents: DataFrame) -> DataFrame:
    """The documents with ``doc`` and ``tie``, which tell rows apart by id and by text; a missing id comes first."""
    return documents.withColumns({"doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))),
                                  "tie": F.shiftrightunsigned(F.xxhash64("text"), 32)})


class Block(NamedTuple):
    """Texts as sequences of items, with their stretches in order."""

    items: np.ndarray  # bytes, or names of words
    begins: np.ndarray  # first item of each text, and the end
    first: np.ndarray  # first window of each stretch
    last: np.ndarray  # its last window
    mark_begin: np.ndarray  # the landmark's items
    mark_end: np.ndarray


def stretches(windows: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``windows`` where a stretch begins and ends: consecutive windows with the same landmark."""
    change = np.flatnonzero((np.diff(windows) != 1) | (np.diff(marks) != 0)) + 1
    cuts = np.concatenate([[0], change, [len(windows)]]) if len(windows) else np.zeros(1, np.int64)
    return cuts[:-1], cuts[1:] - 1


def text_of(begins: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(begins, places, "right") - 1


def questions(texts: pa.Array, size: int, block_of: Callable, docs: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, ...]:
    """(landmark, stretch, document, place) of every stretch in a batch, once for equal stretches, with a flag if there were several."""
    parts = []
    for row, _, data, at in text_blocks(texts):
        b: Block = block_of(data, at)
        if len(b.first):
            names, text = Passages(b.items), text_of(b.begins, b.first)
            mark = names.names(b.mark_begin, b.mark_end)
            whole = mixed(names.names(b.first, b.last + size) + mixed((b.mark_begin - b.first).astype(np.uint64) + mark))
            number = np.arange(len(text)) - np.searchsorted(text, text)
            parts.append((mark, whole, docs[row + text], number << 32 | ties[row + text]))
    if not parts:
        return (*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, bool))
    mark, whole, doc, place = (np.concatenate([p[k] for p in parts]) for k in range(4))
    order = np.lexsort((place, doc, whole))
    new = np.flatnonzero(np.concatenate([[True], np.diff(whole[order]) != 0]))
    count = np.diff(np.append(new, len(order)))
    order = order[new]
    return mark[order].view(np.int64), whole[order].view(np.int64), doc[order], place[order], count > 1


def answer(batches):
    """For one partition of landmarks: the first occurrence of every different stretch, and what is known about it."""
    tables = [b for b in batches if b.num_rows]
    if not tables:
        return
    t = pa.Table.from_batches(tables)
    mark, whole, doc, place, several = (t[c].to_numpy() for c in ("mark", "whole", "doc", "place", "several"))
    order = np.lexsort((place, doc, whole, mark))
    mark, whole, several = mark[order], whole[order], several[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(mark) != 0) | (np.diff(whole) != 0)]))
    count = np.add.reduceat(several.astype(np.int64) + 1, new)
    group = np.flatnonzero(np.concatenate([[True], np.diff(mark[new]) != 0]))
    kinds = np.repeat(np.diff(np.append(group, len(new))), np.diff(np.append(group, len(new))))
    code = np.where(kinds > 1, SHARED, 0) + np.where(count > 1, SEVERAL, 0)
    yield pa.RecordBatch.from_arrays([pa.array(doc[order][new]), pa.array(place[order][new]), pa.array(code.astype(np.int32))], names=["doc", "place", "code"])


def lookup(batch: pa.RecordBatch, column: str, first: int, end: int, begins: np.ndarray) -> np.ndarray:
    """A block's answers as places in the block: each document's list holds places counted from its own begin."""
    part = batch[column].slice(first, end - first)
    counts = part.value_lengths().fill_null(0).to_numpy()
    return part.flatten().to_numpy() + np.repeat(begins[:-1], counts)


def known_codes(batch: pa.RecordBatch, first: int, end: int, block: Block) -> np.ndarray:
    """The code of each stretch of a block; -1 if it isn't the first with its content."""
    text = text_of(block.begins, block.first)
    starts = np.searchsorted(text, np.arange(len(block.begins)))
    out = np.full(len(text), -1)
    packed = batch["codes"].slice(first, end - first)
    counts = packed.value_lengths().fill_null(0).to_numpy()
    values = packed.flatten().to_numpy()
    out[(values >> 2) + np.repeat(starts[:-1], counts)] = values & 3
    return out


def repeated_windows(documents: DataFrame, size: int, block_of: Callable, finish: Callable, schema: str, keep_first: bool) -> DataFrame:
    """Run ``finish(block, texts' bytes, their begins, repeated windows)`` on every block of documents.

    ``finish`` returns the columns of ``schema`` after doc_id.  With
    ``keep_first`` the earliest occurrence of a window, by doc_id and place,
    doesn't count as repeated.  Documents are told apart by id and text; rows
    that repeat both count as one document.
    """
    scratch = Scratch(documents.sparkSession)
    docs = told_apart(documents.select(F.col("doc_id").cast("bigint"), "text"))

    def ask(batches):
        for batch in batches:
            found = questions(batch["text"], size, block_of, batch["doc"].to_numpy(), batch["tie"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["mark", "whole", "doc", "place", "several"])

    asked = docs.mapInArrow(ask, "mark bigint, whole bigint, doc bigint, place bigint, several boolean")
    answers = asked.repartition("mark").mapInArrow(answer, "doc bigint, place bigint, code int")
    number, tie = F.shiftright("place", 32), F.col("place").bitwiseAND((1 << 32) - 1)
    codes = scratch.write(answers.select("doc", tie.alias("tie"), (number * 4 + F.col("code")).cast("int").alias("code"))
                          .groupBy("doc", "tie").agg(F.collect_list("code").alias("codes")))

    def emit(batches):
        for batch in batches:
            doc, tie = batch["doc"].to_numpy(), batch["tie"].to_numpy()
            for row, end, data, at in text_blocks(batch["text"]):
                block: Block = block_of(data, at)
                windows = open_windows(known_codes(batch, row, end, block), block)
                text = text_of(block.begins, windows)
                name1, more = (Passages(block.items, *base).names(windows, windows + size) for base in ((), (SECOND_BASE,)))
                name2 = (more >> np.uint64(32)).astype(np.uint32)
                place = (windows - block.begins[text]) << 32 | tie[row + text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (name1.view(np.int64), name2.view(np.int32), doc[row + text], place)], names=["name1", "name2", "doc", "place"])

    emitted = docs.join(codes, ["doc", "tie"]).mapInArrow(emit, "name1 bigint, name2 int, doc bigint, place bigint")
    least = emitted.groupBy("name1", "name2").agg(F.min(F.struct("doc", "place")).alias("at"), F.count("*").alias("n"))
    alone = least if keep_first else least.where("n = 1")
    singles = scratch.write(alone.select("at.doc", F.col("at.place").bitwiseAND((1 << 32) - 1).alias("tie"), F.shiftright("at.place", 32).cast("int").alias("window"))
                            .groupBy("doc", "tie").agg(F.collect_list("window").alias("singles")))
    lists = codes.join(singles, ["doc", "tie"], "left")

    def conclude(batches):
        for batch in batches:
            for row, end, data, at in text_blocks(batch["text"]):
                block: Block = block_of(data, at)
                code = known_codes(batch, row, end, block)
                repeated = np.zeros(block.begins[-1] + 1, bool)
                whole = (code < 0) | ((code & SEVERAL > 0) & (not keep_first))
                repeated[ranges(block.first[whole], block.last[whole] + 1)] = True
                windows = open_windows(code, block)
                unsure = np.zeros(len(repeated), bool)
                unsure[windows] = True
                unsure[lookup(batch, "singles", row, end, block.begins)] = False
                repeated |= unsure
                columns = finish(block, data, at, np.flatnonzero(repeated))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), *columns], names=["doc_id", *names])

    names = [c.split()[0] for c in schema.split(", ")]
    return docs.join(lists, ["doc", "tie"], "left").mapInArrow(conclude, f"doc_id bigint, {schema}")


def ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of all ranges."""
    lengths = ends - begins
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)


def open_windows(codes: np.ndarray, block: Block) -> np.ndarray:
    """Windows that must be compared one by one, on behalf of all copies of their stretch."""
    shared = (codes > 0) & (codes & SHARED > 0)
    return ranges(block.first[shared], block.last[shared] + 1)


def covered(windows: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in one of the windows."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, windows, 1)
    np.add.at(steps, np.minimum(windows + size, length), -1)
    return np.cumsum(steps[:-1]) > 0
