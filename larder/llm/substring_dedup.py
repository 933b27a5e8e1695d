"""Repeated word passages, found by recompression.

Round by round, runs of one token and then chosen pairs of neighbours get a new
name.  A name is a hash of what it stands for and a pair is chosen by the names
of its two halves, so equal passages turn into equal symbols in every task,
except near their ends.  The symbols that a window surely holds wherever it
occurs are its landmarks; windows are compared only where a landmark is shared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.repeats import Block, covered, repeated_windows, stretches
from larder.llm.textbytes import Passages, mixed, word_names, word_spans

WINDOW_WORDS = 20
ROUNDS = 2


def recompress(names: np.ndarray, begins: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, and the words on which each depends: from ``low`` to before ``high``.

    A symbol that depends on where its text begins or ends reaches beyond it.
    """
    low, high = np.arange(len(names)), np.arange(len(names)) + 1
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    for turn in range(rounds):
        low, high, names, text = runs(low, high, names, text, begins)
        low, high, names, text = pairs(low, high, names, text, begins, turn)
    return names, low, high


def neighbours(low, high, text, begins):
    """``low`` of each symbol's left neighbour and ``high`` of its right one; beyond the text where there is none."""
    left, right = begins[text] - 1, begins[text + 1] + 1
    same = text[1:] == text[:-1]
    left[1:][same], right[:-1][same] = low[:-1][same], high[1:][same]
    return left, right


def runs(low, high, names, text, begins):
    """Each run of equal symbols becomes one, named by symbol and length; where it ends depends on both neighbours."""
    left, right = neighbours(low, high, text, begins)
    first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])])[: len(names)])
    length = np.diff(np.append(first, len(names)))
    named = np.where(length > 1, mixed(names[first] + length.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)), names[first])
    return left[first], right[first + length - 1], named, text[first]


def pairs(low, high, names, text, begins, turn):
    """Half of all names may open a pair and the others may close one; an opener followed by a closer becomes one symbol."""
    left, right = neighbours(low, high, text, begins)
    opens = (mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(names) + 1, bool)
    joined[1:-1] = opens[:-1] & ~opens[1:] & (text[1:] == text[:-1])
    stays = ~joined[:-1]
    pair = joined[1:][stays]
    at = np.flatnonzero(stays)
    named = names[at]
    named[pair] = mixed(mixed(names[at[pair]]) + names[at[pair] + 1])
    # An opener depends on what follows it, a closer on what stands before it.
    new_low = np.where(opens[at], low[at], left[at])
    new_high = np.where(opens[at], right[at], high[at])
    return new_low, new_high, named, text[at]


def landmarks(names: np.ndarray, begins: np.ndarray, size: int, rounds: int = ROUNDS) -> Block:
    """For every window the symbol with the smallest name among those it surely holds; itself if it holds none."""
    symbols, low, high = recompress(names, begins, rounds)
    starts = np.arange(len(names))
    starts = starts[starts + size <= np.repeat(begins[1:], np.diff(begins))]
    if not len(starts):
        return Block(names, begins, *[np.zeros(0, np.int64)] * 4)
    # The order of symbols is that of their mixed names; the low bits tell which symbol it is.
    levels = [mixed(symbols) >> np.uint64(24) << np.uint64(24) | np.arange(len(symbols)).astype(np.uint64) & np.uint64(0xFFFFFF)]
    while 1 << len(levels) <= size:
        step = 1 << len(levels) - 1
        above = levels[-1].copy()
        above[:-step] = np.minimum(above[:-step], above[step:])
        levels.append(above)
    a, b = np.searchsorted(low, starts), np.searchsorted(high, starts + size, "right")
    count = np.maximum(b - a, 0)
    level = np.frexp(np.maximum(count, 1))[1] - 1
    table = np.stack(levels)
    best = np.minimum(table[level, np.minimum(a, len(symbols) - 1)], table[level, np.clip(b - (1 << level), 0, len(symbols) - 1)])
    near = a + ((best & np.uint64(0xFFFFFF)).astype(np.int64) - a & 0xFFFFFF)
    none = count == 0
    mark = np.where(none, -1 - starts, near)
    first, last = stretches(starts, mark)
    alone, mark = none[first], np.minimum(near[first], len(symbols) - 1)
    return Block(names, begins, starts[first], starts[last],
                 np.where(alone, starts[first], low[mark]), np.where(alone, starts[first] + size, high[mark]))


def dedup_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text, n_words, n_removed, kept_sha256) without words of passages that occurred before.

    Every ``window`` consecutive words that also begin earlier, in a document
    with a smaller id or further ahead in the same one, are removed.  What is
    left is joined by single blanks.  Null and empty texts have no words.
    """

    def block_of(data, at):
        first, last, of_text = word_spans(data, at)
        return landmarks(word_names(data, first, last), of_text, window)

    def finish(block, data, at, repeated):
        first, last, of_text = word_spans(data, at)
        gone = covered(repeated, window, len(first))
        raw, texts, removed = data.tobytes(), [], []
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
            kept = np.flatnonzero(~gone[a:b]) + a
            removed.append(b - a - len(kept))
            texts.append(b" ".join([raw[x:y] for x, y in zip(first[kept].tolist(), last[kept].tolist(), strict=True)]))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(of_text)), pa.array(removed, pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts])]

    return repeated_windows(documents, window, block_of, finish, "text string, n_words bigint, n_removed bigint, kept_sha256 string", keep_first=True)
