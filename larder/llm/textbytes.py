"""Whole texts of an Arrow batch as flat byte arrays, their words and word names.

Operators that look at every word or byte work on these arrays, a block of
documents at a time, so their cost is a few array operations per block.  A word
or a passage is named by a 64-bit hash of its content: equal content has the
same name in every task, without any exchanged dictionary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are handled in blocks of about this size; a longer text is its own block."""

LONG = 500
"""Longer stretches are named by a slower, stronger hash."""

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
"""Blank bytes: space, tab, line feed, vertical tab, form feed, carriage return."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Lower case for A-Z; other bytes stay."""


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, begins) for successive blocks of whole texts."""
    data, at = flat_bytes(texts)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = min(rows, max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1))
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_spans(data: np.ndarray, at: np.ndarray, blank: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and per text the number of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~blank[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, at)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
"""Powers of each hash base and of its inverse, as many as any block has needed."""


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    if base not in POWERS or len(POWERS[base][0]) < n:
        steps = np.full((2, 1 << max(10, n.bit_length())), base, np.uint64)
        steps[1] = pow(base, -1, 1 << 64)
        steps[:, 0] = 1
        POWERS[base] = tuple(np.multiply.accumulate(steps, axis=1))
    return POWERS[base]


class Passages:
    """Names of arbitrary stretches of a sequence, each found in constant time.

    The name is a polynomial hash modulo 2**64 of the stretch's items, made from
    running sums, then mixed with the stretch's length.
    """

    def __init__(self, items: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        power, self.inverse = powers(base, len(items) + 1)
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum((items.astype(np.uint64) + np.uint64(1)) * power[: len(items)], out=self.sums[1:])

    def names(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[begins]) * self.inverse[begins]
        return mixed(value + mixed((ends - begins).astype(np.uint64)))

    def names_everywhere(self, length: int) -> np.ndarray:
        """Names of the stretches of ``length`` items that begin at the first item, the second and so on."""
        value = (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length]
        return mixed(value + mixed(np.array([length], np.uint64)))


def content_names(items: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit name for each stretch by its content, also where long stretches are very regular.

    Sums modulo 2**64 give some different regular stretches of 1,024 items and
    more the same name, so long ones get a cryptographic hash.
    """
    names = Passages(items).names(first, last)
    for i in np.flatnonzero(last - first > LONG).tolist():
        names[i] = int.from_bytes(hashlib.blake2b(items[first[i] : last[i]].tobytes(), digest_size=8).digest(), "little")
    return names


def word_names(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word, by its bytes."""
    return content_names(data, first, last)
