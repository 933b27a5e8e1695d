"""Byte strings that occur more than once, found by sorting hashes of stretches chosen by content.

Neighbouring strings that hold the same sample string, the one with the smallest
hash inside them, form a stretch.  A partition holds some sample strings and sorts
the hashes of their stretches; only where a sample string occurs in different
surroundings are single strings compared, by the hash of their bytes.  Suffixes
themselves are never put in order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.repeats import Block, covered, repeated_windows, stretches
from larder.llm.textbytes import Passages

STRING_BYTES = 200
SAMPLE_BYTES = 80


def samples(data: np.ndarray, at: np.ndarray, size: int, sample: int) -> Block:
    """For every string of ``size`` bytes the sample string inside it whose hash is smallest, the leftmost of equals."""
    starts = np.arange(len(data))
    starts = starts[starts + size <= np.repeat(at[1:], np.diff(at))]
    if not len(starts):
        return Block(data, at, *[np.zeros(0, np.int64)] * 4)
    places = np.arange(len(data) - sample + 1)
    order = Passages(data).names(places, places + sample) >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    width, step = size - sample + 1, 1
    while 2 * step <= width:
        order = np.minimum(order[:-step], order[step:])
        step *= 2
    if width > step:
        order = np.minimum(order[: len(order) - width + step], order[width - step :])
    mark = (order[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first, last = stretches(starts, mark)
    return Block(data, at, starts[first], starts[last], mark[first], mark[first] + sample)


def remove_repeated_strings(documents: DataFrame, size: int = STRING_BYTES, sample: int = SAMPLE_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256) without any byte of a string that occurs twice.

    Texts are UTF-8 bytes, and strings of ``size`` bytes never cross documents.
    All occurrences go, the first included.  ``kept`` is binary, as a cut may
    fall inside a character.  Null texts are empty.
    """

    def finish(block, data, at, repeated):
        gone = covered(repeated, size, len(data))
        edge = gone & ~np.concatenate([[False], gone[:-1]])
        begins = at[:-1][at[:-1] < at[1:]]
        edge[begins] = gone[begins]
        totals = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(edge)])
        raw = data[~gone].tobytes()
        left = at - totals[0][at]
        kept = [raw[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
        return [pa.array(kept, pa.binary()), pa.array(np.diff(at)), *(pa.array(np.diff(t[at]), pa.int64()) for t in totals),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept])]

    return repeated_windows(documents, size, lambda data, at: samples(data, at, size, sample), finish,
                            "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", keep_first=False)
