"""Byte-pair tokens: texts to token numbers and back, by an index of where each pair occurs.

A task splits a block of texts into pieces, keeps each different piece once, and
maps every mergeable pair to all places where it occurs in them.  Pairs are then
merged in the order of their rank, each at all its places at once; a merge puts
the new pairs around it into the index.  As a merge only makes pairs of a later
rank, one pass over the ranks is enough, however long a text is.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.repeats import ranges
from larder.llm.textbytes import Passages, text_blocks

BLOCK_BYTES = 2 << 20
"""Texts are encoded in blocks of about this size; a longer text is its own block."""
DECODED_ROWS = 500
"""Rows decoded at once."""

SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
"""Unicode's white space."""
SPACE, LETTER, NUMBER, OTHER = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
"""What makes a piece of its own after an apostrophe."""
READER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class Tokenizer(NamedTuple):
    """A byte-level vocabulary as arrays that travel with the tasks."""

    left: np.ndarray  # by rank: the pair's tokens and the token that replaces them
    right: np.ndarray
    made: np.ndarray
    pairs: np.ndarray  # sorted pair numbers, and the rank of each
    ranks: np.ndarray
    of_byte: np.ndarray  # the token of each single byte
    data: np.ndarray  # the bytes of all tokens, and where each begins
    begins: np.ndarray
    special: dict[bytes, int]  # strings that are always one token
    runs: np.ndarray  # code points where the kind of character changes, and the kinds
    kinds: np.ndarray


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def kind_of(point: int) -> int:
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(point))[0], OTHER)


def character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Where in the code points the kind changes, and the kind from there on."""
    spaces = set(SPACES)
    runs = [(next(run), kind) for kind, run in groupby(range(0x110000), lambda p: SPACE if p in spaces else kind_of(p))]
    return np.array([r[0] for r in runs]), np.array([r[1] for r in runs], np.uint8)


def read_tokenizer(path: str) -> Tokenizer:
    """A byte-level byte-pair vocabulary from a tokenizer file; ValueError if the file asks for anything else."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, reader = spec["model"], spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or spec["normalizer"] or any(reader.get(k) != v for k, v in READER.items()) or model.get("ignore_merges"):
        raise ValueError(f"{path} isn't a plain byte-level byte-pair vocabulary")
    letters, vocabulary = byte_letters(), model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, made = (np.array([vocabulary[t] for t in column], np.int32) for column in zip(*((a, b, a + b) for a, b in merges), strict=True))
    pairs = left.astype(np.int64) << 32 | right
    ranks = np.argsort(pairs)
    special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}

    def content(token: str) -> bytes:
        return bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

    tokens = {n: content(t) for t, n in vocabulary.items()} | {t["id"]: content(t["content"]) for t in spec["added_tokens"]}
    texts = [tokens.get(n, b"") for n in range(max(tokens) + 1)]
    of_byte = np.zeros(256, np.int32)
    of_byte[list(letters.values())] = [vocabulary[c] for c in letters]
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return Tokenizer(left, right, made, pairs[ranks], ranks.astype(np.int32), of_byte, np.frombuffer(b"".join(texts), np.uint8), begins, special, *character_kinds())


def piece_begins(points: np.ndarray, parts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin: words, numbers and signs, each with one space before it, and other white space.

    ``parts`` are the places where texts begin; no piece crosses them.
    """
    size = len(points)
    kind, edge, begin = kinds[points], np.zeros(size + 3, bool), np.zeros(size + 3, bool)
    edge[parts] = True
    edge[size:] = True
    begin[1:size] = kind[1:] != kind[:-1]
    begin |= edge
    # The last white space before a word begins a piece, and a plain space belongs to the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:size])
    begin[last] = True
    begin[last[points[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((points == ord("'")) & begin[:size])
    after = np.concatenate([points, np.zeros(3, points.dtype)])
    for ending in ENDINGS:
        found = quotes
        for step, letter in enumerate(ending, 1):
            found = found[(after[found + step] == ord(letter)) & ~edge[found + step]]
        begin[found + 1] = False
        begin[found + 1 + len(ending)] = True
    return np.flatnonzero(begin[:size])


def special_places(data: np.ndarray, at: np.ndarray, special: dict[bytes, int]) -> list[tuple[int, int]]:
    """Begin and end of every string that is always one token, longest first at one place; none crosses texts."""
    raw = data.tobytes()
    if not any(s in raw for s in special):
        return []
    pattern = re.compile(b"|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)))
    return [m.span() for a, b in zip(at[:-1].tolist(), at[1:].tolist()) for m in pattern.finditer(raw, a, b)]


def merge_pairs(data: np.ndarray, begins: np.ndarray, fixed: np.ndarray, t: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces one after the other, and the number of tokens of each piece.

    ``fixed`` has a token for each piece that is always one token, else -1.
    """
    size = len(data)
    token = np.append(t.of_byte[data], -1)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    after[np.append(begins[1:], size) - 1] = size
    before[begins] = size
    for piece in np.flatnonzero(fixed >= 0).tolist():
        begin, end = begins[piece], begins[piece + 1] if piece + 1 < len(begins) else size
        token[begin:end], token[begin], after[begin] = -1, fixed[piece], size

    places: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def note(where: np.ndarray) -> None:
        """Put the pairs that begin at these places into the index."""
        pair = token[where].astype(np.int64) << 32 | token[after[where]]
        found = np.searchsorted(t.pairs, pair)
        found[found == len(t.pairs)] = 0
        known = t.pairs[found] == pair
        rank, where = t.ranks[found[known]], where[known]
        if not len(rank):
            return
        order = np.argsort(rank, kind="stable")
        rank, where = rank[order], where[order]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            number = int(rank[a])
            if number not in places:
                heappush(active, number)
            places[number].append(where[a:b])

    note(np.flatnonzero((token[:-1] >= 0) & (token[after[:-1]] >= 0)))
    while active:
        rank = heappop(active)
        where, new = np.concatenate(places.pop(rank)), t.made[rank]
        where = where[(token[where] == t.left[rank]) & (token[after[where]] == t.right[rank])]
        if t.left[rank] == t.right[rank] and len(where) > 1:
            # In a run of equal tokens every second pair is merged, from the left.
            where.sort()
            fresh = np.append(True, after[where[:-1]] != where[1:])
            number = np.arange(len(where))
            where = where[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
        gone = after[where]
        beyond = after[gone]
        token[where], token[gone] = new, -1
        after[where], before[beyond] = beyond, where
        left = before[where]
        # A new token's left neighbour that is new itself has noted the pair already.
        note(np.concatenate([where[token[beyond] >= 0], left[(token[left] >= 0) & (token[left] != new)]]))
    alive = token[:-1] >= 0
    return token[:-1][alive], np.add.reduceat(alive, begins, dtype=np.int64) if len(begins) else np.zeros(0, np.int64)


def encode_block(data: np.ndarray, at: np.ndarray, t: Tokenizer, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts one after the other, and where each text's tokens begin."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    special = special_places(data, at, t.special)
    parts = np.concatenate([at[at < len(data)], *(np.array(s)[np.array(s) < len(data)] for s in special)]).astype(np.int64)
    first = letters[piece_begins(points, np.searchsorted(letters, parts), kinds)]
    if special:
        inside = np.concatenate([np.arange(a + 1, b) for a, b in special])
        first = first[~np.isin(first, inside)]
    end = np.append(first[1:], len(data))

    # Each different piece once; a piece whose name collides with another one's stands for itself.
    _, one, same = np.unique(Passages(data).names(first, end), return_index=True, return_inverse=True)
    shift = first[one][same] - first
    alike = data[np.arange(len(data)) + np.repeat(shift, end - first)] if len(one) < len(first) else data
    wrong = np.logical_or.reduceat(alike != data, first) | ((end - first)[one][same] != end - first)
    if wrong.any():
        same[wrong] = len(one) + np.arange(wrong.sum())
        one = np.concatenate([one, np.flatnonzero(wrong)])
    lengths = (end - first)[one]
    fixed = np.full(len(one), -1)
    for a, b in special:
        fixed[same[np.searchsorted(first, a)]] = t.special[data[a:b].tobytes()]
    tokens, counts = merge_pairs(data[ranges(first[one], end[one])], np.cumsum(lengths) - lengths, fixed, t)
    begins = np.cumsum(counts) - counts
    out = tokens[ranges(begins[same], (begins + counts)[same])]
    totals = np.concatenate([[0], np.cumsum(counts[same])])
    return out, totals[np.searchsorted(first, at)]


def encode_texts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The documents with ``ids``, the tokens of ``text`` as unsigned 32-bit little-endian numbers, and ``n_tokens``.

    Strings that the vocabulary lists as special are one token.  A null or empty
    text has no tokens.  Other columns stay; columns of the two names are
    replaced.  Rows that repeat are encoded each.
    """
    kept = documents.drop("ids", "n_tokens")
    schema = kept.withColumns({"ids": F.lit(b""), "n_tokens": F.lit(0).cast("bigint")}).schema

    def encode(batches):
        kinds = np.repeat(tokenizer.kinds, np.diff(np.append(tokenizer.runs, 0x110000)))
        for batch in batches:
            for row, end, data, at in text_blocks(batch["text"], BLOCK_BYTES):
                tokens, begins = encode_block(data, at, tokenizer, kinds)
                ids = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer((begins * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])
                columns = [c.slice(row, end - row) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, ids, pa.array(np.diff(begins))], names=schema.names)

    return kept.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The rows with ``decoded``, the text that ``ids`` stand for.

    Bytes that aren't UTF-8 become replacement characters.  Null ids give an
    empty text, numbers outside the vocabulary nothing.  Other columns stay; a
    column named ``decoded`` is replaced.
    """
    kept = encoded.drop("decoded")
    schema = kept.withColumn("decoded", F.lit("")).schema

    def decode(batches):
        limit = len(tokenizer.begins) - 1
        for part in (batch.slice(row, DECODED_ROWS) for batch in batches for row in range(0, batch.num_rows, DECODED_ROWS)):
            texts = []
            for ids in part["ids"]:
                ids = np.frombuffer(ids.as_buffer() or b"", "<u4")
                ids = ids[ids < limit]
                texts.append(tokenizer.data[ranges(tokenizer.begins[ids], tokenizer.begins[ids + 1])].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(decode, schema)
