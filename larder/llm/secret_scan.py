"""Credentials in texts, found through a trigram index instead of running every rule on every text.

Each rule's pattern implies which three-letter sequences a matching text must
hold; that is a Boolean query over trigrams.  Every task indexes its block of
texts (trigram -> texts that hold it), answers each rule's query by uniting and
intersecting postings, and runs the pattern only on the texts that remain.  A
rule without mandatory trigrams runs on all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from re import _constants as op, _parser as parser

from larder.llm.textbytes import LOWER, text_blocks


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans; those shorter than ``least`` in ``group`` are dropped, without another try."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Without the look behind, a long run of such letters would be read again from each "eyJ" in it.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)
MOST_STRINGS = 64
"""Alternatives that one stretch of a pattern may spell out before it counts as unknown."""


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """What any match must hold, in lower case: for each set of strings, every trigram of at least one of them.

    Reads the pattern from left to right, keeping the fixed texts that the
    current stretch can spell; anything open-ended ends the stretch.
    """
    needs: list[frozenset[str]] = []

    def end(texts: set[str]) -> set[str]:
        if texts != {""} and all(len(t) >= 3 for t in texts):
            needs.append(frozenset(texts))
        return {""}

    def spelt(items) -> set[str] | None:
        """All texts that ``items`` match, or None if they are open-ended or too many."""
        texts = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                more = spelt(value[3])
            elif kind is op.BRANCH:
                parts = [spelt(x) for x in value[1]]
                more = None if None in parts else set().union(*parts)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] != op.MAXREPEAT and value[1] <= 4:
                once = spelt(value[2])
                more = once and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(sorted(once), repeat=n)}
            else:
                more = None
            if not more or len(texts) * len(more) > MOST_STRINGS:
                return None
            texts = {a + b for a, b in product(texts, more)}
        return texts

    def walk(items) -> None:
        texts = {""}
        for item in items:
            more = spelt([item])
            if more is not None and len(texts) * len(more) <= MOST_STRINGS:
                texts = {a + b for a, b in product(texts, more)}
                continue
            texts = end(texts)
            kind, value = item
            if more is not None:
                texts = more
            elif kind is op.SUBPATTERN:
                walk(value[3])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                walk(value[2])
        end(texts)

    walk(parser.parse(pattern))
    return needs


def trigrams(text: str) -> list[int]:
    data = text.encode()
    return [data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)]


def postings(data: np.ndarray, at: np.ndarray, numbers: np.ndarray, count: int) -> list[np.ndarray]:
    """For each trigram of interest, which of the block's texts hold it.

    ``numbers`` gives the trigrams of interest a number from 1 and all others 0.
    """
    held = np.zeros((count + 1, len(at) - 1), bool)
    if len(data) >= 3:
        low = LOWER[data].astype(np.uint32)
        found = numbers[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
        places = np.flatnonzero(found)
        text = np.searchsorted(at, places, "right") - 1
        inside = places + 3 <= at[text + 1]
        held[found[places[inside]], text[inside]] = True
    return list(held)


def find_spans(text: str, rule: Rule, compiled: re.Pattern) -> list[tuple[int, int]]:
    return [m.span() for m in compiled.finditer(text) if len(m[rule.group]) >= rule.least]


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The documents with ``secrets``: array of (kind, start, end) by start, then in the order of the rules.

    Positions count code points and ends are exclusive.  Null and empty texts
    have an empty array.  Other columns stay; a column named ``secrets`` is
    replaced.  A rule's matches never overlap each other; those of different
    rules may.
    """
    kept = documents.drop("secrets")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*kept.schema.fields, T.StructField("secrets", T.ArrayType(span))])
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = sorted({g for q in queries for texts in q for t in texts for g in trigrams(t)})

    def scan(batches):
        numbers = np.zeros(1 << 24, np.uint8 if len(wanted) < 255 else np.uint16)
        numbers[wanted] = np.arange(1, len(wanted) + 1)
        number = dict(zip(wanted, range(1, len(wanted) + 1), strict=True))
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, found = batch["text"], []
            for first, end, data, at in text_blocks(texts):
                held = postings(data, at, numbers, len(wanted))
                rows = [[] for _ in range(end - first)]
                for n, query in enumerate(queries):
                    fits = np.ones(end - first, bool)
                    for strings in query:
                        fits &= np.any([np.all([held[number[g]] for g in trigrams(t)], axis=0) for t in sorted(strings)], axis=0)
                    for row in np.flatnonzero(fits):
                        text = texts[first + int(row)].as_py()
                        if text:
                            rows[row] += [(s, n, e) for s, e in find_spans(text, rules[n], compiled[n])]
                found += [[{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in sorted(row)] for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow)], names=[*batch.schema.names, "secrets"])

    return kept.mapInArrow(scan, schema)
