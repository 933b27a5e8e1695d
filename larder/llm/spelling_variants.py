"""Words that are probably one word typed differently, found with suffix-rank indexes.

Two words one letter apart agree in the first or in the second half of either.
Words are dealt out by their halves; a task sorts all suffixes of its words and
looks up each word from one end: that half must match, and beyond it one letter
may be missing, added or different.  An index of the words reads them from the
end, one of the reversed words from the beginning.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.repeats import ranges
from larder.llm.scratch import Scratch

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
LEAST_RATIO = 2
"""A word's form occurs at least this many times as often as the word."""
INDEX_WORDS = 20_000
"""Words in one index, on average; more words with a common half are spread over several."""


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of all texts: runs of letters up to U+00FF, with A-Z in lower case.  Null texts have none."""

    def count(batches):
        for batch in batches:
            counts = Counter()
            # One text at a time, so that a batch of long texts isn't in memory twice.
            for text in batch["text"]:
                # Lower case of bytes touches A-Z alone.
                counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """All suffixes of "|word|word|...|" in order; a search reads its pattern from the end and narrows a range of ranks."""

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(points, return_inverse=True)
        self.size = len(text)
        order, step = text.astype(np.int64), 1
        while True:
            # Suffixes are ordered by their first letters, then by twice as many at each turn.
            names, order = np.unique(order * (self.size + 1) + np.append(order[step:], np.full(min(step, self.size), -1)) + 1, return_inverse=True)
            if len(names) == self.size:
                break
            step *= 2
        self.places = np.empty(self.size, np.int64)
        self.places[order] = np.arange(self.size)
        self.word = np.cumsum(text == 0) - 1
        self.before = text[self.places - 1]
        order = np.argsort(self.before, kind="stable")
        self.steps = self.before[order].astype(np.int64) * self.size + order
        self.firsts = np.searchsorted(np.sort(text), np.arange(len(self.letters)))
        self.longer = np.empty(self.size, np.int64)
        self.longer[order] = np.arange(self.size)

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Numbers of letters; letters that no word has get the next free number, which matches nothing."""
        found = np.searchsorted(self.letters, points)
        found[found == len(self.letters)] = 0
        return np.where(self.letters[found] == points, found, len(self.letters))

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with ``letter`` followed by one from the given ranks."""
        shift = letter * self.size
        return np.searchsorted(self.steps, shift + low), np.searchsorted(self.steps, shift + high)

    def one_apart(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) that differ by one letter before the last ``exact`` letters."""
        lengths = np.array([len(w) for w in words])
        begins = np.cumsum(lengths) - lengths
        letters = self.codes(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
        # Ranges of ranks: word, letters left to read, low, high; before the error, and after it.
        low, high = self.step(np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), self.size))
        right = np.array([np.arange(len(words)), lengths, low, high])
        found, wrong = [], np.zeros((4, 0), np.int64)
        while right.shape[1] or wrong.shape[1]:
            word, left, low, high = wrong[:, wrong[1] == 0]
            low, high = self.step(np.zeros(len(low), np.int64), low, high)
            found.append(np.array([word[low < high], self.word[self.places[low[low < high]]]]))

            # The error: a letter of the word is skipped, or some letter of the index is read beside it or in its place.
            word, left, low, high = may = right[:, right[1] <= (lengths - exact)[right[0]]]
            added = self.extended(may)
            letter = self.letter_at(added[2])
            instead = added[1] > 0
            instead[instead] = letters[begins[added[0, instead]] + added[1, instead] - 1] != letter[instead]
            shorter = np.array([[0], [1], [0], [0]])
            erring = [added, added[:, instead] - shorter, may[:, left > 0] - shorter]
            right, wrong = (self.read_own(x, letters, begins) for x in (right, wrong))
            wrong = np.concatenate([wrong, *erring], axis=1)
        return tuple(np.concatenate(found, axis=1))

    def letter_at(self, rank: np.ndarray) -> np.ndarray:
        """First letter of the suffix with this rank."""
        return np.searchsorted(self.firsts, rank, "right") - 1

    def extended(self, states: np.ndarray) -> np.ndarray:
        """The states with any one letter read that the index has there, word ends apart.

        A range with few suffixes is followed suffix by suffix, a wide one letter by letter.
        """
        wide = states[3] - states[2] > len(self.letters)
        word, left, low, high = states[:, ~wide]
        rank = ranges(low, high)
        one = np.array([np.repeat(word, high - low), np.repeat(left, high - low), self.longer[rank], self.longer[rank] + 1])[:, self.before[rank] > 0]
        every = np.arange(1, len(self.letters))
        word, left, low, high = np.repeat(states[:, wide], len(every), axis=1)
        low, high = self.step(np.tile(every, wide.sum()), low, high)
        return np.concatenate([one, np.array([word, left, low, high])[:, low < high]], axis=1)

    def read_own(self, states: np.ndarray, letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The states with the word's next letter read, where the index has it."""
        word, left, low, high = states[:, states[1] > 0]
        letter = letters[begins[word] + left - 1]
        single = high - low == 1
        same = self.before[low[single]] == letter[single]
        alone = self.longer[low[single][same]]
        one = np.array([word[single][same], left[single][same] - 1, alone, alone + 1])
        word, left, low, high = word[~single], left[~single] - 1, *self.step(letter[~single], low[~single], high[~single])
        return np.concatenate([one, np.array([word, left, low, high])[:, low < high]], axis=1)


def halves(word: str) -> F.Column:
    """The halves by which a word is dealt out: its own, and those of the words one letter longer or shorter.

    A word looks for others under its own two halves.
    """
    size = F.length(word)
    front, back = F.floor(size / 2), F.ceil(size / 2)
    other = F.when(size % 2 == 0, 1).otherwise(0)

    def half(back_end: bool, length, asks: bool):
        text = F.substring(F.col(word), size - length + 1, length) if back_end else F.substring(F.col(word), F.lit(1), length)
        return F.struct(F.lit(back_end).alias("back"), text.alias("half"), F.lit(asks).alias("asks"))

    # Half of a neighbour's length, rounded as its own half is.
    return F.array(half(True, back, True), half(True, back + 2 * other - 1, False), half(False, front, True), half(False, front + 1 - 2 * other, False))


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words that are one inserted, deleted or replaced letter apart, in both directions."""
    dealt = scratch.write(words.select("word", "n", F.explode(halves("word")).alias("h")).select("word", "n", "h.*"))
    indexes = max(1, dealt.count() // INDEX_WORDS)
    large = dealt.groupBy("back", "half").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    rows = dealt.join(large, ["back", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # Words of a common half are dealt into parts; every part's questions meet every part's index.
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
    parts = F.sequence(F.lit(0), F.col("parts") - 1).cast("array<bigint>")
    listed, asking = (F.transform(parts, lambda p: F.struct(*(x.alias(n) for x, n in zip(pair(p), ("part", "asked")))))
                      for pair in (lambda p: (F.col("own"), p), lambda p: (p, F.col("own"))))
    rows = rows.withColumn("at", F.explode(F.array_distinct(F.concat(listed, asking)))).select("*", "at.*")
    rows = rows.withColumns({"listed": F.col("part") == F.col("own"), "asks": F.col("asks") & (F.col("asked") == F.col("own"))}).where("listed or asks")
    rows = rows.withColumn("index", F.pmod(F.xxhash64("half"), F.lit(indexes)))

    def search(group: pa.Table) -> pa.Table:
        back = group["back"][0].as_py()
        words, counts = group["word"].to_pylist(), group["n"].to_numpy()
        turned = words if back else [w[::-1] for w in words]
        listed, asking = (np.flatnonzero(group[c].to_numpy()) for c in ("listed", "asks"))
        _, first = np.unique(np.array(words)[listed], return_index=True)
        listed = listed[first]
        if not len(listed) or not len(asking):
            return pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        lengths = np.array([len(words[i]) for i in asking])
        one, other = SuffixRanks([turned[i] for i in listed]).one_apart([turned[i] for i in asking], lengths - lengths // 2 if back else lengths // 2)
        one, other = asking[one], listed[other]
        pairs = np.unique(one * len(words) + other)
        one, other = pairs // len(words), pairs % len(words)
        names = group["word"].combine_chunks()
        return pa.table({"word": names.take(pa.array(one)), "n": counts[one], "near": names.take(pa.array(other)), "near_n": counts[other]})

    found = rows.groupBy("index", "back", "part", "asked").applyInArrow(search, "word string, n bigint, near string, near_n bigint")
    return found.where("word <> near").distinct()


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): the end of each word's chain of forms; every turn doubles the steps taken."""
    roots = scratch.write(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = scratch.write(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        scratch.drop(roots)
        roots = longer
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def group_spellings(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Every frequent word of the texts with the more frequent word that it is probably a misspelling of.

    Words have at least ``least_letters`` letters and ``least_count``
    occurrences.  Columns: ``word``; ``form``, the most frequent word one letter
    away (the smallest of equals) if it occurs ``least_ratio`` times as often,
    else null; ``root``, the end of the chain of forms, the word itself if it has
    no form; ``n``, its occurrences; ``n_near``, how many words are one letter
    away; ``form_n``, the form's occurrences.

    Null and empty texts have no words, and repeated rows count each.  An empty
    table gives no rows.  Only the column ``text`` is read.
    """
    scratch = Scratch(documents.sparkSession)
    words = scratch.write(count_words(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, scratch).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= least_ratio * F.col("n")
    joined = scratch.write(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")))
    roots = last_forms(joined.where("form is not null"), scratch)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
