"""Spelling variants against a comparison of all words with all; the words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from larder.llm import spelling_variants
from larder.llm.spelling_variants import group_spellings

SCHEMA = "text string, word string, n int"


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words() -> Counter:
    rng = random.Random(3)
    words = Counter()
    for _ in range(150):
        word, n = "".join(rng.choices("abé", k=rng.randint(5, 11))), rng.choice([3, 8, 40])
        words[word] += n
        for _ in range(3):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "a", "zé"]) + word[at + 1 :]] += rng.randint(1, 9)
    # A chain: each is a misspelling of the next.
    for n, word in enumerate(["kettel", "kettle", "kettles", "kettless", "kettlesss"]):
        words[word] += 4 * 3**n
    return words


def documents(spark, words: Counter):
    tokens = [w.upper() if w.isascii() and n % 5 == 0 else w for w, count in words.items() for n in range(count)]
    random.Random(4).shuffle(tokens)
    texts = [None, "", "1234 -- !"] + [" 7,".join(tokens[i : i + 50]) for i in range(0, len(tokens), 50)]
    return spark.createDataFrame([(t, "x", 1) for t in texts], SCHEMA)


def test_groups_equal_a_comparison_of_all_words(spark):
    words = made_up_words()
    want = plain_groups({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})
    got = list(map(tuple, group_spellings(documents(spark, words)).collect()))
    assert len(got) == len(want) and set(got) == want


def test_common_halves_are_spread_over_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", 7)
    words = made_up_words()
    want = plain_groups({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})
    assert set(map(tuple, group_spellings(documents(spark, words)).collect())) == want


def test_no_words_no_groups(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert group_spellings(spark.createDataFrame([(None, "", 0), ("rare words here", "", 0)], SCHEMA)).isEmpty()
