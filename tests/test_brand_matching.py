"""Misspelt brands against a comparison of all names; every name is made up for the test."""

from __future__ import annotations

import itertools
import os
import unicodedata

from larder.operators.brand_matching import brand_merge_candidates
from larder.operators.joins import pairs_sharing
from larder.plans import jobs

NAMES = ["kelda", "keldas", "elda", "kelba", "kedla", "a", "b", "ab", "é", "x", "xy", "yx", "crème d'or", "creme dor", "creme d'or ", "日本茶", "日本", "本茶", "kelda's", "k elda", "ö", "öl", "olé", "aaaa", "aaa", "aaaaa", "´"]


def plain(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_candidates_equal_a_comparison_of_all_names(spark):
    brands = spark.createDataFrame(list(enumerate(NAMES)), "brand_sk long, brand_name string")
    products = spark.createDataFrame([(n,) for n in range(len(NAMES)) for _ in range(n % 3)] + [(None,)], "brand_sk long")
    want = {(a, b, NAMES.index(a) % 3, NAMES.index(b) % 3) for a, b in itertools.combinations(sorted(NAMES), 2) if near(plain(a), plain(b))}
    got = list(map(tuple, brand_merge_candidates(brands, products).collect()))
    assert len(got) == len(want) and set(got) == want
    assert ("kedla", "kelda", NAMES.index("kedla") % 3, 0) not in want  # two swapped letters are two changes


def test_candidates_of_the_stored_dump(spark, data_root):
    tables = os.path.join(data_root, "odd")
    star = jobs.label_star_of(spark, tables)
    names = sorted((r["brand_name"], plain(r["brand_name"])) for r in star.dim_brand.collect())
    want = {(a, b) for (a, x), (b, y) in itertools.combinations(names, 2) if abs(len(x) - len(y)) < 2 and near(x, y)}
    rows = jobs.brand_merge_candidates(spark, tables).collect()
    assert {(r["brand_a"], r["brand_b"]) for r in rows} == want and len(rows) == len(want) > 0
    assert all(r["products_a"] > 0 and r["products_b"] > 0 for r in rows)


def test_a_common_key_is_split(spark):
    rows = spark.createDataFrame([("hot", v) for v in range(40)] + [("cold", 1), ("cold", 2), ("alone", 3)], "key string, value long")
    got = sorted(map(tuple, pairs_sharing(rows, "key", "value", part_rows=6).collect()))
    assert got == sorted([*itertools.combinations(range(40), 2), (1, 2)])
