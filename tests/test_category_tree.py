"""The category hierarchy on hand-made names."""

from __future__ import annotations

from larder.operators.category_tree import category_hierarchy, with_parents
from larder.schemas import DIM_CATEGORY_SCHEMA


def test_categories_lie_under_the_endings_of_their_names(spark):
    codes = ["en:organic-dark-chocolates", "en:dark-chocolates", "en:chocolates", "fr:chocolates", "chocolates", "milk-chocolates", "en:a:b-chocolates", "", "en:", "en:x-", "late-s"]
    members = spark.createDataFrame([(i, c, c, None) for i, c in enumerate(codes)], DIM_CATEGORY_SCHEMA)
    products = spark.createDataFrame([(k,) for k in [0, 0, 0, 1, 2, 2, 5, 6, 9, None]], "primary_category_sk long")
    found = category_hierarchy(members, products)
    got = {r["category_code"]: (r["parent_category_sk"], r["level"], r["own_products"], r["products"]) for r in found.collect()}
    assert got == {
        "en:organic-dark-chocolates": (1, 2, 3, 3), "en:dark-chocolates": (2, 1, 1, 4), "en:chocolates": (None, 0, 2, 7),
        "fr:chocolates": (None, 0, 0, 0), "chocolates": (None, 0, 0, 1), "milk-chocolates": (4, 1, 1, 1), "en:a:b-chocolates": (2, 1, 1, 1),
        "": (None, 0, 0, 0), "en:": (None, 0, 0, 1), "en:x-": (8, 1, 1, 1), "late-s": (None, 0, 0, 0),
    }
    assert sum(n for parent, _, _, n in got.values() if parent is None) == 9
    parents = {r["category_sk"]: r["parent_category_sk"] for r in with_parents(members, found).collect()}
    assert parents[0] == 1 and parents[2] is None and len(parents) == len(codes)
