"""Weekly completeness of the catalogue on hand-made versions."""

from __future__ import annotations

from larder.operators.catalogue import weekly_completeness
from tests.rows import product, raw

WEEK = 7 * 86400
MONDAY = 1_609_718_400  # 2021-01-04


def test_products_count_as_they_stood(spark):
    rows = [product("1", MONDAY - 1), product("1", MONDAY + 5, nutriscore_grade="a"), product("1", MONDAY + 5, nutriscore_grade="a"),
            product("2", MONDAY, brands=None), product("3", MONDAY + 3 * WEEK, brands=None, product_name=None), product("4", None), product(" ", 1)]
    got = sorted(map(tuple, weekly_completeness(raw(spark, rows)).collect()))
    assert got == [("2020-W53", 1, 70.0), ("2021-W01", 2, 70.0), ("2021-W04", 3, 46.67)]
