"""Nutrient changes on hand-made versions, and the law that each change begins where the last ended."""

from __future__ import annotations

import os
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.versions import nutrient_change_history
from larder.plans import jobs
from tests.rows import product, raw


def test_missing_values_are_passed_over(spark):
    rows = [product("1", 100, fat_100g="1"), product("1", 200), product("1", 300, fat_100g="junk"), product("1", 400, fat_100g="1.001"),
            product("1", 10**9, fat_100g="2", sugars_100g="5"), product("1", 10**9, fat_100g="2", sugars_100g="5"),
            product("1", None, fat_100g="9"), product("1", 10**9 + 1, fat_100g="400"), product("1", 2 * 10**9, fat_100g="1"),
            product("2", 5, fat_100g="7"), product(" ", 1, fat_100g="1"), product(" ", 2, fat_100g="2")]
    got = sorted(map(tuple, nutrient_change_history(raw(spark, rows)).collect()))
    assert got == [("1", "fat_100g", 10**9, Decimal("1.00"), Decimal("2.00")), ("1", "fat_100g", 2 * 10**9, Decimal("2.00"), Decimal("1.00"))]


def test_one_product_with_most_versions(spark):
    rng = random.Random(6)
    values = [rng.choice([None, "1", "2", "3"]) for _ in range(3000)]
    rows = [product("hot", 1_300_000_000 + 100_000 * i, salt_100g=v) for i, v in enumerate(values)]
    want, last = [], None
    for i, v in enumerate(values):
        if v and last and v != last:
            want.append((1_300_000_000 + 100_000 * i, Decimal(last), Decimal(v)))
        last = v or last
    rng.shuffle(rows)
    got = nutrient_change_history(raw(spark, rows)).select("changed_at", "old_value", "new_value").collect()
    assert sorted(map(tuple, got)) == want


def test_changes_form_chains(spark, data_root):
    changes = jobs.nutrient_change_history(spark, os.path.join(data_root, "odd"))
    before = F.lag("new_value").over(Window.partitionBy("code", "nutrient").orderBy("changed_at"))
    assert changes.withColumn("before", before).where("before <> old_value").isEmpty()
