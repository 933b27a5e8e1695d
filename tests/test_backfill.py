"""Product history from hand-made versions, and reading it as of a date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from larder.operators.backfill import brand_range_as_of, daily_versions, product_history_of, valid_on
from larder.operators.star import build_star
from larder.plans import jobs
from tests.rows import product, raw

DAY = 86400


def day(n: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(n)


def test_equal_days_merge_and_a_closing_day_belongs_to_the_new_version(spark):
    rows = [
        product("1", 10 * DAY), product("1", 10 * DAY + 5, product_name="late that day"), product("1", 11 * DAY, product_name="late that day", fat_100g="9"),
        product("1", 20 * DAY, product_name="late that day", brands="ÁCME"), product("1", 30 * DAY, product_name="late that day", brands="other"), product("1", None, product_name="undated"),
        product("2", None), product("2", None), product("3", 15 * DAY, brands=None),
    ]
    star = build_star(daily_versions(raw(spark, rows)), number_products=False)
    history = product_history_of(star.keyed_products)
    got = [tuple(r[c] for c in ("product_sk", "code", "product_name", "effective_from", "effective_to", "is_current")) for r in history.orderBy("product_sk").collect()]
    assert got == [
        (1, "1", "late that day", day(10), day(30), False), (2, "1", "late that day", day(30), None, True),
        (3, "2", "name 2", None, None, True), (4, "3", "name 3", day(15), None, True),
    ]
    dates = [day(9), day(10), day(29), day(30), day(30)]
    assert sorted((r["as_of"], r["product_sk"]) for r in valid_on(history, dates).collect()) == [(day(10), 1), (day(29), 1), (day(29), 4), (day(30), 2), (day(30), 4)]
    ranges = brand_range_as_of(history, star.dim_brand, dates)
    assert sorted(map(tuple, ranges.collect()), key=str) == sorted(
        [(day(10), "acme", 1), (day(29), "acme", 1), (day(29), None, 1), (day(30), "other", 1), (day(30), None, 1)], key=str)


def test_current_rows_are_those_of_silver(spark, data_root):
    tables = os.path.join(data_root, "odd")
    history = jobs.product_history_backfill(spark, tables).cache()
    both = jobs.feed(spark, tables).unionByName(jobs.read_raw(spark, tables, "product_batch"))
    columns = ["code", "product_name", "countries_multi"]
    current, silver = history.where("is_current").select(columns), jobs.silver(both).select(columns)
    assert current.exceptAll(silver).isEmpty() and silver.exceptAll(current).isEmpty()
    seen = valid_on(history, [dt.date(2020, 12, 31), dt.date(2024, 2, 29)])
    assert seen.groupBy("as_of", "code").count().where("count > 1").isEmpty()
    started = history.groupBy("code").agg(F.min("effective_from").alias("first")).where(F.col("first") <= dt.date(2024, 2, 29)).count()
    assert seen.where(F.col("as_of") == dt.date(2024, 2, 29)).count() == started
