"""Dimensions, keys, fact rounding and the two views."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import views
from larder.operators.cleaning import silver
from larder.operators.keys import number_rows
from larder.operators.star import build_star
from tests.rows import product, raw


def _star(spark, rows):
    return build_star(silver(raw(spark, rows)))


def test_brand_members_fold_case_and_accents(spark):
    brands = ["Acme", " ACME ", "acmé", "Acme, Other", " ", None]
    star = _star(spark, [product(str(i), brands=b) for i, b in enumerate(brands)])
    assert sorted(r["brand_name"] for r in star.dim_brand.collect()) == ["acme", "acme, other"]
    assert sorted(r["brand_sk"] for r in star.dim_brand.collect()) == [1, 2]


def test_country_members_and_label_lookup(spark):
    from larder.operators.quality import check_country_label

    star = _star(spark, [product("1", countries="Haïti, France"), product("2", countries="HAITI"),
                         product("3", countries=",Spain")])
    assert [r["country_code"] for r in star.dim_country.collect()] == ["haiti"]
    found = check_country_label(star.dim_country, "haïti").collect()
    assert [r["country_code"] for r in found] == ["haiti"]


def test_iso_week_calendar(spark):
    days = [dt.datetime(2021, 1, 3, 12, tzinfo=dt.timezone.utc), dt.datetime(2024, 12, 30, 1, tzinfo=dt.timezone.utc)]
    star = _star(spark, [product(str(i), int(d.timestamp())) for i, d in enumerate(days)])
    got = sorted((r["time_sk"], r["year"], r["week"], r["iso_week"]) for r in star.dim_time.collect())
    assert got == [(20210103, 2021, 53, "2020-W53"), (20241230, 2024, 1, "2025-W01")]


def test_fact_rounds_half_up_and_nulls_overflow(spark):
    star = _star(spark, [product("1", sodium_100g="1.005"), product("2", sodium_100g="1000000000")])
    got = {r["product_sk"]: r["sodium_100g"] for r in star.fact.collect()}
    assert got == {1: Decimal("1.01"), 2: None}


def test_completeness_weights(spark):
    cases = [
        dict(product_name=None, brands=None, nutriscore_grade=None),
        dict(product_name=None, brands="b", nutriscore_grade=None),
        dict(product_name="n", brands=None, nutriscore_grade=None),
        dict(product_name=None, brands="b", nutriscore_grade="a"),
        dict(product_name="n", brands="b", nutriscore_grade=None),
        dict(product_name="n", brands="b", nutriscore_grade="a"),
    ]
    star = _star(spark, [product(str(i), **c) for i, c in enumerate(cases)])
    got = [r["completeness_score"] for r in star.fact.orderBy("product_sk").collect()]
    assert got == [Decimal(x) for x in ("0.00", "0.30", "0.40", "0.60", "0.70", "1.00")]


def test_quality_issues_use_rounded_values(spark):
    star = _star(spark, [product("1", salt_100g="25"), product("2", salt_100g="25.004"),
                         product("3", salt_100g="25.01", product_name=None, nutriscore_grade=None)])
    got = {r["product_sk"]: r["quality_issues_json"] for r in star.fact.collect()}
    assert got[1] == '["missing_nutriscore"]'
    assert got[2] == '["missing_nutriscore"]'
    assert got[3] == '["missing_name","missing_nutriscore","high_salt"]'


def test_views_drop_products_without_brand_or_time(spark):
    star = _star(spark, [product("1", brands=None), product("2", None), product("3", main_category=None)])
    assert star.fact.count() == 3
    kpi = views.all_kpi(star).collect()
    assert [r["barcode"] for r in kpi] == ["3"]
    assert kpi[0]["category"] is None and kpi[0]["country"] is None
    assert views.reporting_kpi(star).count() == 1


def test_group_sizes_count_null_categories_together(spark):
    star = _star(spark, [product("1", main_category=None), product("2", main_category=None),
                         product("3", main_category="en:x", brands="other")])
    got = {r["barcode"]: (r["total_brand_products"], r["total_category_products"]) for r in views.all_kpi(star).collect()}
    assert got == {"1": (2, 2), "2": (2, 2), "3": (1, 1)}


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k")).repartition(13)
    numbered = number_rows(df, [F.col("k")], "n", num_partitions=9).collect()
    ordered = sorted(numbered, key=lambda r: r["k"])
    assert [r["n"] for r in ordered] == list(range(1, 5001))


def test_number_rows_stays_dense_when_ranges_are_merged(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).cast("string").alias("k")).repartition(5)
        numbered = number_rows(df, [F.col("k")], "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(numbered, key=lambda r: r["k"])
    assert [r["n"] for r in ordered] == list(range(1, 3001))


def test_numbered_rows_are_read_by_column(spark):
    df = spark.createDataFrame([(k, "x" * k) for k in range(50)], "k int, wide string")
    narrow = number_rows(df, [F.col("k")], "n").select("k", "n")
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "wide" not in scan
    assert sorted((r.k, r.n) for r in narrow.collect()) == [(k, k + 1) for k in range(50)]
