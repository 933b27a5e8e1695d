"""Reports, rankings and the run log on small hand-built views."""

from __future__ import annotations

import datetime as dt

from larder.operators import reports


def _kpi(spark, rows):
    return spark.createDataFrame(
        rows, "brand_name string, country string, year int, nutriscore_grade string, is_healthy_score int, total_brand_products bigint"
    )


def test_ab_share_needs_more_than_five_products_and_rounds_half_up(spark):
    rows = []
    for brand, good, total in (("five", 5, 5), ("six", 4, 6), ("big", 23, 160)):
        rows += [(brand, "x", 2020, "a" if i < good else None, 1 if i < good else 0, total) for i in range(total)]
    got = {r["brand_name"]: r["proportion_A_B"] for r in reports.top_brands_ab_share(_kpi(spark, rows)).collect()}
    assert got == {"six": 66.67, "big": 14.38}


def test_brand_totals_sum_the_unfiltered_brand_size(spark):
    rows = [("b", "france", 2020, "a", 1, 3), ("b", "france", 2020, "a", 1, 3), ("b", "spain", 2020, "a", 1, 3)]
    kpi = _kpi(spark, rows)
    selection = spark.createDataFrame(
        [("s", "country", "FRANCE"), ("s", "country", None), ("s", "country", "FRANCE")],
        "selection string, field string, member string",
    )
    assert reports.brand_totals(kpi).first()["total"] == 9
    assert reports.brand_totals(reports.dashboard_slice(kpi, selection, "s")).first()["total"] == 6


def test_competition_rank(spark):
    totals = spark.createDataFrame([("a", 9), ("b", 4), ("c", 4), ("d", 1)], "brand_name string, total bigint")
    got = {r["brand_name"]: r["rank"] for r in reports.brand_rank(totals).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}
