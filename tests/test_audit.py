"""Each audit check fails on its own fault; a complete load passes all."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest

from larder.operators.audit import audit_star
from larder.operators.star import Star

CHECKS = ["fact_name", "fact_product", "fact_time", "product_brand", "product_category", "product_code", "product_fact", "time_fact"]


def test_every_row_counts_when_keys_repeat_or_are_missing(spark):
    facts = [(1, 10, '["missing_name"]'), (1, 10, "[]"), (2, None, None), (9, 11, "[]"), (None, 12, "[]")]
    products = [(1, "a", None, 5, None, True), (1, "a", "name", 6, 7, True), (2, None, "name", None, 8, True), (None, None, "name", 5, 7, True), (3, "b", "name", 5, 7, False)]
    star = Star(
        dim_time=spark.createDataFrame([(10,), (10,), (13,), (None,)], "time_sk int"),
        dim_brand=spark.createDataFrame([(5,), (5,), (None,)], "brand_sk bigint"),
        dim_category=spark.createDataFrame([(7,)], "category_sk bigint"),
        dim_country=None,
        dim_product=spark.createDataFrame(products, "product_sk bigint, code string, product_name string, brand_sk bigint, primary_category_sk bigint, is_current boolean"),
        fact=spark.createDataFrame(facts, "product_sk bigint, time_sk int, quality_issues_json string"),
    )
    assert {r["check_name"]: (r["checked"], r["violations"]) for r in audit_star(star).collect()} == {
        "fact_product": (5, 2), "fact_time": (4, 2), "product_fact": (5, 2), "time_fact": (4, 2),
        "product_brand": (4, 1), "product_category": (4, 1), "product_code": (4, 2), "fact_name": (3, 1),
    }
