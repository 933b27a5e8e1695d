"""Each check passes on a clean build and reports an injected violation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from larder.operators import views
from larder.operators.cleaning import silver
from larder.operators.quality import (
    check_healthy_flag,
    check_orphans,
    check_salt_ratio,
    check_steps_logged,
    check_unique_barcodes,
    check_volume,
)
from larder.operators.star import build_star
from tests.rows import product, raw


def _star(spark):
    return build_star(silver(raw(spark, [product("1", nutriscore_grade="a"), product("2", nutriscore_grade="b")])))


def test_orphans_and_duplicates(spark):
    star = _star(spark)
    assert check_orphans(star).first()["passed"]
    assert check_unique_barcodes(star.dim_product).count() == 0
    orphan = star.fact.limit(1).withColumn("product_sk", F.lit(999).cast("bigint"))
    broken = replace(star, fact=star.fact.unionByName(orphan), keyed_products=None)
    row = check_orphans(broken).first()
    assert (row["missing_product"], row["missing_time"], row["passed"]) == (1, 0, False)
    doubled = star.dim_product.unionByName(star.dim_product.limit(1))
    assert check_unique_barcodes(doubled).count() == 1


def test_view_checks(spark):
    star = _star(spark)
    kpi = views.all_kpi(star)
    assert check_volume(kpi, star.keyed_products).first()["passed"]
    assert check_healthy_flag(kpi).first()["passed"]
    bad = kpi.withColumn("is_healthy_score", F.lit(0))
    assert check_healthy_flag(bad).first()["violations"] == 1
    salty = kpi.withColumn("sodium_100g", F.lit(1).cast("decimal(10,2)")).withColumn(
        "salt_100g", F.lit(2.53).cast("decimal(10,2)")
    )
    assert check_salt_ratio(salty).first()["violations"] == 2


def test_steps_logged(spark):
    log = spark.createDataFrame([("1_SILVER_CLEANING",), ("1_SILVER_CLEANING",), ("other",)], "step_name string")
    got = {r["step_name"]: (r["logged"], r["times"]) for r in check_steps_logged(log).collect()}
    assert got["1_SILVER_CLEANING"] == (True, 2)
    assert got["7_FACT_NUTRITION"] == (False, 0)
    assert len(got) == 7
