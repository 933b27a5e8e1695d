"""Row rules and deduplication of silver."""

from __future__ import annotations

import math

import pytest

from larder.operators.cleaning import silver
from tests.rows import product, raw


def _by_code(df):
    return {r["code"]: r for r in df.collect()}


def test_leading_zeros_make_distinct_products(spark):
    out = _by_code(silver(raw(spark, [product("0001"), product("001")])))
    assert set(out) == {"0001", "001"}


def test_codes_without_value_are_dropped(spark):
    out = silver(raw(spark, [product(None), product(""), product(" "), product("7 ")]))
    assert [r["code"] for r in out.collect()] == ["7 "]


def test_name_preference_and_blank_names(spark):
    rows = [
        product("1", product_name_fr=" Lait ", product_name_en="Milk", product_name="x"),
        product("2", product_name_fr=None, product_name_en="Milk", product_name="x"),
        product("3", product_name_fr=" ", product_name_en="Milk", product_name="x"),
    ]
    out = _by_code(silver(raw(spark, rows)))
    assert [out[c]["product_name"] for c in "123"] == ["Lait", "Milk", ""]


def test_name_without_language_columns_is_cut_to_255(spark):
    df = raw(spark, [product("1", product_name="n" * 300)]).drop("product_name_fr", "product_name_en")
    assert silver(df).first()["product_name"] == "n" * 255


@pytest.mark.parametrize(
    "text, expected",
    [("-0.01", None), ("0", 0.0), ("100", 100.0), ("100.01", None), ("NaN", None), ("abc", None),
     ("1,5", None), ("< 0.5", None), ("", None), (" 12.5 ", 12.5),
     ("1e-05", 0.00001), ("2.5E1", 25.0), ("e5", None)],
)
def test_sugar_bounds_and_junk(spark, text, expected):
    assert silver(raw(spark, [product("1", sugars_100g=text)])).first()["sugars_100g"] == expected


def test_energy_bound_is_1000(spark):
    rows = [product(str(e), energy_kcal_100g=str(e)) for e in (900, 950, 1000, 1001)]
    out = _by_code(silver(raw(spark, rows)))
    assert [out[str(e)]["energy_kcal_100g"] for e in (900, 950, 1000, 1001)] == [900.0, 950.0, 1000.0, None]


def test_salt_imputation(spark):
    cases = [("1", "9", 1.0), (None, "0.4", 1.0), ("150", "2", 5.0), ("150", None, None),
             (None, "48", 120.0), (None, "-1", -2.5)]
    rows = [product(str(i), salt_100g=s, sodium_100g=n) for i, (s, n, _) in enumerate(cases)]
    out = _by_code(silver(raw(spark, rows)))
    for i, (_, _, want) in enumerate(cases):
        got = out[str(i)]["salt_100g"]
        assert (got is None and want is None) or math.isclose(got, want)


def test_latest_version_wins_and_null_time_loses(spark):
    rows = [product("1", 100, product_name="old"), product("1", 200, product_name="new"),
            product("1", None, product_name="none")]
    assert silver(raw(spark, rows)).first()["product_name"] == "new"


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ties_resolve_the_same_under_any_partitioning(spark, partitions):
    rows = [product("1", 100, product_name="b"), product("1", 100, product_name="a"),
            product("1", 100, product_name="a")]
    df = raw(spark, rows).repartition(partitions)
    out = silver(df).collect()
    assert len(out) == 1 and out[0]["product_name"] == "a"


def test_brand_and_category_are_normalised(spark):
    rows = [product("1", brands=" ACME ", main_category=" EN:Yogurts ", countries=" France, Spain ")]
    r = silver(raw(spark, rows)).first()
    assert (r["brand_name"], r["category_code"], r["countries_multi"]) == ("acme", "en:yogurts", "France, Spain")
