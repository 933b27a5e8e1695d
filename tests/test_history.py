"""Type 1 and Type 2 updates from a delta batch, and their idempotence."""

from __future__ import annotations

from larder.operators.cleaning import silver
from larder.operators.history import key_batch, product_history, product_upsert
from larder.operators.star import build_star
from tests.rows import product, raw


def _setup(spark):
    star = build_star(silver(raw(spark, [product("1"), product("2"), product("3")])))
    batch_rows = [product("1", 1800000000), product("2", 1800000000, product_name="renamed", brands="newco"),
                  product("4", 1800000000)]
    batch = key_batch(silver(raw(spark, batch_rows)), star.dim_brand, star.dim_category)
    return star, batch


def test_type1_upsert(spark):
    star, batch = _setup(spark)
    out = {r["code"]: r for r in product_upsert(star.dim_product, batch).collect()}
    assert len(out) == 4
    assert out["2"]["product_name"] == "renamed" and out["2"]["product_sk"] == 2
    assert out["4"]["product_sk"] == 4
    assert out["2"]["brand_sk"] == 2  # 'newco' was added after 'acme'
    again = product_upsert(product_upsert(star.dim_product, batch), batch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))


def test_type2_history(spark):
    star, batch = _setup(spark)
    out = product_history(star.dim_product, batch)
    rows = out.collect()
    assert len(rows) == 5
    assert sum(r["is_current"] for r in rows) == 4
    closed = [r for r in rows if not r["is_current"]]
    assert [r["code"] for r in closed] == ["2"]
    again = product_history(out, batch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
