"""Links between products and countries on hand-made rows."""

from __future__ import annotations

import os
import tempfile

from larder.operators.countries import product_country_bridge
from larder.plans import jobs

LABELS = [("Germany", "DE", "Allemagne"), (" allemagne ", "DE", "Allemagne (RFA)"), ("en:germany", "DE", None), ("France", "FR", "France"), ("France", "FR", "France"),
          ("Guyane", "GF", None), ("guyane", "FR", "France"), ("World", None, "Monde"), (None, "XX", "Rien"), ("Haïti", "HT", "Haïti")]
PRODUCTS = [(1, "a", "Allemagne, en:Germany,GERMANY"), (2, "b", ",France"), (3, "c", "HAITI,Nowhere, World"), (4, "d", None), (5, "e", "guyane"), (6, "f", "nowhere,nowhere, Nowhere"), (7, "g", "")]


def test_spellings_meet_in_one_code(spark):
    labels = spark.createDataFrame(LABELS, "label string, country_code string, country_name_fr string")
    links, unmatched = product_country_bridge(spark.createDataFrame(PRODUCTS, "product_sk long, code string, countries_multi string"), labels)
    got = sorted(tuple(r[c] for c in ("code", "country_code", "product_sk", "country_name_fr", "is_first")) for r in links.collect())
    assert got == [("a", "DE", 1, "Allemagne", True), ("b", "FR", 2, "France", False), ("c", "HT", 3, "Haïti", True),
                   ("e", "FR", 5, "France", True), ("e", "GF", 5, None, True)]
    assert sorted(map(tuple, unmatched.collect())) == [("Nowhere", 2), ("World", 1), ("nowhere", 1)]


def test_both_tables_are_written(spark, data_root):
    store = tempfile.mkdtemp(prefix="larder-countries-", dir="/tmp")
    links = jobs.product_country_bridge(spark, os.path.join(data_root, "odd"), store)
    assert links.count() == links.select("code", "country_code").distinct().count() > 0
    assert spark.read.parquet(f"{store}/unmatched_countries").where("products < 1").isEmpty()
