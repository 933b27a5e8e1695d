"""Brands that are probably one brand typed differently: names one character apart.

Two names at most one character apart share a string: one of the names, or what
is left of it without one of its characters.  Names meet only where they share
such a string, so they are never all compared with each other, and every meeting
pair is then checked by its edit distance.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.operators.joins import pairs_sharing


def without_marks(name: str) -> Column:
    """A name decomposed canonically, without its combining marks ('crème' becomes 'creme')."""

    def strip(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else "".join(c for c in unicodedata.normalize("NFD", n) if unicodedata.category(c)[0] != "M"))

    return F.pandas_udf(strip, StringType())(name)


def shortened(name: str) -> Column:
    """Hashes of a name and of all strings that it becomes without one character."""
    n = F.col(name)
    cut = F.transform(F.sequence(F.lit(1), F.length(n)), lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.length(n))))
    cut = F.when(F.length(n) > 0, cut).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.transform(F.concat(F.array(n), cut), lambda s: F.xxhash64(s)))


def brand_merge_candidates(dim_brand: DataFrame, keyed_products: DataFrame) -> DataFrame:
    """Pairs of brand members whose names are at most one character apart without accents, and the products of each.

    Swapped letters are two changes.  ``keyed_products`` has one row per product
    with its ``brand_sk``.  Each pair comes once, the smaller name first.
    """
    members = dim_brand.select("brand_sk", "brand_name", without_marks("brand_name").alias("plain"))
    products = keyed_products.where(F.col("brand_sk").isNotNull()).groupBy("brand_sk").agg(F.count(F.lit(1)).alias("products"))
    named = members.join(products, "brand_sk", "left").select("brand_name", "plain", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))
    strings = named.select(F.explode(shortened("plain")).alias("shared"), F.struct("brand_name", "plain", "products").alias("brand"))
    pairs = pairs_sharing(strings, "shared", "brand").where(F.levenshtein("a.plain", "b.plain", 1) >= 0)
    return pairs.select(
        F.col("a.brand_name").alias("brand_a"), F.col("b.brand_name").alias("brand_b"),
        F.col("a.products").alias("products_a"), F.col("b.products").alias("products_b"),
    ).distinct()
