"""Links between products and the countries that they list, under one code for all spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import fold, strip_spaces
from larder.operators.joins import sized


def listed_entries(products: DataFrame) -> DataFrame:
    """(product_sk, code, entry, is_first) for each non-empty entry of a product's country list."""
    split = products.select("product_sk", "code", F.posexplode(F.split("countries_multi", ",")).alias("place", "entry"))
    return split.select("product_sk", "code", strip_spaces("entry").alias("entry"), (F.col("place") == 0).alias("is_first")).where("entry <> ''")


def country_codes(labels: DataFrame) -> DataFrame:
    """Labels that name a country: (label, country_code, country_name_fr), once for each code of a label.

    The French name is the smallest that the table gives for the code.  Labels
    are trimmed; those that are equal ignoring case and accents stay apart here.
    """
    counted = labels.where("label is not null and country_code is not null")
    name = F.min("country_name_fr").over(Window.partitionBy("country_code"))
    return counted.select(strip_spaces("label").alias("label"), "country_code", name.alias("country_name_fr")).distinct()


def entry_codes(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """(entry, codes) for each distinct entry: the countries that it names ignoring case and accents, or null for none."""
    spellings = entries.select("entry").distinct()
    named = country_codes(labels)
    matched = spellings.join(named, fold(spellings["entry"]) == fold(named["label"]), "left")
    country = F.when(F.col("country_code").isNotNull(), F.struct("country_code", "country_name_fr"))
    return matched.groupBy("entry").agg(F.collect_set(country).alias("codes")).select("entry", F.when(F.size("codes") > 0, F.col("codes")).alias("codes"))


def product_country_bridge(products: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The link table of products and countries, and the entries that name no country with the products listing each.

    ``products`` has product_sk, code and countries_multi; ``labels`` translates
    labels to ISO codes, and one label may name several.  A product is linked
    once with each country, however often and in whatever spelling it lists it;
    ``is_first`` tells whether the first entry names it.
    """
    entries = listed_entries(products)
    known = entries.join(sized(entry_codes(entries, labels)), "entry")
    links = known.where("codes is not null").select("product_sk", "code", "is_first", F.inline("codes"))
    bridge = links.groupBy("code", "country_code").agg(
        F.min("product_sk").alias("product_sk"), F.min("country_name_fr").alias("country_name_fr"), F.bool_or("is_first").alias("is_first")
    )
    unmatched = known.where("codes is null").select("entry", "code").distinct().groupBy("entry").agg(F.count(F.lit(1)).alias("products"))
    return bridge, unmatched
