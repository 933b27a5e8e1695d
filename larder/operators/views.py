"""The two denormalised KPI views over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import first_list_entry
from larder.operators.cleaning import healthy_flag
from larder.operators.joins import broadcast_if_small, sized
from larder.functions.text import fold
from larder.operators.star import Star, fact_rows
from larder.schemas import NUTRIENTS

REPORTING_COLUMNS = (
    ["date", "year", "week", "iso_week", "brand_name", "product_name", "barcode"]
    + NUTRIENTS
    + ["nutriscore_grade", "nova_group", "ecoscore_grade", "completeness_score", "quality_issues_json"]
)
ALL_KPI_COLUMNS = (
    ["date", "year", "month", "iso_week", "barcode", "product_name", "brand_name", "category", "country"]
    + NUTRIENTS
    + ["sodium_100g", "nutriscore_grade", "nova_group", "ecoscore_grade", "completeness_score",
       "is_healthy_score", "total_brand_products", "total_category_products"]
)


def product_facts(star: Star) -> DataFrame:
    """Each fact with its product's attributes (code, name, keys, countries)."""
    product_cols = ["code", "product_name", "brand_sk", "primary_category_sk", "countries_multi"]
    if star.keyed_products is not None:
        # Built in this job: fact and product are projections of one keyed frame,
        # so no join is needed.
        return fact_rows(star.keyed_products, carry=product_cols)
    current = star.dim_product.where("is_current").select("product_sk", *product_cols)
    return star.fact.join(current, "product_sk")


def _rows(star: Star, table: str) -> int:
    """Rows of a star table: known when built in this job, else counted once."""
    n = star.rows(table)
    if n is None:
        n = getattr(star, table).count()
        star.sizes = {**(star.sizes or {}), table: n}
    return n


def _small(star: Star, table: str, df: DataFrame) -> DataFrame:
    """A dimension hinted for broadcast by its known size, or measured when stored."""
    n = star.rows(table)
    return sized(df) if n is None else broadcast_if_small(df, n)


def _reporting_base(star: Star) -> DataFrame:
    """Facts whose product has a brand and whose day is known, with both attached."""
    brands = _small(star, "dim_brand", star.dim_brand.select("brand_sk", "brand_name"))
    days = _small(star, "dim_time", star.dim_time.select("time_sk", "date", "year", "month", "week", "iso_week"))
    return (
        product_facts(star)
        .join(brands, "brand_sk", "inner")
        .join(days, "time_sk", "inner")
        .withColumn("barcode", F.col("code"))
    )


def reporting_kpi(star: Star) -> DataFrame:
    """The 19-column reporting view; products without brand or date drop out."""
    return _reporting_base(star).select(*REPORTING_COLUMNS)


def scored_products(star: Star) -> DataFrame:
    """The reporting view with the healthy flag: for reports that need no category, country or group sizes."""
    return _reporting_base(star).select(*REPORTING_COLUMNS, healthy_flag().alias("is_healthy_score"))


def all_kpi(star: Star) -> DataFrame:
    """The dashboard's 24-column view: reporting rows plus month, category, first
    country, sodium, healthy flag, and brand and category sizes over the view."""
    categories = _small(
        star,
        "dim_category",
        star.dim_category.select(
            F.col("category_sk").alias("primary_category_sk"), F.col("category_name_fr").alias("category")
        ),
    )
    rows = (
        _reporting_base(star)
        .join(categories, "primary_category_sk", "left")
        .withColumn("_first_country", first_list_entry("countries_multi"))
    )
    countries = _country_lookup(star, rows)
    known = star.rows("country_spellings")
    countries = sized(countries) if known is None else broadcast_if_small(countries, known)
    rows = rows.join(countries, "_first_country", "left").withColumn("is_healthy_score", healthy_flag())
    brands = _rows(star, "dim_brand")
    categories_n = _rows(star, "dim_category") + 1
    return with_group_sizes(rows, brands, categories_n).select(*ALL_KPI_COLUMNS)


def _country_lookup(star: Star, rows: DataFrame) -> DataFrame:
    """First-country spelling to member name.

    A star built in this job carries the spelling lookup.  For a stored star,
    the distinct first entries of the view are matched to members by folding;
    both sides are one row per label.
    """
    names = star.dim_country.select("country_sk", "country_code", "country_name_fr")
    if star.country_lookup is not None:
        return star.country_lookup.join(names.drop("country_code"), "country_sk").select(
            F.col("spelling").alias("_first_country"), F.col("country_name_fr").alias("country")
        )
    entries = rows.select("_first_country").where(F.col("_first_country") != "").distinct()
    return entries.join(names, fold(entries["_first_country"]) == fold(names["country_code"])).select(
        "_first_country", F.col("country_name_fr").alias("country")
    )


def with_group_sizes(rows: DataFrame, brand_bound: int | None = None, category_bound: int | None = None) -> DataFrame:
    """Add each row's brand size and category size over ``rows`` (NULL categories together).

    Sizes are pre-aggregated (map-side combine) and joined back, rather than a
    window per brand, so one brand holding a large share of rows is never sent to
    a single task.  The size tables have at most one row per brand or category
    member; given those bounds they are broadcast when small enough, so the
    view rows are not shuffled for them.  Without bounds the adaptive planner
    decides from the measured sizes.
    """
    # Keys that are never NULL let Spark drop a size table whose column nobody reads.
    category_key = ["_category", "_uncategorised"]
    rows = rows.withColumns({"_category": F.coalesce("category", F.lit("")), "_uncategorised": F.col("category").isNull()})
    brand_sizes = rows.groupBy("brand_name").agg(F.count(F.lit(1)).alias("total_brand_products"))
    category_sizes = rows.groupBy(*category_key).agg(F.count(F.lit(1)).alias("total_category_products"))
    if brand_bound is not None:
        brand_sizes = broadcast_if_small(brand_sizes, brand_bound)
    if category_bound is not None:
        category_sizes = broadcast_if_small(category_sizes, category_bound)
    return rows.join(brand_sizes, "brand_name", "left").join(category_sizes, category_key, "left").drop(*category_key)
