"""The category hierarchy, read from the categories' own names.

'en:organic-dark-chocolates' lies under 'en:dark-chocolates', and that under
'en:chocolates': a category belongs to every other one whose name is what
follows a hyphen in its own, within the same prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import DIM_CATEGORY_SCHEMA, conform


def ancestors(dim_category: DataFrame) -> DataFrame:
    """(category_sk, ancestor_sk, steps) for every ancestor of a category; the one with the fewest steps is its parent.

    Each category looks up the endings of its own name, so no two categories
    are compared that don't belong together.
    """
    code = F.col("category_code")
    prefix = F.regexp_extract(code, "^([^:]*:)?", 0)
    words = F.split(F.substring(code, F.length(prefix) + 1, F.length(code)), "-")
    endings = F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, F.size(words)), "-"))
    own = dim_category.select("category_sk", prefix.alias("prefix"), F.posexplode(endings).alias("steps", "ending")).where("steps > 0")
    above = dim_category.select(F.col("category_sk").alias("ancestor_sk"), code)
    return own.withColumn("category_code", F.concat("prefix", "ending")).join(above, "category_code").select("category_sk", "ancestor_sk", "steps")


def category_hierarchy(dim_category: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its parent, its level, its own products and those of all categories below it too.

    ``products`` has one row for each product, with its ``primary_category_sk``.
    """
    links = ancestors(dim_category)
    place = links.groupBy("category_sk").agg(F.min_by("ancestor_sk", "steps").alias("parent_category_sk"), F.count(F.lit(1)).cast("int").alias("level"))
    own = products.groupBy(F.col("primary_category_sk").alias("category_sk")).agg(F.count(F.lit(1)).alias("own_products"))
    below = links.join(own, "category_sk").groupBy(F.col("ancestor_sk").alias("category_sk")).agg(F.sum("own_products").alias("below"))
    rows = dim_category.select("category_sk", "category_code").join(place, "category_sk", "left").join(own, "category_sk", "left").join(below, "category_sk", "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("level", "own_products", "below")}
    return rows.select("category_sk", "category_code", "parent_category_sk", counts["level"].alias("level"), counts["own_products"].alias("own_products"),
                       (counts["own_products"] + counts["below"]).alias("products"))


def with_parents(dim_category: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The category dimension with its parent keys filled in."""
    filled = dim_category.drop("parent_category_sk").join(hierarchy.select("category_sk", "parent_category_sk"), "category_sk", "left")
    return conform(filled, DIM_CATEGORY_SCHEMA)
