"""Silver to the star: five dimensions and the nutrition fact."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import day_from_epoch, day_key, iso_week_label
from larder.functions.numbers import to_money
from larder.functions.text import first_list_entry
from larder.operators.cleaning import completeness_score, quality_issues
from larder.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from larder.operators.keys import number_rows_counted, number_rows_grouped
from larder.functions.text import fold
from larder.schemas import NUTRIENTS
from larder.session import stored

DEFAULT_RUN_DATE = dt.date(2026, 7, 1)


@dataclass
class Star:
    """The five dimensions and the fact, plus the spelling lookups used to key them.

    ``keyed_products`` holds each silver row with its product, brand and category
    keys.  When a star is built in the same job, the product dimension and the
    fact hold nothing else, so views need no fact-to-product join.
    """

    dim_time: DataFrame
    dim_brand: DataFrame
    dim_category: DataFrame
    dim_country: DataFrame
    dim_product: DataFrame
    fact: DataFrame
    brand_lookup: DataFrame | None = None
    category_lookup: DataFrame | None = None
    country_lookup: DataFrame | None = None
    keyed_products: DataFrame | None = None
    sizes: dict[str, int] | None = None

    def rows(self, table: str) -> int | None:
        """Known row count of a table built in this job, else None."""
        return (self.sizes or {}).get(table)


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per UTC day of a non-NULL edit time; gaps are not filled."""
    days = (
        silver.select(day_from_epoch("last_modified_t").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return days.select(
        day_key("date").alias("time_sk"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        iso_week_label("date").alias("iso_week"),
    )


# Label dimensions: which silver expression feeds each, and which values count.
def _label_sources() -> dict[str, tuple]:
    country = first_list_entry("countries_multi")
    return {
        # The whole brand string is one member, so 'x, y' is one brand; '' is not one.
        "brand": (F.col("brand_name"), F.col("brand_name") != ""),
        # Every non-NULL category tag, '' included.
        "category": (F.col("category_code"), F.col("category_code").isNotNull()),
        # First entry of the country list, untranslated; '' is dropped.
        "country": (country, country != ""),
    }


def label_members(silver: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Members of the brand, category and country dimensions, numbered together.

    Returns (members, lookup, sizes): members are (kind, member, sk) numbered
    1..n per kind in code-point order; the lookup maps every (kind, spelling)
    to its member and key; sizes counts members per kind.  Spellings equal
    ignoring case and accents form one member, named by the smallest spelling.
    A binary ``distinct`` of each column runs first (hash aggregate, map-side
    combine), so the collation-aware steps only see distinct spellings.
    """
    sources = _label_sources()
    spellings = reduce(DataFrame.unionByName, [
        silver.where(keep).select(expr.alias("spelling")).distinct().select(F.lit(kind).alias("kind"), "spelling")
        for kind, (expr, keep) in sources.items()
    ])
    mapping = stored(spellings.withColumn(
        "member", F.min("spelling").over(Window.partitionBy("kind", fold("spelling")))
    ))
    members = mapping.select("kind", "member").distinct()
    numbered, sizes = number_rows_grouped(members, [F.col("member")], "sk", group="kind")
    lookup = mapping.join(F.broadcast(numbered) if sum(sizes.values()) <= BROADCAST_ROW_LIMIT else numbered,
                          ["kind", "member"])
    lookup = lookup.persist()
    spelling_counts = {r["kind"]: r["count"] for r in lookup.groupBy("kind").count().collect()}
    counts = {k: sizes.get(k, 0) for k in sources}
    counts.update({f"{k}_spellings": spelling_counts.get(k, 0) for k in sources})
    return numbered, lookup, counts


def _lookup(lookup: DataFrame, kind: str, key: str, name: str, rows: int) -> DataFrame:
    """One kind's spelling lookup, hinted for broadcast when its measured size allows."""
    out = lookup.where(F.col("kind") == kind).select("spelling", F.col("sk").alias(key), F.col("member").alias(name))
    return broadcast_if_small(out, rows)


def key_products(rows: DataFrame, brand_lookup: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Silver rows with brand and category keys.

    The lookups are one row per spelling.  While they are small they are
    broadcast; otherwise only the columns that a caller reads are shuffled.
    """
    brands = brand_lookup.select(F.col("spelling").alias("brand_name"), "brand_sk")
    categories = category_lookup.select(
        F.col("spelling").alias("category_code"), F.col("category_sk").alias("primary_category_sk")
    )
    return rows.join(brands, "brand_name", "left").join(categories, "category_code", "left")


def product_rows(keyed: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Product dimension rows, current from ``run_date`` with no end."""
    return keyed.select(
        "product_sk",
        "code",
        "product_name",
        "brand_sk",
        "primary_category_sk",
        "countries_multi",
        F.lit(run_date).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def fact_rows(keyed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One nutrition snapshot per keyed silver row, with rounded nutrients.

    ``carry`` names extra keyed columns to keep beside the fact columns.
    """
    carry = carry or []
    money = [to_money(c).alias(c) for c in NUTRIENTS + ["sodium_100g"]]
    rounded = keyed.select(
        F.col("product_sk").alias("fact_sk"),
        "product_sk",
        day_key(day_from_epoch("last_modified_t")).alias("time_sk"),
        *money,
        "nutriscore_grade",
        "nova_group",
        F.col("environmental_score_grade").alias("ecoscore_grade"),
        completeness_score().alias("completeness_score"),
        F.col("product_name").alias("_name"),
        F.col("brand_name").alias("_brand"),
        *carry,
    )
    issues = quality_issues(name="_name", brand="_brand")
    return rounded.withColumn("quality_issues_json", issues).drop("_name", "_brand")


def build_star(silver: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE, number_products: bool = True) -> Star:
    """All five dimensions and the fact from one silver frame.

    Products are numbered in code order before they meet brands and categories,
    so whole rows are moved once and the fact, which needs neither, joins nothing.
    With ``number_products=False`` product and fact keys stay NULL, which is enough
    for the KPI views and the reports over them, but not for the tables.
    """
    d_time, n_days = sized_table(dim_time(silver))
    members, lookup, n = label_members(silver)

    def of(kind: str) -> DataFrame:
        return members.where(F.col("kind") == kind)

    d_brand = of("brand").select(F.col("sk").alias("brand_sk"), F.col("member").alias("brand_name"))
    d_category = of("category").select(
        F.col("sk").alias("category_sk"),
        F.col("member").alias("category_code"),
        F.col("member").alias("category_name_fr"),
        F.lit(None).cast("bigint").alias("parent_category_sk"),
    )
    d_country = of("country").select(
        F.col("sk").alias("country_sk"), F.col("member").alias("country_code"), F.col("member").alias("country_name_fr")
    )
    brand_lookup = _lookup(lookup, "brand", "brand_sk", "brand_name", n["brand_spellings"])
    category_lookup = _lookup(lookup, "category", "category_sk", "category_code", n["category_spellings"])
    country_lookup = _lookup(lookup, "country", "country_sk", "country_code", n["country_spellings"])
    if number_products:
        numbered, n_product = number_rows_counted(silver, [F.col("code")], "product_sk")
    else:
        numbered, n_product = silver.withColumn("product_sk", F.lit(None).cast("bigint")), None
    keyed = key_products(numbered, brand_lookup, category_lookup)
    return Star(
        dim_time=d_time,
        dim_brand=d_brand,
        dim_category=d_category,
        dim_country=d_country,
        dim_product=product_rows(keyed, run_date),
        fact=fact_rows(numbered),
        brand_lookup=brand_lookup,
        category_lookup=category_lookup,
        country_lookup=country_lookup,
        keyed_products=keyed,
        sizes={"dim_time": n_days, "dim_brand": n["brand"], "dim_category": n["category"], "dim_country": n["country"],
               "country_spellings": n["country_spellings"],
               **({"dim_product": n_product, "fact": n_product} if number_products else {})},
    )


def sized_table(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` persisted, with its row count (one pass; later reads hit the cache)."""
    df = df.persist()
    return df, df.count()


def current_products(dim_product: DataFrame) -> DataFrame:
    """Current product versions: (product_sk, code)."""
    return dim_product.where("is_current").select("product_sk", "code")


def lookup_product_key(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Attach the current product key to rows by barcode (inner equi-join)."""
    return rows.join(current_products(dim_product), "code", "inner")
