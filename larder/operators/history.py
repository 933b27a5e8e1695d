"""Applying a delta batch to stored products: Type 1 and Type 2 updates, fact merge.

Stored tables are never modified in place: each operator returns the updated
table, to be written to a new location.  Existing keys are kept and new members
get keys above the stored maximum, numbered in code-point order, so applying
the same batch twice gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import fold
from larder.operators.joins import broadcast_if_small
from larder.operators.keys import number_rows_counted
from larder.operators.star import DEFAULT_RUN_DATE, fact_rows, lookup_product_key
from larder.schemas import FACT_SCHEMA
from larder.session import stored

# Product attributes a batch can change.
PRODUCT_ATTRIBUTES = ["product_name", "brand_sk", "primary_category_sk", "countries_multi"]


def _max_key(df: DataFrame, key: str) -> int:
    top = df.agg(F.max(key)).first()[0]
    return int(top or 0)


def extend_members(dim: DataFrame, labels: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Add batch labels unknown to ``dim`` (ignoring case and accents) as new members.

    ``labels`` holds a ``spelling`` column.  Returns (extended dimension,
    lookup spelling -> key).  New members are named by their smallest spelling
    and numbered after the stored maximum in code-point order of that name.
    """
    spellings = labels.select("spelling").distinct()
    stored = dim.select(F.col(key), F.col(name))
    matched = spellings.join(stored, fold(spellings["spelling"]) == fold(stored[name]), "left")
    unknown = matched.where(F.col(key).isNull()).select("spelling")
    new_members = (
        unknown.withColumn("member", F.min("spelling").over(Window.partitionBy(fold("spelling"))))
    )
    names = new_members.select(F.col("member").alias(name)).distinct()
    numbered, added = number_rows_counted(names, [F.col(name)], key, offset=_max_key(dim, key))
    new_lookup = new_members.join(broadcast_if_small(numbered, added), new_members["member"] == numbered[name]).select(
        "spelling", key
    )
    lookup = matched.where(F.col(key).isNotNull()).select("spelling", key).unionByName(new_lookup)
    extended = dim.unionByName(numbered.select(*dim.columns), allowMissingColumns=False) if added else dim
    return extended, lookup


@dataclass
class KeyedBatch:
    """A cleaned batch with brand and category keys, and the extended dimensions."""

    rows: DataFrame
    dim_brand: DataFrame
    dim_category: DataFrame


def key_batch(batch_silver: DataFrame, dim_brand: DataFrame, dim_category: DataFrame) -> KeyedBatch:
    """Attach brand and category keys to batch rows, extending both dimensions."""
    brands = batch_silver.select(F.col("brand_name").alias("spelling")).where(F.col("spelling") != "")
    categories = batch_silver.select(F.col("category_code").alias("spelling")).where(F.col("spelling").isNotNull())
    brand_dim, brand_lookup = extend_members(dim_brand, brands, "brand_sk", "brand_name")
    category_dim, category_lookup = extend_members(
        dim_category.select("category_sk", "category_code"), categories, "category_sk", "category_code"
    )
    category_dim = category_dim.select(
        "category_sk", "category_code", F.col("category_code").alias("category_name_fr"),
        F.lit(None).cast("bigint").alias("parent_category_sk"),
    )
    rows = batch_silver.join(
        brand_lookup.withColumnRenamed("spelling", "brand_name"), "brand_name", "left"
    ).join(
        category_lookup.select(F.col("spelling").alias("category_code"), F.col("category_sk").alias("primary_category_sk")),
        "category_code",
        "left",
    )
    return KeyedBatch(rows=stored(rows), dim_brand=brand_dim, dim_category=category_dim)


def _new_product_rows(rows: DataFrame, first_key: int, run_date: dt.date) -> DataFrame:
    numbered, _ = number_rows_counted(rows, [F.col("code")], "product_sk", offset=first_key)
    return numbered.select(
        "product_sk", "code", *PRODUCT_ATTRIBUTES,
        F.lit(run_date).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
    ).select("product_sk", "code", "product_name", "brand_sk", "primary_category_sk", "countries_multi",
             "effective_from", "effective_to", "is_current")


def product_upsert(dim_product: DataFrame, batch: KeyedBatch, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Type 1: batch attributes overwrite the stored current ones (keys and dates kept); new
    barcodes get keys above the stored maximum; absent barcodes and closed versions
    are unchanged."""
    incoming = batch.rows.select("code", *[F.col(c).alias(f"_new_{c}") for c in PRODUCT_ATTRIBUTES]).withColumn(
        "_in_batch", F.lit(True)
    )
    merged = dim_product.join(incoming, "code", "left")
    hit = F.coalesce(F.col("_in_batch") & F.col("is_current"), F.lit(False))
    updated = merged.select(
        "product_sk",
        "code",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PRODUCT_ATTRIBUTES],
        "effective_from",
        "effective_to",
        "is_current",
    )
    new_codes = batch.rows.join(dim_product.select("code"), "code", "left_anti")
    return updated.unionByName(_new_product_rows(new_codes, _max_key(dim_product, "product_sk"), run_date))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def product_history(dim_product: DataFrame, batch: KeyedBatch, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Type 2: a change of name, brand, category or countries closes the current
    row at ``run_date`` and opens a new current row with a new key; new barcodes
    open rows too; unchanged and absent barcodes keep their rows."""
    current = dim_product.where("is_current").select(
        "code", F.col("product_sk").alias("_stored_sk"), *[F.col(c).alias(f"_old_{c}") for c in PRODUCT_ATTRIBUTES]
    )
    compared = batch.rows.join(current, "code", "left")
    unchanged = F.lit(True)
    for c in PRODUCT_ATTRIBUTES:
        unchanged = unchanged & _same(F.col(c), F.col(f"_old_{c}"))
    opening = stored(compared.where(F.col("_stored_sk").isNull() | ~unchanged).select("code", *PRODUCT_ATTRIBUTES, "_stored_sk"))
    closing = opening.where(F.col("_stored_sk").isNotNull()).select(F.col("_stored_sk").alias("product_sk"), F.lit(True).alias("_close"))
    kept = dim_product.join(closing, "product_sk", "left")
    close = F.coalesce(F.col("_close"), F.lit(False))
    earlier = kept.select(
        "product_sk", "code", *PRODUCT_ATTRIBUTES, "effective_from",
        F.when(close, F.lit(run_date).cast("date")).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    opened = _new_product_rows(opening.select("code", *PRODUCT_ATTRIBUTES), _max_key(dim_product, "product_sk"), run_date)
    return earlier.unionByName(opened)


CHANGE_FIELDS = ["product_name", "countries_multi", "brand_name", "category_code"]


def batch_change_detection(stored_silver: DataFrame, batch_silver: DataFrame) -> DataFrame:
    """Each batch barcode as 'new', 'changed' or 'unchanged', naming changed attributes."""
    old = stored_silver.select("code", *[F.col(c).alias(f"_old_{c}") for c in CHANGE_FIELDS + ["last_modified_t"]]).withColumn(
        "_stored", F.lit(True)
    )
    joined = batch_silver.join(old, "code", "left")
    differs = {
        "product_name": ~_same(F.col("product_name"), F.col("_old_product_name")),
        "countries_multi": ~_same(F.col("countries_multi"), F.col("_old_countries_multi")),
        "brand_name": ~_same(fold("brand_name"), fold("_old_brand_name")),
        "category_code": ~_same(fold("category_code"), fold("_old_category_code")),
    }
    fields = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in CHANGE_FIELDS]))
    stored = F.col("_stored").isNotNull()
    kind = F.when(~stored, "new").when(F.size(fields) > 0, "changed").otherwise("unchanged")
    newer = F.when(stored, F.col("last_modified_t") > F.col("_old_last_modified_t"))
    return joined.select(
        "code",
        kind.alias("change_type"),
        F.when(stored, fields).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        newer.alias("batch_newer"),
    )


def fact_upsert(fact: DataFrame, dim_product: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Replace the facts of batch barcodes with snapshots of their batch rows and
    add facts for new barcodes; other facts stay.  ``dim_product`` is the
    dimension after the batch was applied, so every batch barcode has a key."""
    fresh = stored(fact_rows(lookup_product_key(batch_rows, dim_product)))
    kept = fact.join(fresh.select("product_sk"), "product_sk", "left_anti")
    return kept.unionByName(fresh).select(*FACT_SCHEMA.fieldNames())
