"""Product history from the versions in the dump itself, and how it stood on given days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import day_from_epoch
from larder.operators.cleaning import clean_rows, version_order
from larder.operators.history import PRODUCT_ATTRIBUTES
from larder.operators.keys import number_rows
from larder.schemas import DIM_PRODUCT_SCHEMA

YEAR_ENDS = [dt.date(year, 12, 31) for year in range(2012, 2026)]


def daily_versions(raw: DataFrame) -> DataFrame:
    """Cleaned versions, the winning one for each barcode and UTC day of its edit.

    Versions without an edit time count only for barcodes that have no others;
    their day is NULL.
    """
    cleaned = clean_rows(raw).withColumn("day", day_from_epoch("last_modified_t"))
    best = Window.partitionBy("code", "day").orderBy(*version_order())
    daily = cleaned.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").drop("_rank")
    dated = F.max("day").over(Window.partitionBy("code"))
    return daily.withColumn("_dated", dated).where("day is not null or _dated is null").drop("_dated")


def product_history_of(keyed_versions: DataFrame) -> DataFrame:
    """The product dimension with its history: successive days with equal attributes are one row.

    ``keyed_versions`` holds daily versions with brand and category keys.  A
    row's end is the day on which the next one begins; only a barcode's last row
    is current.
    """
    by_day = Window.partitionBy("code").orderBy("day")
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    begins = keyed_versions.select("code", "day", *PRODUCT_ATTRIBUTES, F.lag(attributes).over(by_day).alias("_before"), attributes.alias("_now"))
    begins = begins.where("_before is null or not (_before <=> _now)")
    rows = begins.select(
        "code", *PRODUCT_ATTRIBUTES,
        F.col("day").alias("effective_from"),
        F.lead("day").over(by_day).alias("effective_to"),
    )
    rows = rows.withColumn("is_current", F.col("effective_to").isNull())
    return number_rows(rows, [F.col("code"), F.col("effective_from").asc_nulls_first()], "product_sk").select(*DIM_PRODUCT_SCHEMA.fieldNames())


def valid_on(history: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The history rows valid on each date, with the date as ``as_of``; a date listed twice counts once.

    A row is valid from its first day until the day before its end, so a closing
    date belongs to the new version and each date sees at most one version of a
    product.  Rows without a first day are never valid.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(dates))]).cast("array<date>")
    valid = F.filter(days, lambda d: (F.col("effective_from") <= d) & (F.col("effective_to").isNull() | (F.col("effective_to") > d)))
    return history.select(F.explode(valid).alias("as_of"), "*")


def brand_range_as_of(history: DataFrame, dim_brand: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Products per brand as the catalogue stood on each date; products without a brand have a NULL name."""
    counts = valid_on(history, dates).groupBy("as_of", "brand_sk").agg(F.count(F.lit(1)).alias("products"))
    return counts.join(dim_brand, "brand_sk", "left").select("as_of", "brand_name", "products")

