"""What changed between the versions of a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import to_money
from larder.operators.cleaning import clean_rows, version_order
from larder.schemas import NUTRIENTS

# Versions of one product are compared period by period, so that a product with
# very many versions is spread over many tasks.
PERIOD_SECONDS = 92 * 86400


def dated_versions(raw: DataFrame) -> DataFrame:
    """Cleaned versions with an edit time, one for each barcode and time, with the ``period`` they fall into."""
    cleaned = clean_rows(raw).where("last_modified_t is not null")
    cleaned = cleaned.withColumn("period", F.floor(F.col("last_modified_t") / PERIOD_SECONDS))
    same_time = Window.partitionBy("code", "period", "last_modified_t").orderBy(*version_order()[1:])
    return cleaned.withColumn("_rank", F.row_number().over(same_time)).where("_rank = 1").drop("_rank")


def with_previous_known(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``previous_<column>``: the last known value before each version of the same barcode.

    Missing values are passed over.  Within a period the versions are looked at
    in order; the last known values of each period are then handed to the next.
    """
    earlier = Window.partitionBy("code", "period").orderBy("last_modified_t").rowsBetween(Window.unboundedPreceding, -1)
    within = versions.select("*", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in columns])
    time = F.col("last_modified_t")
    ends = versions.groupBy("code", "period").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), time)).alias(c) for c in columns])
    before = Window.partitionBy("code").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("code", "period", *[F.last(c, ignorenulls=True).over(before).alias(f"_from_{c}") for c in columns])
    joined = within.join(handed, ["code", "period"])
    return joined.select(*versions.columns, *[F.coalesce(f"_in_{c}", f"_from_{c}").alias(f"previous_{c}") for c in columns])


def nutrient_change_history(raw: DataFrame) -> DataFrame:
    """Every change of a product's nutrient values over all its dated versions, on two-place values.

    The first known value of a nutrient is no change, and versions without a
    value are passed over.  Each change begins with the value that the one before
    ended with.
    """
    values = dated_versions(raw).select("code", "period", "last_modified_t", *[to_money(c).alias(c) for c in NUTRIENTS])
    known = with_previous_known(values, NUTRIENTS)
    changes = F.array(*[
        F.struct(F.lit(c).alias("nutrient"), F.col(f"previous_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in NUTRIENTS
    ])
    rows = known.select("code", F.col("last_modified_t").alias("changed_at"), F.inline(F.filter(changes, lambda c: c["old_value"] != c["new_value"])))
    return rows.select("code", "nutrient", "changed_at", "old_value", "new_value")
