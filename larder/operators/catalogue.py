"""How complete the whole catalogue was, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import day_from_epoch, iso_week_label
from larder.operators.cleaning import clean_rows, completeness_score, version_order


def weekly_completeness(raw: DataFrame) -> DataFrame:
    """For each ISO week with an edit: products known by its end, and their mean completeness in percent.

    Every product counts as it stood at the end of the week, edited then or not.
    Only changes are summed for each week and then added up over the weeks, so no
    product is repeated for the weeks in which it stays the same.
    """
    dated = clean_rows(raw).withColumn("week", F.trunc(day_from_epoch("last_modified_t"), "week")).where("week is not null")
    best = Window.partitionBy("code", "week").orderBy(*version_order())
    standing = dated.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    standing = standing.select("code", "week", (completeness_score() * 10).cast("bigint").alias("tenths"))
    before = F.lag("tenths").over(Window.partitionBy("code").orderBy("week"))
    changes = standing.select("week", before.isNull().cast("bigint").alias("new"), (F.col("tenths") - F.coalesce(before, F.lit(0))).alias("gain"))
    # One row a week is left here, few enough for one task.
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    weeks = changes.groupBy("week").agg(F.sum("new").alias("new"), F.sum("gain").alias("gain"))
    totals = weeks.select("week", F.sum("new").over(so_far).alias("products"), F.sum("gain").over(so_far).alias("tenths"))
    # Whole hundredths of a percent, rounded half up.
    return totals.select(iso_week_label("week").alias("iso_week"), "products", (F.expr("(2000 * tenths + products) div (2 * products)") / 100).alias("completeness_pct"))
