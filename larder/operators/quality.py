"""Data-quality checks over whole tables (never samples).

Each check returns a small DataFrame with its measurements and a ``passed``
flag, and each reports a violation when one is injected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import fold
from larder.operators.star import Star
from larder.schemas import LOAD_STEPS

DEFAULT_COUNTRY_LABEL = "haïti"
# Allowed gap, in grams, between salt and 2.5 x sodium after both are rounded.
SALT_RATIO_TOLERANCE = "0.02"


def _count() -> Column:
    return F.count(F.lit(1))


def _one_row(*parts: DataFrame) -> DataFrame:
    """Sum single-column counters from several frames into one row, without a join."""
    names = [p.columns[0] for p in parts]
    padded = [
        p.select(*[F.col(n) if n == p.columns[0] else F.lit(0).cast("bigint").alias(n) for n in names])
        for p in parts
    ]
    unioned = reduce(DataFrame.unionByName, padded)
    return unioned.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def check_orphans(star: Star) -> DataFrame:
    """Facts with no product row, and facts whose non-NULL day is missing."""
    missing_product = star.fact.join(star.dim_product.select("product_sk"), "product_sk", "left_anti").select(
        F.lit(1).cast("bigint").alias("missing_product")
    )
    missing_time = (
        star.fact.where(F.col("time_sk").isNotNull())
        .join(star.dim_time.select("time_sk"), "time_sk", "left_anti")
        .select(F.lit(1).cast("bigint").alias("missing_time"))
    )
    counts = _one_row(missing_product, missing_time)
    return counts.withColumn("passed", (F.col("missing_product") == 0) & (F.col("missing_time") == 0))


def check_unique_barcodes(dim_product: DataFrame) -> DataFrame:
    """Barcodes on more than one current product row, with their row count."""
    return (
        dim_product.where("is_current")
        .groupBy("code")
        .agg(_count().alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_country_label(dim_country: DataFrame, label: str = DEFAULT_COUNTRY_LABEL) -> DataFrame:
    """Country members equal to ``label`` ignoring case and accents."""
    return dim_country.where(fold("country_code") == fold(F.lit(label))).select("country_sk", "country_code")


def check_score_range(kpi: DataFrame) -> DataFrame:
    """Smallest and largest completeness score; passes inside [0, 1] or when empty."""
    stats = kpi.agg(F.min("completeness_score").alias("min_score"), F.max("completeness_score").alias("max_score"))
    inside = (F.col("min_score") >= 0) & (F.col("max_score") <= 1)
    return stats.withColumn("passed", F.coalesce(inside, F.col("min_score").isNull()))


def _viewable(silver: DataFrame) -> DataFrame:
    """Silver rows that the views should show: those with a brand and an edit time."""
    return silver.where(F.col("last_modified_t").isNotNull() & F.col("brand_name").isNotNull() & (F.col("brand_name") != ""))


def check_volume(kpi: DataFrame, silver: DataFrame) -> DataFrame:
    """View rows against silver rows with a brand and an edit time."""
    expected = _viewable(silver).select(F.lit(1).cast("bigint").alias("expected_rows"))
    view = kpi.select(F.lit(1).cast("bigint").alias("view_rows"))
    counts = _one_row(view, expected)
    return counts.select("view_rows", "expected_rows", (F.col("view_rows") == F.col("expected_rows")).alias("passed"))


def _graded_a() -> Column:
    return F.lower("nutriscore_grade") == "a"


def _flag_missing() -> Column:
    return ~F.coalesce(F.col("is_healthy_score") == 1, F.lit(False))


def check_healthy_flag(kpi: DataFrame) -> DataFrame:
    """Every row graded a (any case) must carry healthy flag 1."""
    stats = kpi.where(_graded_a()).agg(_count().alias("checked"), F.count_if(_flag_missing()).alias("violations"))
    return stats.withColumn("passed", F.col("violations") == 0)


def _has_sodium() -> Column:
    return F.col("sodium_100g") > 0


def _salt_off(tolerance: str) -> Column:
    gap = F.abs(F.col("salt_100g") - F.col("sodium_100g") * F.lit(2.5).cast("decimal(2,1)"))
    return F.col("salt_100g").isNull() | (gap > F.lit(tolerance).cast("decimal(4,2)"))


def check_salt_ratio(kpi: DataFrame, tolerance: str = SALT_RATIO_TOLERANCE) -> DataFrame:
    """Salt within ``tolerance`` of 2.5 x sodium wherever sodium > 0, exact on two-place values."""
    stats = kpi.where(_has_sodium()).agg(_count().alias("checked"), F.count_if(_salt_off(tolerance)).alias("violations"))
    return stats.withColumn("passed", F.col("violations") == 0)


def check_steps_logged(log: DataFrame, steps: list[str] = LOAD_STEPS) -> DataFrame:
    """For each load step: whether it was logged, and how often."""
    expected = log.sparkSession.createDataFrame([(s,) for s in steps], "step_name string")
    seen = log.where(F.col("step_name").isin(*steps)).groupBy("step_name").agg(_count().alias("times"))
    joined = expected.join(F.broadcast(seen), "step_name", "left")
    times = F.coalesce(F.col("times"), F.lit(0)).cast("bigint")
    return joined.select("step_name", (times > 0).alias("logged"), times.alias("times"))


def acceptance_checks(star: Star, kpi: DataFrame, silver: DataFrame, log: DataFrame,
                      country_label: str = DEFAULT_COUNTRY_LABEL) -> DataFrame:
    """Run every check and report (check_name, passed, violations), one row each.

    The four checks of the view share one pass over it.
    """
    def row(name: str, df: DataFrame, passed: Column, violations: Column) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), passed.alias("passed"),
                         violations.cast("bigint").alias("violations"))

    orphans = check_orphans(star)
    unique = check_unique_barcodes(star.dim_product).agg(_count().alias("n"))
    label = check_country_label(star.dim_country, country_label).agg(
        _count().alias("n"), F.count_if(F.col("country_code") == F.lower("country_code")).alias("lower")
    )
    steps = check_steps_logged(log).agg(F.count_if(~F.col("logged")).alias("missing"))
    null = F.lit(None).cast("bigint")
    view = kpi.agg(
        F.min("completeness_score").alias("low"),
        F.max("completeness_score").alias("high"),
        _count().alias("rows"),
        F.count_if(_graded_a() & _flag_missing()).alias("unflagged"),
        F.count_if(_has_sodium() & _salt_off(SALT_RATIO_TOLERANCE)).alias("salt_off"),
    ).withColumn("expected", _viewable(silver).agg(_count()).scalar())
    of_view = {
        "check_score_range": (F.coalesce((F.col("low") >= 0) & (F.col("high") <= 1), F.col("low").isNull()), null),
        "check_volume": (F.col("rows") == F.col("expected"), null),
        "check_healthy_flag": (F.col("unflagged") == 0, F.col("unflagged")),
        "check_salt_ratio": (F.col("salt_off") == 0, F.col("salt_off")),
    }
    results = F.array(*[
        F.struct(F.lit(name).alias("check_name"), passed.alias("passed"), violations.alias("violations"))
        for name, (passed, violations) in of_view.items()
    ])
    parts = [
        row("check_orphans", orphans, F.col("passed"), F.col("missing_product") + F.col("missing_time")),
        row("check_unique_barcodes", unique, F.col("n") == 0, F.col("n")),
        row("check_country_label", label, (F.col("n") == 1) & (F.col("lower") == 1), null),
        view.select(F.inline(results)),
        row("check_steps_logged", steps, F.col("missing") == 0, F.col("missing")),
    ]
    return reduce(DataFrame.unionByName, parts)
