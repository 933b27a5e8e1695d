"""Reports, dashboard filters and brand rankings over the KPI views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import round_half_up_ratio
from larder.functions.text import fold
from larder.operators.cleaning import is_anomaly
from larder.operators.joins import sized
from larder.operators.keys import number_rows


def _count() -> Column:
    return F.count(F.lit(1))


def _hundredths(c: str) -> Column:
    """A two-place decimal as an exact whole number of hundredths."""
    return (F.col(c) * 100).cast("decimal(38,0)")


def mean_pct(sum_hundredths: Column, n: Column) -> Column:
    """Mean of (value x 100) for two-place values, rounded half up to two places."""
    return round_half_up_ratio(sum_hundredths, n)


def nutrition_anomalies(kpi: DataFrame) -> DataFrame:
    """Rows with salt > 25, sugars > 80 or energy > 900 on two-place values."""
    return kpi.where(is_anomaly()).select("barcode", "product_name", "brand_name", "salt_100g", "sugars_100g")


def top_brands_ab_share(kpi: DataFrame, n: int = 10, min_products: int = 5) -> DataFrame:
    """The ``n`` brands with the highest share of a/b grades among brands with more
    than ``min_products`` rows; ungraded rows count in the denominator."""
    per_brand = kpi.groupBy("brand_name").agg(
        _count().alias("total_produits"),
        F.sum("is_healthy_score").cast("bigint").alias("nb_bons_scores"),
    )
    return (
        per_brand.where(F.col("total_produits") > min_products)
        .withColumn("proportion_A_B", round_half_up_ratio(F.col("nb_bons_scores") * 100, F.col("total_produits")))
        .orderBy(F.col("proportion_A_B").desc(), F.col("brand_name").asc())
        .limit(n)
    )


def grade_by_category(kpi: DataFrame) -> DataFrame:
    """Graded rows per category and lower-cased grade, long form."""
    return (
        kpi.where(F.col("nutriscore_grade").isNotNull())
        .groupBy("category", F.lower("nutriscore_grade").alias("nutriscore_grade"))
        .agg(_count().alias("nombre_produits"))
        .orderBy(F.col("category").asc_nulls_first(), F.col("nutriscore_grade").asc_nulls_first())
    )


def sugar_by_country_category(kpi: DataFrame) -> DataFrame:
    """Exact mean sugars per country and category, rounded half up to two places."""
    return (
        kpi.where(F.col("country").isNotNull() & F.col("sugars_100g").isNotNull())
        .groupBy("country", "category")
        .agg(F.sum(_hundredths("sugars_100g")).alias("_s"), _count().alias("_n"))
        .select("country", "category", round_half_up_ratio(F.col("_s"), F.col("_n") * 100).alias("moyenne_sucre_100g"))
        .orderBy(F.col("moyenne_sucre_100g").desc())
    )


def completeness_by(kpi: DataFrame, key: str, name: str, ascending: bool) -> DataFrame:
    """Exact mean completeness x 100 per ``key``, rounded half up to two places."""
    out = kpi.groupBy(key).agg(
        mean_pct(F.sum(_hundredths("completeness_score")), _count()).alias(name)
    )
    return out.orderBy(F.col(key).asc() if ascending else F.col(name).desc())


def completeness_by_brand(kpi: DataFrame) -> DataFrame:
    return completeness_by(kpi, "brand_name", "taux_completude_moyen", ascending=False)


def completeness_by_week(kpi: DataFrame) -> DataFrame:
    return completeness_by(kpi, "iso_week", "completude_hebdo", ascending=True)


def anomalies_by_country(kpi: DataFrame) -> DataFrame:
    """Products and anomalous products per first country."""
    per = kpi.where(F.col("country").isNotNull()).groupBy("country").agg(
        _count().alias("products"),
        F.count_if(is_anomaly()).alias("anomalies"),
    )
    return per.withColumn("anomaly_pct", round_half_up_ratio(F.col("anomalies") * 100, F.col("products")))


def brand_scorecard(kpi: DataFrame) -> DataFrame:
    """Per brand: rows, a/b share, mean completeness and anomaly count."""
    per = kpi.groupBy("brand_name").agg(
        _count().alias("products"),
        F.sum("is_healthy_score").alias("_ab"),
        F.sum(_hundredths("completeness_score")).alias("_c"),
        F.count_if(is_anomaly()).alias("anomalies"),
    )
    return per.select(
        "brand_name",
        "products",
        round_half_up_ratio(F.col("_ab") * 100, F.col("products")).alias("ab_pct"),
        mean_pct(F.col("_c"), F.col("products")).alias("completeness_pct"),
        "anomalies",
    )


def weekly_grade_trend(kpi: DataFrame) -> DataFrame:
    """Per ISO week of last edit: rows, a/b share and mean completeness."""
    per = kpi.groupBy("iso_week").agg(
        _count().alias("products"),
        F.sum("is_healthy_score").alias("_ab"),
        F.sum(_hundredths("completeness_score")).alias("_c"),
    )
    return per.select(
        "iso_week",
        "products",
        round_half_up_ratio(F.col("_ab") * 100, F.col("products")).alias("ab_pct"),
        mean_pct(F.col("_c"), F.col("products")).alias("completeness_pct"),
    ).orderBy("iso_week")


# --- dashboard ---------------------------------------------------------------

def selection_members(selection: DataFrame, name: str) -> dict[str, DataFrame]:
    """The non-NULL members of each field (brand, country, year) of a saved state."""
    chosen = selection.where((F.col("selection") == name) & F.col("member").isNotNull())
    return {
        field: chosen.where(F.col("field") == field).select("member").distinct()
        for field in ("brand", "country", "year")
    }


def dashboard_slice(kpi: DataFrame, selection: DataFrame, name: str = "top_brands_default") -> DataFrame:
    """Apply a saved filter state: each field with members must match, else no filter.

    Brand and country match ignoring case and accents (padding kept); the year
    matches as digits.  Member lists are small saved selections, so the semi
    joins broadcast them after a size check.  Repeated members change nothing.
    """
    members = selection_members(selection, name)
    out = kpi
    for field, column in (("brand", "brand_name"), ("country", "country"), ("year", "year")):
        listed = sized(members[field])
        if listed.isEmpty():
            continue
        if field == "year":
            condition = F.col(column).cast("string") == listed["member"]
        else:
            condition = fold(F.col(column)) == fold(listed["member"])
        out = out.join(listed, condition, "left_semi")
    return out


def brand_totals(sliced: DataFrame) -> DataFrame:
    """Dashboard bar measure: sum of the per-row brand size over the filtered rows."""
    return sliced.groupBy("brand_name").agg(F.sum("total_brand_products").cast("bigint").alias("total"))


def competition_rank(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add 1 + the number of rows with a strictly greater ``value``.

    Rows are numbered across the cluster in descending value order; the rank
    of a value is the smallest number it received.  No single task sees all
    rows, and tied values (one row per value) are joined back after a size check.
    """
    numbered = number_rows(df, [F.col(value).desc(), *[F.col(c).asc() for c in df.columns if c != value]], "_n")
    firsts = numbered.groupBy(value).agg(F.min("_n").cast("int").alias(name))
    return numbered.join(sized(firsts), value).drop("_n")


def brand_rank(totals: DataFrame) -> DataFrame:
    """Competition rank of brand totals, highest first (9, 4, 4, 1 rank 1, 2, 2, 4)."""
    return competition_rank(totals, "total").select("brand_name", "total", "rank")


def top_brands(kpi: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` brands with the highest summed brand size over the unfiltered view."""
    return brand_totals(kpi).orderBy(F.col("total").desc(), F.col("brand_name").asc()).limit(n)


def top_brands_per_country(kpi: DataFrame, n: int = 20) -> DataFrame:
    """Per country, the ``n`` brands with the most rows (ties broken by name).

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so a country holding most rows still sends at most ``n`` rows per
    map task.
    """
    counts = kpi.where(F.col("country").isNotNull()).groupBy("country", "brand_name").agg(
        _count().alias("products")
    )
    w = Window.partitionBy("country").orderBy(F.col("products").desc(), F.col("brand_name").asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def top_brands_by_year(kpi: DataFrame, n: int = 20) -> DataFrame:
    """Per edit year, brand totals with competition rank <= ``n`` (ties included)."""
    totals = kpi.groupBy("year", "brand_name").agg(F.sum("total_brand_products").cast("bigint").alias("total"))
    w = Window.partitionBy("year").orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


# Nutrients summarised per category, and the quantiles reported for each.
QUANTILE_NUTRIENTS = ["energy_kcal_100g", "fat_100g", "sugars_100g", "salt_100g"]
QUANTILES = [0.25, 0.5, 0.75]


def category_nutrient_quantiles(kpi: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category (NULL is its own group) and nutrient: products with a value and
    approximate quartiles, as plausibility references for the bounds.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no category
    is ever gathered whole; the rank error is at most 1/``accuracy`` of the rows.
    """
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in QUANTILE_NUTRIENTS)
    long = kpi.selectExpr("category", f"stack({len(QUANTILE_NUTRIENTS)}, {pairs}) as (nutrient, value)")
    stats = long.where(F.col("value").isNotNull()).groupBy("category", "nutrient").agg(
        _count().alias("products"),
        F.percentile_approx("value", QUANTILES, accuracy).alias("_q"),
    )
    return stats.select(
        "category",
        "nutrient",
        "products",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
    )


def brand_grade_mix_by_country(kpi: DataFrame) -> DataFrame:
    """Per first country and brand, each lower-cased Nutri-Score grade's count and
    exact share (half up, two places) of that brand's graded rows there.

    Counts are aggregated before the shuffle; the per-brand totals are a second
    aggregation over at most one row per grade, so a dominant brand in a large
    country never gathers its raw rows in one task.
    """
    graded = kpi.where(F.col("country").isNotNull() & F.col("nutriscore_grade").isNotNull())
    per_grade = graded.groupBy("country", "brand_name", F.lower("nutriscore_grade").alias("nutriscore_grade")).agg(
        _count().alias("products")
    )
    totals = per_grade.groupBy("country", "brand_name").agg(F.sum("products").alias("_graded"))
    return per_grade.join(totals, ["country", "brand_name"]).select(
        "country",
        "brand_name",
        "nutriscore_grade",
        "products",
        round_half_up_ratio(F.col("products") * 100, F.col("_graded")).alias("share_pct"),
    )
