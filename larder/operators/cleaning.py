"""Bronze to silver: typed projection, label normalisation, bounds, dedup."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import parse_decimal, parse_integer
from larder.functions.text import strip_spaces
from larder.schemas import SILVER_COLUMNS

# Plausible ranges per 100 g, inclusive: energy in kcal, the rest in grams.
DEFAULT_BOUNDS: dict[str, tuple[float, float]] = {
    "energy_kcal_100g": (0.0, 1000.0),
    "fat_100g": (0.0, 100.0),
    "saturated_fat_100g": (0.0, 100.0),
    "sugars_100g": (0.0, 100.0),
    "proteins_100g": (0.0, 100.0),
    "fiber_100g": (0.0, 100.0),
}
SALT_BOUNDS = (0.0, 100.0)
# Salt is sodium times this factor.
SALT_PER_SODIUM = 2.5
# Name columns in order of preference; absent ones are skipped.
NAME_PREFERENCE = ["product_name_fr", "product_name_en", "product_name"]
LABEL_WIDTH = 255
# Completeness weights for a present name, Nutri-Score grade and brand (sum 1).
COMPLETENESS_WEIGHTS = {"product_name": 0.4, "nutriscore_grade": 0.3, "brand_name": 0.3}
# Anomaly limits per 100 g, tested on two-place values.
ANOMALY_LIMITS = {"salt_100g": 25, "sugars_100g": 80, "energy_kcal_100g": 900}
# Quality rules in the order they are listed on a fact row.
QUALITY_RULES = [
    "missing_name", "missing_nutriscore", "missing_brand",
    "high_salt", "high_sugars", "high_energy",
]
# Grades counted as healthy.
HEALTHY_GRADES = ["a", "b"]


def has_code(code: Column | str = "code") -> Column:
    """True for a barcode that is neither NULL, empty nor all spaces."""
    c = F.col(code) if isinstance(code, str) else code
    return strip_spaces(c) != ""


def require_code(df: DataFrame) -> DataFrame:
    """Drop rows with no usable barcode."""
    return df.where(has_code("code"))


def resolve_name(raw: DataFrame, preference: list[str] = NAME_PREFERENCE) -> Column:
    """First non-NULL trimmed name among the present language columns, cut to 255.

    An all-space name trims to '' and still wins, as the dump's own rule does.
    """
    present = [c for c in preference if c in raw.columns]
    return F.substring(F.coalesce(*[strip_spaces(c) for c in present]), 1, LABEL_WIDTH)


def normalize_label(c: str) -> Column:
    """Trimmed, lower-cased and cut to 255 characters."""
    return F.substring(F.lower(strip_spaces(c)), 1, LABEL_WIDTH)


def bounded(value: Column, lo: float, hi: float) -> Column:
    """``value`` inside [lo, hi], else NULL; the row is kept either way."""
    return F.when(value.between(lo, hi), value)


def impute_salt(salt: Column, sodium: Column) -> Column:
    """Salt within its bounds, else sodium x 2.5, else NULL (result itself unbounded)."""
    return F.when(salt.between(*SALT_BOUNDS), salt).otherwise(sodium * F.lit(SALT_PER_SODIUM))


def clean_rows(raw: DataFrame, bounds: dict[str, tuple[float, float]] = DEFAULT_BOUNDS) -> DataFrame:
    """Row rules of silver on every raw row with a barcode, without deduplication."""
    # Numbers are parsed in a step of their own: their rules look at them several times.
    parsed = require_code(raw).withColumns({c: parse_decimal(c) for c in [*bounds, "salt_100g", "sodium_100g"]})
    salt, sodium = F.col("salt_100g"), F.col("sodium_100g")
    nutrient = {c: bounded(F.col(c), *bounds[c]) for c in bounds}
    return parsed.select(
        F.col("code").cast("string").alias("code"),
        resolve_name(raw).alias("product_name"),
        normalize_label("brands").alias("brand_name"),
        normalize_label("main_category").alias("category_code"),
        strip_spaces("countries").alias("countries_multi"),
        parse_integer("last_modified_t").alias("last_modified_t"),
        F.col("nutriscore_grade"),
        parse_integer("nova_group", "int").alias("nova_group"),
        F.col("environmental_score_grade"),
        nutrient["energy_kcal_100g"].alias("energy_kcal_100g"),
        nutrient["fat_100g"].alias("fat_100g"),
        nutrient["saturated_fat_100g"].alias("saturated_fat_100g"),
        nutrient["sugars_100g"].alias("sugars_100g"),
        impute_salt(salt, sodium).alias("salt_100g"),
        nutrient["proteins_100g"].alias("proteins_100g"),
        nutrient["fiber_100g"].alias("fiber_100g"),
        sodium.alias("sodium_100g"),
    )


def version_order(columns: list[str] = SILVER_COLUMNS) -> list[Column]:
    """Which version of a barcode wins: newest edit first, NULL times last, then
    the smaller values of every column in column order, NULLs last.  It is a
    total order on distinct rows, so the winner never depends on partitioning."""
    rest = [F.col(c).asc_nulls_last() for c in columns if c not in ("code", "last_modified_t")]
    return [F.col("last_modified_t").desc_nulls_last()] + rest


def latest_per_code(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Keep the winning version of each barcode.

    ``row_number() == 1`` over a per-code window is planned with a group limit on
    both sides of the shuffle, so each map task forwards one row per code and a
    barcode with very many versions never floods one reducer.
    """
    # Barcodes often begin alike: sorted by their hash first, rows are compared as numbers and not as text.
    w = Window.partitionBy(F.xxhash64("code"), "code").orderBy(*(order or version_order()))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def silver(raw: DataFrame) -> DataFrame:
    """Clean a raw dump into one current row per barcode (17 typed columns)."""
    return latest_per_code(clean_rows(raw)).select(*SILVER_COLUMNS)


def completeness_score(
    name: str = "product_name", grade: str = "nutriscore_grade", brand: str = "brand_name"
) -> Column:
    """0.4 for a name, 0.3 for a grade and 0.3 for a brand; present means non-NULL."""
    weights = zip((name, grade, brand), COMPLETENESS_WEIGHTS.values())
    parts = [F.when(F.col(c).isNotNull(), F.lit(Decimal(str(w)))).otherwise(F.lit(Decimal("0.0"))) for c, w in weights]
    return (parts[0] + parts[1] + parts[2]).cast("decimal(3,2)")


def healthy_flag(grade: str = "nutriscore_grade") -> Column:
    """1 for grade a or b in any case, otherwise 0 (never NULL)."""
    return F.when(F.lower(F.col(grade)).isin(*HEALTHY_GRADES), 1).otherwise(0).cast("int")


def anomaly_flags(salt: str = "salt_100g", sugars: str = "sugars_100g", energy: str = "energy_kcal_100g") -> dict[str, Column]:
    """The three anomaly tests on two-place values; a NULL value fails its test."""
    return {
        "high_salt": F.coalesce(F.col(salt) > ANOMALY_LIMITS["salt_100g"], F.lit(False)),
        "high_sugars": F.coalesce(F.col(sugars) > ANOMALY_LIMITS["sugars_100g"], F.lit(False)),
        "high_energy": F.coalesce(F.col(energy) > ANOMALY_LIMITS["energy_kcal_100g"], F.lit(False)),
    }


def is_anomaly(salt: str = "salt_100g", sugars: str = "sugars_100g", energy: str = "energy_kcal_100g") -> Column:
    flags = anomaly_flags(salt, sugars, energy)
    return flags["high_salt"] | flags["high_sugars"] | flags["high_energy"]


def quality_issues(
    name: str = "product_name", grade: str = "nutriscore_grade", brand: str = "brand_name",
    salt: str = "salt_100g", sugars: str = "sugars_100g", energy: str = "energy_kcal_100g",
) -> Column:
    """JSON array of the quality rules a row trips, in rule order; '[]' when none."""
    flags = anomaly_flags(salt, sugars, energy)
    tripped = {
        "missing_name": F.col(name).isNull(),
        "missing_nutriscore": F.col(grade).isNull(),
        "missing_brand": F.col(brand).isNull(),
        **flags,
    }
    # Rule names need no escaping; concat_ws leaves out the NULLs of rules that hold.
    return F.concat(F.lit("["), F.concat_ws(",", *[F.when(tripped[r], F.lit(f'"{r}"')) for r in QUALITY_RULES]), F.lit("]"))
