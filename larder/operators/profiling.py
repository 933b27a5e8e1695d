"""Audits of the raw dump: versions, rejects, defect counts and spellings.

All of these run over every raw row.  Per-barcode work is expressed as
aggregations (partial aggregation before the shuffle) rather than per-code
windows, so a barcode with very many versions never lands whole in one task.
The one window here (the winning raw version) is a ``row_number`` filter that
Spark plans with a group limit on both sides of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import parse_decimal, parse_integer, round_half_up_ratio
from larder.functions.text import first_list_entry, fold, strip_spaces
from larder.operators.cleaning import (
    DEFAULT_BOUNDS,
    QUALITY_RULES,
    SALT_BOUNDS,
    SALT_PER_SODIUM,
    has_code,
)
from larder.operators.joins import sized
from larder.operators.keys import fold_members
from larder.schemas import NUTRIENTS, RAW_COLUMNS
from larder.session import stored

# Nutrient columns of the raw dump that are parsed as numbers.
RAW_NUTRIENTS = [
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "sugars_100g",
    "fiber_100g", "proteins_100g", "salt_100g", "sodium_100g",
]

# Without effect: exact copies are no longer written out again in chunks. Kept for callers that still set it.
COPIES_PER_CHUNK = 10_000


def _count() -> Column:
    return F.count(F.lit(1))


def _edit_time() -> Column:
    return parse_integer("last_modified_t")


def raw_version_order(columns: list[str] = RAW_COLUMNS) -> list[Column]:
    """Newest parsed edit time first (unparsable times last), then the smaller raw
    texts in column order, NULLs last.  Exact repeats are the only ties."""
    return [_edit_time().desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in columns if c != "code"]


def _ranked_versions(raw: DataFrame) -> DataFrame:
    w = Window.partitionBy("code").orderBy(*raw_version_order())
    return raw.where(has_code("code")).withColumn("_version", F.row_number().over(w))


def product_latest_raw(raw: DataFrame) -> DataFrame:
    """The latest raw row of each barcode, untransformed."""
    return _ranked_versions(raw).where("_version = 1").select(*RAW_COLUMNS)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, with reject_reason 'no_code' or 'superseded'.

    Together with the kept rows (one per valid barcode) they are exactly the dump.
    No barcode's rows are ranked in one task: the winner per barcode comes from
    the group-limited top-1 window, and every other stored row is a reject, among
    them further exact copies of the winner.
    """
    no_code = raw.where(~F.coalesce(has_code("code"), F.lit(False))).withColumn("reject_reason", F.lit("no_code"))
    # Stored, so that a row has the same number wherever it is read.
    rows = stored(raw.where(has_code("code")).select(*RAW_COLUMNS, F.monotonically_increasing_id().alias("_row")))
    versions = Window.partitionBy("code").orderBy(*raw_version_order(), "_row")
    winners = rows.withColumn("_version", F.row_number().over(versions)).where("_version = 1").select("_row")
    superseded = rows.join(winners, "_row", "left_anti").drop("_row").withColumn("reject_reason", F.lit("superseded"))
    return no_code.select(*RAW_COLUMNS, "reject_reason").unionByName(superseded)


def product_version_stats(raw: DataFrame) -> DataFrame:
    """Per barcode: versions, distinct versions, first and last edit, rows without a time."""
    per_version = (
        raw.where(has_code("code"))
        .groupBy(*RAW_COLUMNS)
        .agg(_count().alias("_copies"))
        .withColumn("_t", _edit_time())
    )
    return per_version.groupBy("code").agg(
        F.sum("_copies").cast("bigint").alias("versions"),
        _count().alias("distinct_versions"),
        F.min("_t").alias("first_edit"),
        F.max("_t").alias("last_edit"),
        F.sum(F.when(F.col("_t").isNull(), F.col("_copies")).otherwise(0)).cast("bigint").alias("null_edit_rows"),
    )


def _measures(df: DataFrame, names: list[str], key: str = "measure") -> DataFrame:
    """Turn a one-row frame of bigint counters into (measure, value) rows; sums over no rows are 0."""
    pairs = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({key}, value)")


def feed_quality_profile(raw: DataFrame) -> DataFrame:
    """Exact defect counts over every raw row, one (measure, value) row each."""
    energy = parse_decimal("energy_kcal_100g")
    fat = parse_decimal("fat_100g")
    salt = parse_decimal("salt_100g")
    sodium = parse_decimal("sodium_100g")
    salt_missing = salt.isNull() | ~salt.between(*SALT_BOUNDS)
    junk = reduce(
        lambda a, b: a + b,
        [F.when(F.col(c).isNotNull() & parse_decimal(c).isNull(), 1).otherwise(0) for c in RAW_NUTRIENTS],
    )
    row_level = raw.agg(
        _count().alias("raw_rows"),
        F.count_if(F.col("code").isNull()).alias("null_codes"),
        F.count_if(F.col("code").isNotNull() & ~has_code("code")).alias("blank_codes"),
        F.count_if(_edit_time().isNull()).alias("null_edit_times"),
        F.count_if(energy > 1000).alias("energy_above_1000"),
        F.count_if((fat < 0) | (fat > 100)).alias("fat_out_of_range"),
        F.count_if(salt.isNull() & sodium.isNotNull()).alias("salt_missing_sodium_present"),
        F.count_if(salt_missing & (sodium * F.lit(SALT_PER_SODIUM) > 100)).alias("imputed_salt_above_100"),
        F.sum(junk).cast("bigint").alias("junk_nutrient_values"),
    )
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(_count().alias("_copies"))
    duplicates = distinct_rows.agg(
        (F.sum("_copies") - _count()).cast("bigint").alias("exact_duplicate_rows")
    )
    # Per valid code: its greatest parsed time and how many distinct rows carry it.
    at_time = (
        distinct_rows.where(has_code("code"))
        .withColumn("_t", _edit_time())
        .groupBy("code", "_t")
        .agg(_count().alias("_rows"))
    )
    per_code = at_time.groupBy("code").agg(F.max_by("_rows", "_t").alias("_rows_at_latest"))
    codes = per_code.agg(
        _count().alias("distinct_valid_codes"),
        F.count_if(F.col("_rows_at_latest") >= 2).alias("tied_latest_codes"),
    )
    order = [
        "raw_rows", "null_codes", "blank_codes", "distinct_valid_codes", "tied_latest_codes",
        "null_edit_times", "energy_above_1000", "fat_out_of_range", "salt_missing_sodium_present",
        "imputed_salt_above_100", "exact_duplicate_rows", "junk_nutrient_values",
    ]
    parts = [
        _measures(row_level, [n for n in order if n in row_level.columns]),
        _measures(duplicates, ["exact_duplicate_rows"]),
        _measures(codes, ["distinct_valid_codes", "tied_latest_codes"]),
    ]
    return reduce(DataFrame.unionByName, parts).select("measure", F.col("value").cast("bigint"))


def nutrient_bounds_audit(raw: DataFrame) -> DataFrame:
    """Per silver nutrient over rows with a barcode: missing, out of range, imputed, kept."""
    rows = raw.where(has_code("code"))
    sodium = parse_decimal("sodium_100g")
    aggs: list[Column] = []
    names = []
    for c in NUTRIENTS + ["sodium_100g"]:
        v = parse_decimal(c)
        if c == "salt_100g":
            inside = v.between(*SALT_BOUNDS)
            imputed = (v.isNull() | ~inside) & sodium.isNotNull()
        elif c == "sodium_100g":
            inside = F.lit(True)
            imputed = F.lit(False)
        else:
            inside = v.between(*DEFAULT_BOUNDS[c])
            imputed = F.lit(False)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__missing"),
            F.count_if(v.isNotNull() & ~inside).alias(f"{c}__out_of_range"),
            F.count_if(imputed).alias(f"{c}__imputed"),
            F.count_if(v.isNotNull() & inside).alias(f"{c}__kept"),
        ]
        names.append(c)
    wide = rows.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__missing`, `{c}__out_of_range`, `{c}__imputed`, `{c}__kept`" for c in names
    )
    return wide.selectExpr(f"stack({len(names)}, {stacked}) as (nutrient, missing, out_of_range, imputed, kept)")


def before_after_quality(raw: DataFrame, silver: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Raw dump against cleaned datamart: volume, repeats, spellings, ranges, names."""
    names_missing = F.col("product_name").isNull() & F.col("product_name_fr").isNull() & F.col("product_name_en").isNull()
    out_of_range_raw = reduce(
        lambda a, b: a + b,
        [
            F.when(
                parse_decimal(c).isNotNull()
                & ~parse_decimal(c).between(*(SALT_BOUNDS if c == "salt_100g" else DEFAULT_BOUNDS[c])),
                1,
            ).otherwise(0)
            for c in NUTRIENTS
        ],
    )
    out_of_range_silver = reduce(
        lambda a, b: a + b,
        [
            F.when(
                F.col(c).isNotNull() & ~F.col(c).between(*(SALT_BOUNDS if c == "salt_100g" else DEFAULT_BOUNDS[c])), 1
            ).otherwise(0)
            for c in NUTRIENTS
        ],
    )
    before_rows = raw.agg(
        _count().alias("rows"),
        F.sum(out_of_range_raw).cast("bigint").alias("out_of_range_values"),
        F.count_if(names_missing).alias("missing_names"),
    )
    repeated_before = (
        raw.where(has_code("code")).groupBy("code").agg(_count().alias("n")).agg(F.count_if(F.col("n") > 1).alias("repeated_barcodes"))
    )
    spellings_before = (
        raw.select(strip_spaces("brands").alias("b")).where(F.col("b") != "").distinct().agg(_count().alias("brand_spellings"))
    )
    after_rows = silver.agg(
        _count().alias("rows"),
        F.sum(out_of_range_silver).cast("bigint").alias("out_of_range_values"),
        F.count_if(F.col("product_name").isNull()).alias("missing_names"),
    )
    repeated_after = silver.groupBy("code").agg(_count().alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("repeated_barcodes")
    )
    spellings_after = dim_brand.agg(_count().alias("brand_spellings"))
    order = ["rows", "repeated_barcodes", "brand_spellings", "out_of_range_values", "missing_names"]

    def side(parts: list[DataFrame], label: str) -> DataFrame:
        stacked = [_measures(p, list(p.columns)) for p in parts]
        return reduce(DataFrame.unionByName, stacked).withColumnRenamed("value", label)

    before = side([before_rows, repeated_before, spellings_before], "before")
    after = side([after_rows, repeated_after, spellings_after], "after")
    # Both sides have exactly the five measures: a join of 5 x 5 labelled rows.
    joined = before.join(after, "measure")
    return joined.select("measure", F.col("before").cast("bigint"), F.col("after").cast("bigint")).orderBy(
        F.array_position(F.array(*[F.lit(m) for m in order]), F.col("measure"))
    )


def brand_spelling_variants(raw: DataFrame, silver: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Brand members that merge several raw spellings (case kept), with their products."""
    raw_spellings = (
        raw.where(has_code("code"))
        .select(strip_spaces("brands").alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
        .withColumn("_folded", fold(F.lower("spelling")))
    )
    members = dim_brand.select("brand_name", fold("brand_name").alias("_folded"))
    spellings = raw_spellings.join(members, "_folded").groupBy("brand_name").agg(_count().alias("raw_spellings"))
    products = (
        silver.where(F.col("brand_name").isNotNull())
        .groupBy(fold("brand_name").alias("_folded"))
        .agg(_count().alias("products"))
        .join(members, "_folded")
        .select("brand_name", "products")
    )
    return spellings.where(F.col("raw_spellings") > 1).join(products, "brand_name", "left").select(
        "brand_name", "raw_spellings", F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products")
    )


def products_per_listed_country(silver: DataFrame) -> DataFrame:
    """Products per country label, counting every listed country of a product.

    Entries are trimmed and lower-cased; labels equal ignoring case and accents
    merge under their smallest spelling.  A label repeated in one product
    counts once; first_listed counts products whose first non-empty entry it is.
    """
    entries = F.filter(
        F.transform(F.split(F.col("countries_multi"), ","), lambda x: F.lower(F.trim(x))), lambda x: x != ""
    )
    listed = silver.select("code", entries.alias("_entries")).where(F.size("_entries") > 0)
    exploded = listed.select(
        "code",
        F.posexplode("_entries").alias("_pos", "spelling"),
    )
    # One row per distinct spelling; broadcast after a size check so the most
    # common country is never a skewed shuffle key.
    mapping = sized(fold_members(exploded, "spelling"))
    pairs = (
        exploded.join(mapping, "spelling")
        .groupBy("code", "member")
        .agg(F.max((F.col("_pos") == 0).cast("int")).alias("_first"))
    )
    return pairs.groupBy(F.col("member").alias("country_label")).agg(
        _count().alias("products"),
        F.sum("_first").cast("bigint").alias("first_listed"),
    )


def quality_issue_counts(fact: DataFrame) -> DataFrame:
    """Fact rows tripping each quality rule (every rule listed), with their share."""
    issues = F.from_json(F.col("quality_issues_json"), "array<string>")
    wide = fact.agg(
        _count().alias("_facts"),
        *[F.count_if(F.array_contains(issues, rule)).alias(rule) for rule in QUALITY_RULES],
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    long = wide.selectExpr("_facts", f"stack({len(QUALITY_RULES)}, {pairs}) as (rule, products)")
    return long.select(
        "rule",
        F.col("products").cast("bigint"),
        round_half_up_ratio(F.col("products") * 100, F.col("_facts")).alias("share_pct"),
    )


def approx_feed_cardinalities(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct codes, brands, edit days and first countries of the dump.

    HyperLogLog sketches (about 1% relative error at lgConfigK=14) are built per
    partition and merged, so no distinct set is ever shuffled.
    """
    from larder.functions.dates import day_from_epoch

    def estimate(c: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    brand = F.lower(strip_spaces("brands"))
    country = first_list_entry("countries")
    return raw.agg(
        estimate(F.when(has_code("code"), F.col("code"))).alias("distinct_codes"),
        estimate(F.when(brand != "", brand)).alias("distinct_brands"),
        estimate(F.unix_date(day_from_epoch(_edit_time()))).alias("distinct_edit_days"),
        estimate(F.when(country != "", country)).alias("distinct_first_countries"),
    )


def approx_distinct_brands_per_country(
    silver: DataFrame, country_lookup: DataFrame, brand_lookup: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct brand members per first-country member.

    One HyperLogLog sketch per country; sketches are exact in their sparse
    range (well above 100 members), so small countries get exact counts.
    """
    rows = (
        silver.select(first_list_entry("countries_multi").alias("_country"), "brand_name")
        .join(country_lookup.select(F.col("spelling").alias("_country"), "country_code"), "_country")
        .join(brand_lookup.select(F.col("spelling").alias("brand_name"), "brand_sk"), "brand_name", "left")
    )
    return rows.groupBy("country_code").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("brand_sk", lg_config_k)), F.lit(0)).cast("double").alias("brands")
    )
