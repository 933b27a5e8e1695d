"""Named queries over a folder of stored tables.

Every function takes a session and the folder holding the input tables
(``product_feed``, ``product_batch``, ``run_log``, ``dashboard_selection`` as
Parquet) and returns a DataFrame.  Each one runs over whole tables: the star is
rebuilt from the raw dump, so the work grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import reports, views
from larder.operators.cleaning import silver
from larder.operators.star import Star, build_star
from larder.schemas import DIM_BRAND_SCHEMA
from larder.session import checkpoint_dir
from larder.sources.files import read_raw, read_table
from larder.sources.sinks import replace_table
from larder.sources.stored_table import create_table, read_stored, reload_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "product_feed")


def silver_of(raw: DataFrame) -> DataFrame:
    """Silver as a stored table: later steps read only the columns they need instead of re-cleaning."""
    return replaced(silver(raw), "silver")


def star_of(spark: SparkSession, tables_dir: str) -> Star:
    return build_star(silver_of(feed(spark, tables_dir)))


def label_star_of(spark: SparkSession, tables_dir: str) -> Star:
    """The star without product keys: dimensions, lookups and unkeyed fact rows."""
    return build_star(silver_of(feed(spark, tables_dir)), number_products=False)


def kpi_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-column view; it shows no product keys, so none are numbered."""
    return views.all_kpi(build_star(silver_of(feed(spark, tables_dir)), number_products=False))


def scored_products_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slimmer view for reports that need no category, country or group sizes."""
    return views.scored_products(label_star_of(spark, tables_dir))


def replaced(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the table ``name`` of a fresh store and read back."""
    path = f"{scratch_store(df.sparkSession, 'datamart')}/{name}"
    replace_table(df, path)
    return df.sparkSession.read.parquet(path)


# --- silver and the star -------------------------------------------------------

def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_of(feed(spark, tables_dir))


def dim_time_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replaced(label_star_of(spark, tables_dir).dim_time, "dim_time")


def dim_brand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads the stored brand dimension: its rows are replaced, its definition stays."""
    path = f"{scratch_store(spark, 'datamart')}/dim_brand"
    create_table(spark, path, DIM_BRAND_SCHEMA)
    reload_table(label_star_of(spark, tables_dir).dim_brand, path)
    return read_stored(spark, path)


def dim_category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replaced(label_star_of(spark, tables_dir).dim_category, "dim_category")


def dim_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replaced(label_star_of(spark, tables_dir).dim_country, "dim_country")


def dim_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replaced(star_of(spark, tables_dir).dim_product, "dim_product")


def fact_nutrition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replaced(star_of(spark, tables_dir).fact, "fact_nutrition_snapshot")


# --- views and reports -------------------------------------------------------------

def reporting_kpi_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.reporting_kpi(build_star(silver_of(feed(spark, tables_dir)), number_products=False))


def all_kpi_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_of(spark, tables_dir)


def top_brands_ab_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_brands_ab_share(scored_products_of(spark, tables_dir))


def grade_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grade_by_category(kpi_of(spark, tables_dir))


def sugar_by_country_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sugar_by_country_category(kpi_of(spark, tables_dir))


def completeness_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completeness_by_brand(scored_products_of(spark, tables_dir))


def completeness_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completeness_by_week(scored_products_of(spark, tables_dir))


def nutrition_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nutrition_anomalies(scored_products_of(spark, tables_dir))


def anomalies_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.anomalies_by_country(kpi_of(spark, tables_dir))


def brand_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_scorecard(scored_products_of(spark, tables_dir))


def weekly_grade_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_grade_trend(scored_products_of(spark, tables_dir))


# --- dashboard -------------------------------------------------------------------

DEFAULT_SELECTION = "top_brands_default"


def dashboard_slice(spark: SparkSession, tables_dir: str, selection: str = DEFAULT_SELECTION) -> DataFrame:
    saved = read_table(spark, tables_dir, "dashboard_selection")
    return reports.dashboard_slice(kpi_of(spark, tables_dir), saved, selection)


def brand_totals(spark: SparkSession, tables_dir: str, selection: str = DEFAULT_SELECTION) -> DataFrame:
    return reports.brand_totals(dashboard_slice(spark, tables_dir, selection))


def brand_rank(spark: SparkSession, tables_dir: str, selection: str = DEFAULT_SELECTION) -> DataFrame:
    return reports.brand_rank(brand_totals(spark, tables_dir, selection))


def top_brands(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.top_brands(kpi_of(spark, tables_dir), n)


def top_brands_per_country(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.top_brands_per_country(kpi_of(spark, tables_dir), n)


def top_brands_by_year(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.top_brands_by_year(kpi_of(spark, tables_dir), n)


# --- run log -------------------------------------------------------------------------

def validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.runlog import validity_report as report

    return report(read_table(spark, tables_dir, "run_log"))


def run_log_step_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.runlog import step_summary

    return step_summary(read_table(spark, tables_dir, "run_log"))


def load_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.runlog import load_run_history as history

    return history(read_table(spark, tables_dir, "run_log"))


def check_steps_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_steps_logged as check

    return check(read_table(spark, tables_dir, "run_log"))


# --- raw-dump audits --------------------------------------------------------------

def product_latest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import product_latest_raw as latest

    return latest(feed(spark, tables_dir))


def rejected_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the cleaning drops, with their reason (the load writes them beside
    silver when asked with ``quarantine=True``)."""
    from larder.operators.profiling import rejected_rows

    return replaced(rejected_rows(feed(spark, tables_dir)), "rejected_rows")


def product_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import product_version_stats as stats

    return stats(feed(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import feed_quality_profile as profile

    return profile(feed(spark, tables_dir))


def nutrient_bounds_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import nutrient_bounds_audit as audit

    return audit(feed(spark, tables_dir))


def before_after_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import before_after_quality as compare

    raw = feed(spark, tables_dir)
    star = build_star(silver_of(raw))
    return compare(raw, star.keyed_products, star.dim_brand)


def brand_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import brand_spelling_variants as variants

    raw = feed(spark, tables_dir)
    star = build_star(silver_of(raw))
    return variants(raw, star.keyed_products, star.dim_brand)


def products_per_listed_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import products_per_listed_country as per_country

    return per_country(silver_of(feed(spark, tables_dir)))


def quality_issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import quality_issue_counts as counts

    return counts(label_star_of(spark, tables_dir).fact)


def approx_feed_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import approx_feed_cardinalities as approx

    return approx(feed(spark, tables_dir))


def approx_distinct_brands_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.profiling import approx_distinct_brands_per_country as approx

    star = label_star_of(spark, tables_dir)
    return approx(star.keyed_products, star.country_lookup, star.brand_lookup)


def brand_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.brand_matching import brand_merge_candidates as candidates

    star = label_star_of(spark, tables_dir)
    return candidates(star.dim_brand, star.keyed_products)


def product_country_bridge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Writes the link table and the unmatched country entries into ``store`` (a fresh folder if None); returns the links."""
    from larder.operators.countries import product_country_bridge as bridge

    store = store or scratch_store(spark, "countries")
    links, unmatched = bridge(star_of(spark, tables_dir).keyed_products, read_table(spark, tables_dir, "country_labels"))
    replace_table(links.select("code", "country_code", "product_sk", "country_name_fr", "is_first"), f"{store}/product_country")
    replace_table(unmatched, f"{store}/unmatched_countries")
    return spark.read.parquet(f"{store}/product_country")


def nutrient_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe changes over the dump and its delta together."""
    from larder.operators.versions import nutrient_change_history as changes

    return changes(feed(spark, tables_dir).unionByName(read_raw(spark, tables_dir, "product_batch")))


# --- data-quality checks -------------------------------------------------------------

def check_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_orphans as check

    return check(star_of(spark, tables_dir))


def check_unique_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_unique_barcodes as check

    return check(star_of(spark, tables_dir).dim_product)


def check_country_label(spark: SparkSession, tables_dir: str, label: str = "haïti") -> DataFrame:
    from larder.operators.quality import check_country_label as check

    return check(label_star_of(spark, tables_dir).dim_country, label)


def check_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_score_range as check

    return check(kpi_of(spark, tables_dir))


def check_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_volume as check

    star = label_star_of(spark, tables_dir)
    return check(views.all_kpi(star), star.keyed_products)


def check_healthy_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_healthy_flag as check

    return check(kpi_of(spark, tables_dir))


def check_salt_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import check_salt_ratio as check

    return check(kpi_of(spark, tables_dir))


def acceptance_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.quality import acceptance_checks as checks

    star = star_of(spark, tables_dir)
    log = read_table(spark, tables_dir, "run_log")
    return checks(star, views.all_kpi(star), star.keyed_products, log)


# --- loads --------------------------------------------------------------------------------

def scratch_store(spark: SparkSession, purpose: str) -> str:
    """A fresh store folder for one run, inside the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def build_datamart(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Full reload into ``store`` (a fresh folder if None); returns the seven log rows."""
    from larder.plans.datamart import load_datamart

    return load_datamart(
        feed(spark, tables_dir),
        store or scratch_store(spark, "datamart"),
        run_log=read_table(spark, tables_dir, "run_log"),
    )


def datamart_reload_with_batch(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Full reload over the stored dump and its delta together, latest version winning."""
    from larder.plans.datamart import load_datamart

    both = feed(spark, tables_dir).unionByName(read_raw(spark, tables_dir, "product_batch"))
    return load_datamart(
        both,
        store or scratch_store(spark, "datamart"),
        run_log=read_table(spark, tables_dir, "run_log"),
    )


# --- delta batches ------------------------------------------------------------------------

def batch_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delta batch cleaned and deduplicated like the dump."""
    return replaced(silver(read_raw(spark, tables_dir, "product_batch")), "batch_silver")


def _batch_applied(spark: SparkSession, tables_dir: str, mode: str) -> Star:
    """Load the dump into a fresh store, apply the delta batch as a new committed
    load (written to its own folder, step counts logged), and open the result."""
    from larder.plans.datamart import apply_batch, load_datamart, open_star

    store, log = scratch_store(spark, "datamart"), read_table(spark, tables_dir, "run_log")
    load_datamart(feed(spark, tables_dir), store, run_log=log)
    apply_batch(read_raw(spark, tables_dir, "product_batch"), store, mode, run_log=log)
    return open_star(spark, store)


def product_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 update of the stored product dimension from the delta batch."""
    return _batch_applied(spark, tables_dir, "type1").dim_product


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 update of the stored product dimension from the delta batch."""
    return _batch_applied(spark, tables_dir, "type2").dim_product


def product_history_backfill(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Writes the product dimension with its history over the dump and its delta, and the brand and
    category dimensions that it points to, into ``store`` (a fresh folder if None); returns the products."""
    from larder.operators.backfill import daily_versions, product_history_of

    store = store or scratch_store(spark, "history")
    both = feed(spark, tables_dir).unionByName(read_raw(spark, tables_dir, "product_batch"))
    replace_table(daily_versions(both), f"{store}/daily_versions")
    star = build_star(spark.read.parquet(f"{store}/daily_versions"), number_products=False)
    replace_table(star.dim_brand, f"{store}/dim_brand")
    replace_table(star.dim_category, f"{store}/dim_category")
    replace_table(product_history_of(star.keyed_products), f"{store}/dim_product")
    return spark.read.parquet(f"{store}/dim_product")


def weekly_catalogue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete the whole catalogue was at the end of each week, over the dump and its delta."""
    from larder.operators.catalogue import weekly_completeness

    return weekly_completeness(feed(spark, tables_dir).unionByName(read_raw(spark, tables_dir, "product_batch")))


def category_hierarchy(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Categories with their parents and products, subcategories included; writes the category dimension with its parent keys."""
    from larder.operators.category_tree import category_hierarchy as hierarchy, with_parents

    store = store or scratch_store(spark, "datamart")
    star = label_star_of(spark, tables_dir)
    replace_table(hierarchy(star.dim_category, star.keyed_products), f"{store}/category_hierarchy")
    found = spark.read.parquet(f"{store}/category_hierarchy")
    replace_table(with_parents(star.dim_category, found), f"{store}/dim_category")
    return found


def brand_range_as_of(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Products per brand on each date (by default every year's end from 2012 to 2025), from the backfilled history."""
    from larder.operators.backfill import YEAR_ENDS, brand_range_as_of as ranges

    store = scratch_store(spark, "history")
    history = product_history_backfill(spark, tables_dir, store)
    return ranges(history, spark.read.parquet(f"{store}/dim_brand"), YEAR_ENDS if dates is None else dates)


def datamart_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after a delta was loaded with history: closed versions keep their snapshot, new ones have their own."""
    return _batch_applied(spark, tables_dir, "type2").fact


def batch_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators.history import batch_change_detection as detect

    return detect(silver_of(feed(spark, tables_dir)), batch_silver(spark, tables_dir))


def fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after merging the delta batch's snapshots."""
    return _batch_applied(spark, tables_dir, "type1").fact


# --- streams ------------------------------------------------------------------------------

def _stream_into(spark: SparkSession, tables_dir: str, updates_of, purpose: str, keys: tuple[str, ...] = ("code",)) -> str:
    """Run a stream over the dump and its delta until consumed and merged; return its table folder."""
    from larder.streaming.feed_stream import dump_stream, maintain_table

    store = scratch_store(spark, purpose)
    maintain_table(updates_of(dump_stream(spark, tables_dir)), f"{store}/table", f"{store}/progress", list(keys))
    return f"{store}/table"


def stream_latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.streaming.feed_stream import latest_products_updates, read_latest_products

    return read_latest_products(spark, _stream_into(spark, tables_dir, latest_products_updates, "stream-latest"))


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.streaming.feed_stream import ingest_count_updates, read_ingest_counts

    return read_ingest_counts(spark, _stream_into(spark, tables_dir, ingest_count_updates, "stream-ingest"))


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.streaming.feed_stream import anomaly_alert_updates, read_anomaly_alerts

    return read_anomaly_alerts(spark, _stream_into(spark, tables_dir, anomaly_alert_updates, "stream-alerts", ("code", "last_modified_t")))


def stream_brand_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.streaming.feed_stream import brand_product_counts

    return brand_product_counts(stream_latest_products(spark, tables_dir))


def category_nutrient_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_nutrient_quantiles(kpi_of(spark, tables_dir))


def brand_grade_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_grade_mix_by_country(kpi_of(spark, tables_dir))
