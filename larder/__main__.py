"""Command line: ``spark-submit -m larder`` or ``python -m larder``.

    python -m larder load --dump dump.tsv --store s3://bucket/mart
    python -m larder load --tables /data/tables --store /data/mart --quarantine
    python -m larder apply-batch --dump delta.tsv --store /data/mart --mode type2
    python -m larder report top_brands_ab_share --store /data/mart --out /data/reports/ab

The session must name a shared ``spark.checkpoint.dir`` when run on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from larder.operators import reports, views
from larder.operators.quality import acceptance_checks
from larder.operators.runlog import validity_report
from larder.plans.datamart import apply_batch, load_datamart, open_silver, open_star, stored_log
from larder.session import build_session
from larder.sources.files import read_raw, read_tsv_dump

# Reports that run over the 24-column view of the latest committed load.
VIEW_REPORTS = {
    "top_brands_ab_share": reports.top_brands_ab_share,
    "grade_by_category": reports.grade_by_category,
    "sugar_by_country_category": reports.sugar_by_country_category,
    "completeness_by_brand": reports.completeness_by_brand,
    "completeness_by_week": reports.completeness_by_week,
    "nutrition_anomalies": reports.nutrition_anomalies,
    "anomalies_by_country": reports.anomalies_by_country,
    "brand_scorecard": reports.brand_scorecard,
    "weekly_grade_trend": reports.weekly_grade_trend,
    "top_brands": reports.top_brands,
    "top_brands_per_country": reports.top_brands_per_country,
    "top_brands_by_year": reports.top_brands_by_year,
    "brand_grade_mix_by_country": reports.brand_grade_mix_by_country,
    "category_nutrient_quantiles": reports.category_nutrient_quantiles,
}

# Reports on the store itself: its run log, and all quality checks of its latest load.
STORE_REPORTS = ("acceptance_checks", "validity_report")


def _report(spark, name: str, store: str):
    if name == "validity_report":
        return validity_report(stored_log(spark, store))
    star = open_star(spark, store)
    kpi = views.all_kpi(star)
    if name == "acceptance_checks":
        return acceptance_checks(star, kpi, open_silver(spark, store), stored_log(spark, store))
    return VIEW_REPORTS[name](kpi)


def _source(spark, args, table: str):
    if args.dump:
        return read_tsv_dump(spark, args.dump, quote=args.quote)
    if args.tables:
        return read_raw(spark, args.tables, table)
    raise SystemExit("give --dump (tab-separated file) or --tables (folder of Parquet tables)")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "apply-batch"):
        p = sub.add_parser(name)
        p.add_argument("--dump", help="tab-separated dump with a header")
        p.add_argument("--tables", help="folder of Parquet tables (product_feed, product_batch)")
        p.add_argument("--quote", default=None, help="quote character of the dump ('' for none)")
        p.add_argument("--store", required=True, help="datamart folder")
        p.add_argument("--run-date", type=dt.date.fromisoformat, default=None, help="date of the run (default: today, UTC)")
    sub.choices["load"].add_argument("--quarantine", action="store_true", help="write rejected rows beside silver")
    sub.choices["apply-batch"].add_argument("--mode", choices=["type1", "type2"], default="type1")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted([*VIEW_REPORTS, *STORE_REPORTS]))
    rep.add_argument("--store", required=True)
    rep.add_argument("--out", help="write the report as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = build_session(f"larder-{args.command}")
    if args.command != "report":
        now = dt.datetime.now(dt.timezone.utc)
        when = {"run_date": args.run_date or now.date(), "run_time": now}
    if args.command == "load":
        log = load_datamart(_source(spark, args, "product_feed"), args.store, quarantine=args.quarantine, **when)
        log.show(truncate=False)
    elif args.command == "apply-batch":
        apply_batch(_source(spark, args, "product_batch"), args.store, args.mode, **when).show(truncate=False)
    else:
        result = _report(spark, args.name, args.store)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
