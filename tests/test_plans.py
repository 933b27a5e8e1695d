"""Plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import os

import pytest

from larder.operators import star
from larder.operators.cleaning import completeness_score, quality_issues, silver
from larder.plans import jobs
from tests.rows import product, raw


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _rows_gathered_on_one_task(df, capsys) -> list[str]:
    """Single-partition exchanges that do not feed a global aggregate of partial results."""
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and not (i > 0 and "Aggregate" in lines[i - 1]):
            bad.append(line.strip())
    return bad


def test_silver_limits_versions_before_the_shuffle_and_prunes_columns(spark, data_root, capsys):
    plan = _plan(silver(jobs.feed(spark, os.path.join(data_root, "sf0.01"))), capsys)
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "ingredients_text" not in read_schema and "creator" not in read_schema
    assert "SinglePartition" not in plan


def test_silver_sorts_versions_by_a_number_before_their_barcode(spark, data_root, capsys):
    silver(jobs.feed(spark, os.path.join(data_root, "sf0.001"))).explain("formatted")
    sorts = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Arguments: [_w0")]
    assert any("ASC NULLS FIRST, code" in line for line in sorts)


@pytest.mark.parametrize(
    "name",
    ["fact_nutrition_table", "all_kpi_view", "top_brands_per_country", "top_brands_by_year",
     "brand_scorecard", "product_version_stats", "feed_quality_profile"],
)
def test_no_python_and_no_single_partition_shuffle(spark, data_root, capsys, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df, capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _rows_gathered_on_one_task(df, capsys) == []


@pytest.mark.parametrize("name", ["top_brands_per_country", "top_brands_by_year"])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_view_joins_dimensions_without_shuffling_the_view(spark, data_root, capsys):
    plan = _plan(jobs.all_kpi_view(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "SortMergeJoin" not in plan


def test_reports_leave_out_what_they_do_not_read(spark, data_root, capsys):
    plan = _plan(jobs.top_brands_ab_share(spark, os.path.join(data_root, "sf0.001")), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "nutriscore_grade" in line]
    assert len(scans) == 1 and "countries_multi" not in scans[0]


def test_products_are_numbered_before_they_meet_their_labels(spark, monkeypatch):
    seen = []
    number = star.number_rows_counted
    monkeypatch.setattr(star, "number_rows_counted", lambda df, *args, **more: seen.append(df.columns) or number(df, *args, **more))
    built = star.build_star(silver(raw(spark, [product("2", brands="b"), product("1", brands="a")])))
    assert len(seen) == 1 and "brand_sk" not in seen[0]
    assert sorted((r["code"], r["product_sk"], r["brand_sk"]) for r in built.dim_product.collect()) == [("1", 1, 1), ("2", 2, 2)]


def test_labels_are_made_distinct_without_a_row_for_each_product_and_label(spark, monkeypatch, capsys):
    plans = []
    store = star.stored
    monkeypatch.setattr(star, "stored", lambda df: plans.append(_plan(df, capsys)) or store(df))
    star.label_members(silver(raw(spark, [product("1", brands="a"), product("2", brands="A")])))
    assert len(plans) == 1 and "Generate" not in plans[0]


def test_fact_values_need_no_json_writer_and_no_division(spark, capsys):
    rows = spark.createDataFrame([(None, "a", "b", 30.0, 1.0, 950.0)],
                                 "product_name string, nutriscore_grade string, brand_name string, salt_100g double, sugars_100g double, energy_kcal_100g double")
    values = rows.select(quality_issues().alias("issues"), completeness_score().alias("score"))
    plan = _plan(values, capsys)
    assert "StructsToJson" not in plan and " / " not in plan
    assert [(r["issues"], str(r["score"])) for r in values.collect()] == [('["missing_name","high_salt","high_energy"]', "0.60")]
