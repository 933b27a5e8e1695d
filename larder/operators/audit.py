"""Audit of a star as it lies in storage: do its tables belong together?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.star import Star


def _result(name: str, checked: Column, violations: Column) -> Column:
    """A check's result from two columns to add up; no rows count as 0."""
    zero = F.lit(0)
    return F.struct(F.lit(name).alias("check_name"), F.coalesce(F.sum(checked), zero).alias("checked"), F.coalesce(F.sum(violations), zero).alias("violations"))


def _results(rows: DataFrame, *results: Column) -> DataFrame:
    """One row for each of ``results``, all taken in one pass over ``rows``."""
    return rows.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _counted(table: DataFrame, key: str, rows: str, *more: Column) -> DataFrame:
    """How often each ``key`` occurs in ``table``, as ``rows``, with ``more`` aggregates."""
    return table.groupBy(F.col(key).alias(f"{rows}_key")).agg(F.count(F.lit(1)).alias(rows), *more)


def _unmatched(rows: str, others: str) -> Column:
    """The rows of a key that the other table lacks, else 0."""
    return F.when(F.col(others).isNull(), F.col(rows)).otherwise(0)


def _references(name: str, table: DataFrame, key: str, dimension: DataFrame, dimension_key: str) -> DataFrame:
    """Checks that every non-NULL ``key`` of ``table`` occurs in ``dimension``."""
    used, members = _counted(table.where(F.col(key).isNotNull()), key, "used"), _counted(dimension, dimension_key, "members")
    return _results(used.join(members, F.col("used_key") == F.col("members_key"), "left"), _result(name, F.col("used"), _unmatched("used", "members")))


def audit_star(star: Star) -> DataFrame:
    """One row for each check of stored tables: rows examined, rows that fail, and whether none does.

    A reload that stopped leaves tables of two runs side by side.  Their keys
    then miss each other, or meet on other products, which shows where a fact
    records a missing name and its product has one, or the other way round.

    Rows are counted by key before tables meet, and each two tables meet once
    for all checks between them.
    """
    products, facts = star.dim_product, star.fact
    missing = F.coalesce(F.array_contains(F.from_json("quality_issues_json", "array<string>"), "missing_name"), F.lit(False))
    by_product = _counted(facts, "product_sk", "facts", F.count_if(missing).alias("says_nameless")).join(
        _counted(products, "product_sk", "products", F.bool_or(F.col("product_name").isNull()).alias("nameless")),
        F.col("facts_key") == F.col("products_key"), "full")
    by_day = _counted(facts.where("time_sk is not null"), "time_sk", "facts").join(
        _counted(star.dim_time, "time_sk", "days"), F.col("facts_key") == F.col("days_key"), "full")
    both = F.col("facts").isNotNull() & F.col("products").isNotNull()
    wrong_name = F.when(F.col("nameless"), F.col("facts") - F.col("says_nameless")).otherwise(F.col("says_nameless"))
    checks = [
        _results(
            by_product,
            _result("fact_product", F.col("facts"), _unmatched("facts", "products")),
            _result("product_fact", F.col("products"), _unmatched("products", "facts")),
            _result("fact_name", F.when(both, F.col("facts")), F.when(both, wrong_name)),
        ),
        _results(by_day, _result("fact_time", F.col("facts"), _unmatched("facts", "days")), _result("time_fact", F.col("days"), _unmatched("days", "facts"))),
        _references("product_brand", products, "brand_sk", star.dim_brand, "brand_sk"),
        _references("product_category", products, "primary_category_sk", star.dim_category, "category_sk"),
        _results(_counted(products.where("is_current"), "code", "products"),
                 _result("product_code", F.col("products"), F.when(F.col("products_key").isNotNull() & (F.col("products") > 1), F.col("products")))),
    ]
    return reduce(DataFrame.unionByName, checks).withColumn("passed", F.col("violations") == 0)
