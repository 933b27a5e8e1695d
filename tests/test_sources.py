"""Readers and sinks: the tab-separated dump, Parquet round trips, conforming."""

from __future__ import annotations

import os
import tempfile

from larder.schemas import DIM_BRAND_SCHEMA, RAW_COLUMNS, conform
from larder.sources.files import ingest_dump, read_table, read_tsv_dump
from larder.sources.sinks import append_rows, replace_table, truncate_reload


def test_tsv_dump_keeps_text_and_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="larder-tsv-", dir="/tmp")
    path = os.path.join(folder, "dump.tsv")
    # Made-up dump: columns out of order, one extra column, hyphenated nutrient names.
    header = ["extra", "energy-kcal_100g", "code", "brands", "saturated-fat_100g", "last_modified_t"]
    lines = ["\t".join(header), "x\t120\t0001\tAcme\t1.5\t1700000000", "y\t\t001\t\t\t"]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_tsv_dump(spark, path).collect()
    assert [r["code"] for r in rows] == ["0001", "001"]
    assert rows[0]["energy_kcal_100g"] == "120" and rows[0]["saturated_fat_100g"] == "1.5"
    assert rows[1]["brands"] is None and rows[0]["product_name_fr"] is None
    assert list(rows[0].asDict()) == RAW_COLUMNS


def test_unmatched_quote_can_be_read_literally(spark):
    folder = tempfile.mkdtemp(prefix="larder-tsv-", dir="/tmp")
    path = os.path.join(folder, "dump.tsv")
    with open(path, "w") as f:
        f.write("code\tproduct_name\tbrands\n1\t\"Quoted name\tacme\n2\tplain\tother\n")
    rows = read_tsv_dump(spark, path, quote="").collect()
    assert [(r["code"], r["brands"]) for r in rows] == [("1", "acme"), ("2", "other")]


def test_sinks_replace_truncate_and_append(spark):
    folder = tempfile.mkdtemp(prefix="larder-sink-", dir="/tmp")
    path = os.path.join(folder, "dim_brand")
    first = spark.createDataFrame([(1, "a"), (2, "b")], DIM_BRAND_SCHEMA)
    replace_table(first, path)
    assert spark.read.parquet(path).count() == 2
    reordered = spark.createDataFrame([("c", 3)], "brand_name string, brand_sk int")
    truncate_reload(reordered, path, DIM_BRAND_SCHEMA)
    back = spark.read.parquet(path)
    assert back.dtypes == [("brand_sk", "bigint"), ("brand_name", "string")] and back.count() == 1
    append_rows(conform(reordered, DIM_BRAND_SCHEMA), path)
    assert spark.read.parquet(path).count() == 2


def test_conform_fills_missing_columns_with_typed_nulls(spark):
    df = spark.createDataFrame([("7", "x")], "brand_sk string, junk string")
    out = conform(df, DIM_BRAND_SCHEMA)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in DIM_BRAND_SCHEMA]
    assert out.first().asDict() == {"brand_sk": 7, "brand_name": None}


def test_broken_lines_are_set_aside_whole(spark):
    folder = tempfile.mkdtemp(prefix="larder-tsv-", dir="/tmp")
    header = "code\textra\tbrands\tenergy-kcal_100g"
    # A made-up dump in two files: a line repeats the header, others have too many or too few fields.
    files = {"a.tsv": [header, "0001\tx\t\"Acme\t12", "2\tx\t\t", header, "3\tx\tacme\t1\t", "", "4\r\tx\ty\tz"], "b.tsv": [header, "short\t1"]}
    os.makedirs(f"{folder}/dump")
    for name, lines in files.items():
        with open(f"{folder}/dump/{name}", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    assert ingest_dump(spark, f"{folder}/dump", folder) == {"product_feed": 4, "broken_lines": 3}
    rows = read_table(spark, folder, "product_feed")
    assert rows.columns == RAW_COLUMNS
    got = {(r["code"], r["brands"], r["energy_kcal_100g"]) for r in rows.collect()}
    assert got == {("0001", '"Acme', "12"), ("2", None, None), ("code", "brands", "energy-kcal_100g"), ("4\r", "y", "z")}
    assert {r[0] for r in read_table(spark, folder, "broken_lines").collect()} == {"3\tx\tacme\t1\t", "", "short\t1"}
