"""Loads outlive a broken log, history outlives overwrites, and streams read tables stored as folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from larder.operators.history import key_batch, product_upsert
from larder.plans import jobs


def test_overwriting_leaves_closed_versions_alone(spark, data_root):
    star = jobs.star_of(spark, os.path.join(data_root, "sf0.001"))
    code = star.dim_product.orderBy("code").first()["code"]
    one = star.dim_product.where(F.col("code") == code)
    closed = one.withColumns({"product_sk": F.lit(10**6).cast("bigint"), "product_name": F.lit("old name"),
                              "is_current": F.lit(False), "effective_to": F.lit(dt.date(2026, 1, 1))})
    stored = one.unionByName(closed.select(one.columns))
    batch = jobs.silver_of(jobs.feed(spark, os.path.join(data_root, "sf0.001"))).where(F.col("code") == code).withColumn("product_name", F.lit("new name"))
    after = product_upsert(stored, key_batch(batch, star.dim_brand, star.dim_category)).collect()
    assert sorted((r["is_current"], r["product_name"]) for r in after) == [(False, "old name"), (True, "new name")]


def test_streams_read_files_and_folders_alike(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    parts = tempfile.mkdtemp(prefix="larder-parts-", dir="/tmp")
    for name in ("product_feed", "product_batch"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for job in (jobs.stream_ingest_counts, jobs.stream_latest_products, jobs.stream_anomaly_alerts, jobs.stream_brand_product_counts):
        one, other = job(spark, tables), job(spark, parts)
        assert one.count() > 0
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
