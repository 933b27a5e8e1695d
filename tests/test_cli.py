"""The command line loads a folder of tables, applies its delta and writes a report."""

from __future__ import annotations

import os
import tempfile

from larder.__main__ import main


def test_load_apply_and_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="larder-cli-", dir="/tmp")
    store, out = os.path.join(work, "mart"), os.path.join(work, "report")
    assert main(["load", "--tables", tables, "--store", store]) == 0
    assert main(["apply-batch", "--tables", tables, "--store", store, "--mode", "type1"]) == 0
    assert main(["report", "top_brands_ab_share", "--store", store, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10
    checks = os.path.join(work, "checks")
    assert main(["report", "acceptance_checks", "--store", store, "--out", checks]) == 0
    passed = {r["check_name"]: r["passed"] for r in spark.read.parquet(checks).collect()}
    assert len(passed) == 8 and passed["check_orphans"] and passed["check_volume"] and passed["check_steps_logged"]
    validity = os.path.join(work, "validity")
    assert main(["report", "validity_report", "--store", store, "--out", validity]) == 0
    assert spark.read.parquet(validity).count() == 14  # seven steps each of the load and of the batch
