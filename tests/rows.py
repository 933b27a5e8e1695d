"""Small hand-built inputs for unit tests (all products are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw dump with every column as text; unspecified fields are NULL."""
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def product(code: str, t: int | None = 1700000000, **fields) -> dict:
    """One raw version with a barcode, an edit time and a brand unless overridden."""
    row = {"code": code, "last_modified_t": None if t is None else str(t), "brands": "acme",
           "product_name": f"name {code}"}
    row.update(fields)
    return row
