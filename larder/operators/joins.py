"""Joins against small tables, broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Memory that a lookup may take on every executor.  Lookups hold one label and a
# few numbers per row; a label of 255 characters takes about 1 KB at most, which
# gives the rows that surely fit.  Past them the hint is left out: Spark measures
# the bytes and otherwise shuffles, splitting skewed keys.
BROADCAST_BYTES = 64 << 20
LONGEST_ROW_BYTES = 1_100
BROADCAST_ROW_LIMIT = BROADCAST_BYTES // LONGEST_ROW_BYTES


def sized(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The frame is persisted first so measuring it does not compute it twice.
    """
    df = df.persist()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` hinted for broadcast when its known row count is within ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df


def pairs_sharing(rows: DataFrame, key: str, value: str, part_rows: int = 10_000) -> DataFrame:
    """(a, b) for all values a < b that have a key in common, once for each common key.

    A key of more than ``part_rows`` rows is split: each part of its rows meets
    all of them in a task of its own.  Keys of one row never reach the join.
    """
    parts = F.ceil(F.count(F.lit(1)) / part_rows).cast("int")
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), parts.alias("_parts")).where("_rows > 1").drop("_rows")
    split = rows.join(shared, key)
    a = split.select(key, F.pmod(F.xxhash64(value), F.col("_parts")).cast("int").alias("_part"), F.col(value).alias("a"))
    b = split.select(key, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col(value).alias("b"))
    return a.join(b, [key, "_part"]).where("a < b").select("a", "b")
