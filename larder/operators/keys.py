"""Deduplication, label folding and dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import fold
from larder.session import stored


def distinct_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Remove exact duplicates, or keep one row per key."""
    return df.dropDuplicates(keys) if keys else df.distinct()


def fold_members(df: DataFrame, column: str) -> DataFrame:
    """Map each spelling of ``column`` to its member.

    Spellings equal ignoring case and accents form one member, named by the
    smallest spelling in code-point order.  Returns (spelling, member) with one
    row per distinct spelling.  A plain binary ``distinct`` runs first (hash
    aggregate with map-side combine), so the collation-aware grouping only ever
    sees the much smaller set of distinct spellings.
    """
    spellings = df.select(F.col(column).alias("spelling")).where(F.col("spelling").isNotNull()).distinct()
    return spellings.withColumn("member", F.min("spelling").over(Window.partitionBy(fold("spelling"))))

def number_rows_grouped(
    df: DataFrame,
    order: list[Column | str],
    name: str,
    group: str | None = None,
    offset: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, dict]:
    """Number rows 1..n (plus ``offset``) in the total order ``order``, restarting
    per value of ``group`` if given; return the frame and the row count per group.

    A global ``row_number()`` over an unpartitioned window would move every row
    to a single task.  Instead rows are range-partitioned on (group, order) and
    sorted within partitions; a row's place inside its partition comes from
    ``monotonically_increasing_id``.  Per-partition sizes (one row per partition
    and group, so bounded by the partition count, not by the data) are gathered
    to turn places into numbers by joining a small table.  Range bounds are
    sampled, so the partitioned frame is stored in the shared checkpoint folder
    first: the sizing pass and the numbering pass then see the same rows in the
    same places, even if executors are lost in between.
    """
    full_order = ([F.col(group).asc()] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order]
    group_col = (F.col(group) if group else F.lit(None)).cast("string")
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges into fewer partitions; merged ranges stay in order, so numbering
    # by partition id and place remains correct.
    ranged = df.repartitionByRange(num_partitions, *full_order) if num_partitions else df.repartitionByRange(*full_order)
    ordered = stored(
        ranged
        .sortWithinPartitions(*full_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_group", group_col)
    )
    stats = ordered.groupBy("_part", "_group").agg(F.count(F.lit(1)).alias("size"), F.min("_pos").alias("first"))
    shifts: list[tuple] = []
    totals: dict = {}
    for row in sorted(stats.collect(), key=lambda r: r["_part"]):
        before = totals.get(row["_group"], 0)
        shifts.append((row["_part"], row["_group"], before - row["first"] + 1 + offset))
        totals[row["_group"]] = before + row["size"]
    # One short row per partition and group, so it always fits a broadcast.
    ranges = F.broadcast(df.sparkSession.createDataFrame(shifts, "_range int, _of string, _shift bigint"))
    same_range = (F.col("_part") == F.col("_range")) & F.col("_group").eqNullSafe(F.col("_of"))
    numbered = ordered.join(ranges, same_range).withColumn(name, F.col("_pos") + F.col("_shift"))
    return numbered.drop("_part", "_pos", "_group", "_range", "_of", "_shift"), totals


def number_rows_counted(
    df: DataFrame,
    order: list[Column | str],
    name: str,
    offset: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number rows 1..n (plus ``offset``) in the total order ``order``; also return n."""
    numbered, totals = number_rows_grouped(df, order, name, None, offset, num_partitions)
    return numbered, sum(totals.values())


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    name: str,
    offset: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n (plus ``offset``) in the total order ``order``; see ``number_rows_grouped``."""
    return number_rows_counted(df, order, name, offset, num_partitions)[0]
