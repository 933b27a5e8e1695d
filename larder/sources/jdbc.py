"""JDBC source and sinks for a relational datamart store.

The caller supplies the URL, driver and credentials; nothing here names a
database.  Reads of large tables are split into parallel range scans on a
numeric key so no single task pulls a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    columns: list[str] | None = None,
    where: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a stored table back with an optional projection and filter.

    The projection and filter are pushed into the database query.  Give a
    numeric ``partition_column`` with bounds to scan large tables in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    truncate: bool = False,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``.

    ``mode='overwrite'`` with ``truncate=False`` drops and recreates the table;
    with ``truncate=True`` it empties the table and keeps its definition;
    ``mode='append'`` adds rows.  Writers run in parallel, one connection per
    partition, capped by ``num_partitions``.
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
