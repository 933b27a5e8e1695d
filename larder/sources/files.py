"""File sources: Parquet tables and the tab-separated product dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import conform_raw


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str = "product_feed") -> DataFrame:
    """A stored raw dump (or delta) as its 23 text columns."""
    return conform_raw(read_table(spark, tables_dir, name))


def read_tsv_dump(spark: SparkSession, path: str, quote: str | None = None) -> DataFrame:
    """Read a tab-separated dump with a header, every field as text.

    No type inference (it costs a full extra scan and turns '0001' into 1).
    Columns are then selected by name, so extra or reordered fields are
    harmless.  Pass ``quote=''`` when fields may open with an unmatched quote,
    which would otherwise swallow the following tabs.
    """
    reader = spark.read.option("sep", "\t").option("header", "true").option("inferSchema", "false")
    if quote is not None:
        reader = reader.option("quote", quote)
    return conform_raw(reader.csv(path))


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated dump line by line: the 23 raw columns, and ``broken_line``.

    Every file at ``path`` begins with the same header line, whose names decide
    which field is which.  Lines end at line feeds only, and quote marks are
    ordinary characters.  A line with as many fields as the header gives its
    fields as text, empty ones as NULL.  Any other line would shift values into
    other columns: it is kept whole in ``broken_line``, and its columns are NULL.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    header = lines.first()
    if header is None:
        raise ValueError(f"{path} has no header line")
    names = header["value"].split("\t")
    lines = lines.select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_place"))
    # One row for each file: its first line, told apart from later lines with the same text by its place.
    first = lines.where((F.col("_start") == 0) & (F.col("value") == header["value"])).groupBy("_file").agg(F.min("_place").alias("_place"))
    records = lines.join(F.broadcast(first.select("_place")), "_place", "left_anti")
    fields = F.split("value", "\t", -1)
    sound = F.size(fields) == len(names)
    columns = [F.when(sound & (fields[i] != ""), fields[i]).alias(name) for i, name in enumerate(names)]
    broken = F.when(~sound, F.col("value"))
    rows = records.select(*columns, broken.alias("broken_line"))
    return conform_raw(rows, "broken_line")


def ingest_dump(spark: SparkSession, path: str, store: str) -> dict[str, int]:
    """Write a dump's sound rows as the table ``product_feed`` and its broken lines beside it; returns the rows of both."""
    rows = read_dump_lines(spark, path)
    tables = {
        "product_feed": rows.where("broken_line is null").drop("broken_line"),
        "broken_lines": rows.where("broken_line is not null").select("broken_line"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(table_path(store, name))
    return {name: read_table(spark, store, name).count() for name in tables}
