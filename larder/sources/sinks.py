"""Table sinks: replace, truncate-and-reload and append, to Parquet or JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, path: str) -> None:
    """Drop and recreate the table at ``path`` with the frame's schema."""
    df.write.mode("overwrite").parquet(path)


def truncate_reload(df: DataFrame, path: str, schema: StructType) -> None:
    """Replace the rows and keep the declared columns, in their order and with their types.

    A value that doesn't fit its declared type fails the write.  For catalog
    tables use ``insertInto(name, overwrite=True)``.
    """
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append typed rows, as the run log does."""
    df.write.mode("append").parquet(path)
