"""Continuous maintenance of the cleaned dump as dump files or deltas arrive.

Each job is a stateful streaming aggregation: Spark keeps one state row per key
(barcode, or barcode and edit time) in its checkpointed state store, and each
micro-batch emits only the keys it changed ("update" mode).  A ``foreachBatch``
sink writes those rows under ``<table>/changes/batch_id=<n>``, replacing that
folder, so a micro-batch replayed after a failure rewrites the same rows instead
of adding them.  Readers take, per key, the row of the highest batch id.  Because
the state only ever moves to a better version, that row is the current one, and
the result does not depend on arrival order, batch boundaries or restarts.

When its input is consumed, a run merges the changes into one row for each key
under ``<table>/merged`` and removes the changes that it wrote itself.  Readers
skip whatever is merged already, also changes that a stopped run left behind.
State is kept in RocksDB, on the executors' disks instead of in their memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from larder.functions.numbers import to_money
from larder.functions.text import fold
from larder.operators.cleaning import ANOMALY_LIMITS, clean_rows, has_code
from larder.schemas import RAW_SCHEMA, SILVER_COLUMNS
from larder.sources.folders import delete_folder, path_exists

# Files of the dump and of its deltas inside a folder of tables.
DUMP_FILES = "product_{feed,batch}.parquet"


def dump_stream(spark: SparkSession, folder: str, pattern: str = DUMP_FILES, files_per_batch: int = 1_000) -> DataFrame:
    """Raw dump rows as a stream of the tables in ``folder`` matching ``pattern``.

    A table is one Parquet file or a folder of part files.
    """
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{pattern}")
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_writer(table: str, written: list[int] | None = None) -> Callable[[DataFrame, int], None]:
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}")
        if written is not None:
            written.append(batch_id)

    return write


def run_upserts(updates: DataFrame, table: str, progress: str, written: list[int] | None = None) -> StreamingQuery:
    """Start ``updates`` (an update-mode aggregation) writing into ``table``,
    keeping stream progress and state in ``progress``; runs until the
    available input is consumed.  ``written`` collects the batches it writes."""
    spark = updates.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", progress)
            .foreachBatch(_batch_writer(table, written))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)


def maintain_table(updates: DataFrame, table: str, progress: str, keys: list[str]) -> None:
    """Consume the available input, then leave one stored row for each key."""
    written: list[int] = []
    run_upserts(updates, table, progress, written).awaitTermination()
    compact(updates.sparkSession, table, keys)
    for batch_id in set(written):
        delete_folder(updates.sparkSession, f"{table}/changes/batch_id={batch_id}")


def _merged(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """The rows of the last compaction, and the last batch in it."""
    if not path_exists(spark, f"{table}/compactions"):
        return None, -1
    last = spark.read.parquet(f"{table}/compactions").orderBy(F.col("through").desc()).first()
    return spark.read.parquet(f"{table}/merged/{last['version']}"), last["through"]


def compact(spark: SparkSession, table: str, keys: list[str]) -> None:
    """Merge all changes since the last compaction into a new version of the table, without superseded rows."""
    _, through = _merged(spark, table)
    if not path_exists(spark, f"{table}/changes"):
        return
    batches = spark.read.schema("batch_id bigint").parquet(f"{table}/changes")
    top = batches.where(F.col("batch_id") > through).agg(F.max("batch_id")).first()[0]
    if top is None:
        return
    version = uuid.uuid4().hex
    latest_rows(spark, table, keys).write.parquet(f"{table}/merged/{version}")
    spark.createDataFrame([(top, version)], "through bigint, version string").write.mode("append").parquet(f"{table}/compactions")


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch id."""
    merged, through = _merged(spark, table)
    if merged is None:
        rows = spark.read.parquet(f"{table}/changes")
    elif not path_exists(spark, f"{table}/changes"):
        return merged
    else:
        schema = StructType([*merged.schema, StructField("batch_id", LongType())])
        later = spark.read.schema(schema).parquet(f"{table}/changes").where(F.col("batch_id") > through)
        if later.isEmpty():
            return merged
        rows = merged.withColumn("batch_id", F.lit(through).cast("bigint")).unionByName(later)
    cols = [c for c in rows.columns if c != "batch_id"]
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").select(*cols)


# --- latest cleaned version per barcode -----------------------------------------------------

def _best_version_key(columns: list[str] = SILVER_COLUMNS) -> Column:
    """A struct whose minimum is the winning version: newest edit (``~t`` reverses
    the order without overflow), NULL times last, then smaller values in column
    order with NULLs last."""
    t = F.col("last_modified_t")
    parts: list[Column] = [t.isNull().alias("_t_null"), F.bitwise_not(t).alias("_t_desc")]
    for c in columns:
        if c in ("code", "last_modified_t"):
            continue
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    parts.append(F.struct(*[F.col(c) for c in columns]).alias("row"))
    return F.struct(*parts)


def latest_products_updates(raw: DataFrame) -> DataFrame:
    """Streaming aggregation: the best cleaned version seen so far per barcode."""
    cleaned = clean_rows(raw)
    return cleaned.groupBy("code").agg(F.min(_best_version_key()).alias("best")).select("best.row.*")


def read_latest_products(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["code"]).select(*SILVER_COLUMNS)


# --- ingestion counters ------------------------------------------------------------------------

def ingest_count_updates(raw: DataFrame) -> DataFrame:
    """Rows per barcode (all rows without one share the NULL key)."""
    key = F.when(F.coalesce(has_code("code"), F.lit(False)), F.col("code"))
    return raw.groupBy(key.alias("code")).agg(F.count(F.lit(1)).alias("rows"))


def read_ingest_counts(spark: SparkSession, table: str) -> DataFrame:
    per_code = latest_rows(spark, table, ["code"])
    return per_code.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_without_code"),
        F.count("code").cast("bigint").alias("distinct_valid_codes"),
    )


# --- anomaly alerts ---------------------------------------------------------------------------

def anomaly_alert_updates(raw: DataFrame) -> DataFrame:
    """Per barcode and edit time (NULL is one time): which limits some version trips."""
    cleaned = clean_rows(raw)
    flags = cleaned.select(
        "code",
        "last_modified_t",
        (to_money("salt_100g") > ANOMALY_LIMITS["salt_100g"]).alias("high_salt"),
        (to_money("sugars_100g") > ANOMALY_LIMITS["sugars_100g"]).alias("high_sugars"),
        (to_money("energy_kcal_100g") > ANOMALY_LIMITS["energy_kcal_100g"]).alias("high_energy"),
    ).fillna(False, subset=["high_salt", "high_sugars", "high_energy"])
    tripped = flags.where(F.col("high_salt") | F.col("high_sugars") | F.col("high_energy"))
    return tripped.groupBy("code", "last_modified_t").agg(
        F.bool_or("high_salt").alias("high_salt"),
        F.bool_or("high_sugars").alias("high_sugars"),
        F.bool_or("high_energy").alias("high_energy"),
    )


def read_anomaly_alerts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["code", "last_modified_t"]).select(
        "code", "last_modified_t", "high_salt", "high_sugars", "high_energy"
    )


# --- products per brand ---------------------------------------------------------------------

def brand_product_counts(latest: DataFrame) -> DataFrame:
    """Current barcodes per brand member (case- and accent-folded; NULL and '' excluded).

    Counted over the maintained latest rows, so a barcode that changed brand is
    counted only under its latest brand.
    """
    branded = latest.where(F.col("brand_name") != "")
    return branded.groupBy(fold("brand_name").alias("_member")).agg(
        F.min("brand_name").alias("brand_name"), F.count(F.lit(1)).alias("products")
    ).select("brand_name", "products")
