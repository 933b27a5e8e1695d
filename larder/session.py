"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "larder", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew handling on."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made active for checkpoints.

    Jobs cut lineage there (dense keys, stores of ad-hoc runs).  It must be a
    folder every executor can reach, so it is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A local session runs every executor on this machine, so a scratch
        # folder here is shared by all of them.
        configured = tempfile.mkdtemp(prefix="larder-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table under the shared checkpoint folder, and read back.

    Later steps read only the columns they need, and none computes ``df`` again.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    A reliable checkpoint computes the frame once to finish its action and
    again to write the files; caching it for the duration makes the write read
    the cached blocks instead of recomputing.  Once written, the files (not the
    cache) back the frame, so losing an executor later loses nothing.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written
