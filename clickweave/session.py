"""Session helpers: UTC time zone, checkpoint folder, a ready-made builder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# RocksDB is required by transformWithStateInPandas and keeps large state off-heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Event times are epoch milliseconds rendered in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Streaming jobs put their checkpoint locations below it, and batch jobs that
    must cut lineage write there.  Read from the session, never invented.
    """
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        value = spark.conf.get(key, None)
        if value:
            return value
    return None


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    Uses the folder named by ``spark.checkpoint.dir``; a lost executor cannot
    lose the checkpointed data, unlike a local checkpoint.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clickweave", extra: dict | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the library expects (for local runs and tests).

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for sessions that have none.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at runtime, RocksDB holds streaming state, and the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.driver.memory", os.environ.get("CLICKWEAVE_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return ensure_utc(spark)
