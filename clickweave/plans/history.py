"""Loading clicks of all sources into one clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.plans.broker import click_ingest_dedup, click_ingest_quarantine
from clickweave.plans.clicks import click_dedup_redeliveries
from clickweave.plans.csv_files import csv_click_quarantine, csv_click_table_copy

HOUR_MS = 3_600_000


def click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of the log, the CSV files and the broker, with their source and event hour.

    Each source is cleaned by its own rules (redelivered clicks and producer retries count once,
    repeated file lines stay); clicks of different sources are never merged.
    """
    after_comma = F.regexp_replace("url", "^ ", "")
    sources = {
        "log": click_dedup_redeliveries(spark, data_dir),
        "files": csv_click_table_copy(spark, data_dir).select(
            "user_name", after_comma.alias("url"), F.col("ts").alias("ts_ms")),
        "broker": click_ingest_dedup(spark, data_dir),
    }
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
    log, files, broker = [rows.select(F.lit(name).alias("source"), "user_name", "url", "ts_ms",
                                      hour.alias("hour_start_ms"))
                          for name, rows in sources.items()]
    return log.unionByName(files).unionByName(broker)


def load_click_history(spark: SparkSession, data_dir: str, table_dir: str,
                       quarantine_dir: str) -> None:
    """Write the click history by source and hour, and the rejected input beside it.

    A table that exists already is an error: nothing is overwritten.  Rows of one source and hour
    are spread over a few tasks, so that a busy hour is not written by one.
    """
    clicks = click_history(spark, data_dir)
    spread = F.pmod(F.xxhash64("user_name", "url", "ts_ms"), F.lit(4))
    (clicks.repartition("source", "hour_start_ms", spread)
     .write.partitionBy("source", "hour_start_ms").parquet(table_dir))
    csv_click_quarantine(spark, data_dir).write.parquet(f"{quarantine_dir}/files")
    click_ingest_quarantine(spark, data_dir).write.parquet(f"{quarantine_dir}/broker")
