"""Parquet tables of a data folder, read with column pruning left to Catalyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import ensure_utc

CLICK_COLUMNS = ["arrival_seq", "click_id", "user_name", "url", "ts_ms"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks in arrival order: arrival_seq, click_id, user_name, url, ts_ms."""
    return read_table(spark, data_dir, "click_log")


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV click lines: file_name, line_no, line."""
    return read_table(spark, data_dir, "click_lines")


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines: file_name, line_no, line."""
    return read_table(spark, data_dir, "word_lines")


def broker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-broker records: topic, partition, offset, timestamp, timestamp_type, key, value."""
    return read_table(spark, data_dir, "broker_records")


def user_url_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows already in the append-only (user_name, url) sink table."""
    return read_table(spark, data_dir, "user_url_log")
