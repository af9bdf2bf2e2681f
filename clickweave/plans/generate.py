"""Generated tables derived from the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.generate import generate_clicks, parallel_range
from clickweave.sources.tables import click_log


def click_generate(spark: SparkSession, data_dir: str, n_rows: int | None = None,
                   seed: int = 42, start_ms: int | None = None) -> DataFrame:
    """Seeded clicks drawing users and URLs uniformly from the click log's distinct values.

    By default as many rows as the click log has, starting at its earliest event time.
    """
    clicks = click_log(spark, data_dir)
    if n_rows is None or start_ms is None:
        count, first = clicks.agg(F.count(F.lit(1)), F.min("ts_ms")).first()
        n_rows = count if n_rows is None else n_rows
        start_ms = (first or 0) if start_ms is None else start_ms
    return generate_clicks(spark, n_rows, seed, start_ms, clicks.select("user_name"),
                           clicks.select("url"))


def parallel_sequence(spark: SparkSession, data_dir: str, start: int = 0,
                      end: int | None = None, partitions: int = 8) -> DataFrame:
    """The integers [start, end) over ``partitions`` partitions, each producing its share.

    ``end`` defaults to start plus the click log's row count.
    """
    if end is None:
        end = start + click_log(spark, data_dir).count()
    return parallel_range(spark, start, end, partitions)
