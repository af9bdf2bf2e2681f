"""Click-log maintenance jobs: redelivery removal, sink-table appends, text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.text import event_line, hour_bucket
from clickweave.operators.dedup import first_arrival
from clickweave.sources.tables import CLICK_COLUMNS, click_log, user_url_log


def click_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click_id: its first arrival, all five columns unchanged."""
    return first_arrival(click_log(spark, data_dir).select(*CLICK_COLUMNS),
                         "click_id", "arrival_seq")


def user_url_rows(clicks: DataFrame) -> DataFrame:
    """The (user_name, url) rows a click stream appends to the sink table."""
    return clicks.select("user_name", "url")


def click_db_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (user_name, url) table after appending every click to its existing rows.

    The table's current rows are ``user_url_log``; nothing is merged or removed.
    ``clickweave.sinks.jdbc.append_table`` performs the same append against a
    database through JDBC.
    """
    existing = user_url_log(spark, data_dir).select("user_name", "url")
    return existing.unionByName(user_url_rows(click_log(spark, data_dir)))


def click_text_lines(clicks: DataFrame) -> DataFrame:
    """Each timed click as an ``Event{...}`` text line with its UTC event-hour bucket."""
    timed = clicks.where(F.col("ts_ms").isNotNull())
    return timed.select(hour_bucket("ts_ms").alias("bucket"),
                        event_line("user_name", "url", "ts_ms").alias("line"))


def click_text_rolling_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (bucket, line) rows that the hour-bucketed text export writes."""
    return click_text_lines(click_log(spark, data_dir))


CLICK_DEDUP_REDELIVERIES_SQL = """
SELECT arrival_seq, click_id, user_name, url, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY arrival_seq) AS rn FROM click_log)
WHERE rn = 1
"""

CLICK_DB_APPEND_SQL = """
SELECT user_name, url FROM user_url_log UNION ALL SELECT user_name, url FROM click_log
"""

CLICK_TEXT_ROLLING_EXPORT_SQL = """
SELECT strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d--%H') AS bucket,
  'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
  || ''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.')
  || regexp_replace(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '')
  || '}' AS line
FROM click_log WHERE ts_ms IS NOT NULL
"""
