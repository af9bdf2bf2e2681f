"""Jobs over message-broker records: string topics, CSV click payloads, ingest.

The jobs take a DataFrame with the broker record columns, so they run the same
over a table of records, a bounded replay, or ``read_broker_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.csv import quote_field
from clickweave.functions.text import hour_bucket
from clickweave.operators.dedup import drop_retries
from clickweave.operators.event_time import assign_windows
from clickweave.operators.windows import window_uv_pv
from clickweave.sources.broker import (APP_NOTES, parse_web_clicks, quarantined_records,
                                       topic_strings, valid_web_clicks)
from clickweave.sources.tables import broker_records

RELAY_TOPIC = "clicks"


def broker_string_source(spark: SparkSession, data_dir: str, topic: str = APP_NOTES) -> DataFrame:
    """One topic's values as UTF-8 strings with their partition and offset."""
    return topic_strings(broker_records(spark, data_dir), topic)


def string_relay_records(records: DataFrame, source_topic: str, sink_topic: str) -> DataFrame:
    """The records a relay writes: sink topic, no key, the value re-encoded as UTF-8."""
    values = topic_strings(records, source_topic).where(F.col("value").isNotNull())
    return values.select(F.lit(sink_topic).alias("topic"),
                         F.lit(None).cast("binary").alias("key"),
                         F.encode("value", "UTF-8").alias("value"))


def broker_string_relay(spark: SparkSession, data_dir: str, source_topic: str = APP_NOTES,
                        sink_topic: str = RELAY_TOPIC) -> DataFrame:
    """Copy a topic's string values to another topic without a key."""
    return string_relay_records(broker_records(spark, data_dir), source_topic, sink_topic)


def broker_csv_click_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid web-click records as typed clicks; the record timestamp is the event time."""
    parsed = valid_web_clicks(parse_web_clicks(broker_records(spark, data_dir)))
    return parsed.select("partition", "offset", "user_name", "url",
                         F.col("timestamp").alias("ts"))


def click_csv_values(clicks: DataFrame) -> DataFrame:
    """Three-field CSV payloads ``user_name,url,yyyy-MM-dd HH:mm:ss.SSS`` (UTC)."""
    ts_text = F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSS")
    return clicks.select(F.concat_ws(",", quote_field("user_name"), quote_field("url"),
                                     ts_text).alias("value"))


def broker_csv_click_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web clicks relayed as three-field CSV, the record timestamp becoming a field."""
    parsed = valid_web_clicks(parse_web_clicks(broker_records(spark, data_dir)))
    return click_csv_values(parsed)


def broker_click_window_uv_pv(spark: SparkSession, data_dir: str,
                              size_ms: int = 5000) -> DataFrame:
    """Page views and distinct users of web clicks per 5 s window of record time.

    Every valid record counts however late it arrives (a bounded replay fires
    all windows at the end), and the empty string counts as a name.
    """
    clicks = valid_web_clicks(parse_web_clicks(broker_records(spark, data_dir)))
    pairs = assign_windows(clicks.select("user_name", "ts_ms"), size_ms, size_ms)
    return window_uv_pv(pairs, with_users=True).select(
        "window_start_ms", "window_end_ms", "pv", "uv", "users")


def ingest_clicks(records: DataFrame) -> DataFrame:
    """Clean clicks from web-click records: valid payloads, producer retries dropped.

    Retries are valid records equal in partition, key, value and timestamp; the
    lowest offset is kept.
    """
    valid = valid_web_clicks(parse_web_clicks(records)).select(
        "partition", "key", "value", "timestamp", "offset", "user_name", "url", "ts_ms")
    kept = drop_retries(valid, ["partition", "key", "value", "timestamp"], "offset")
    return kept.select("partition", "offset", "user_name", "url", "ts_ms",
                       hour_bucket("ts_ms", "yyyy-MM-dd-HH").alias("event_hour"))


def click_ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean click table an ingest of the web-click topic produces."""
    return ingest_clicks(broker_records(spark, data_dir))


def click_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid non-null web-click records the ingest sets aside, with the reason."""
    return quarantined_records(parse_web_clicks(broker_records(spark, data_dir))).select(
        "partition", "offset", "reason", "value")
