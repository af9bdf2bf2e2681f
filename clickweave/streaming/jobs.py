"""Streaming forms of the click jobs.

Each function takes a streaming DataFrame (clicks, text lines or broker
records) and returns a streaming DataFrame, or starts a query with its sink and
checkpoint.  The shapes match the batch jobs in ``clickweave.plans``; stateful
steps keep their state in the checkpoint, so a restarted query continues where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickweave.functions.text import hour_bucket
from clickweave.operators.event_time import assign_windows
from clickweave.operators.running import changelog_records
from clickweave.operators.words import tokens
from clickweave.plans.clicks import click_text_lines
from clickweave.sinks.rolling import export_text_stream
from clickweave.sinks.tables import upsert_stream
from clickweave.sources.broker import (APP_NOTES, parse_web_clicks, quarantined_records,
                                       topic_strings, valid_web_clicks)
from clickweave.streaming.stateful import _frames, running_fold_stream

# --- running aggregates, one row per click --------------------------------------------


def running_clicks_per_user_stream(clicks: DataFrame) -> DataFrame:
    fold = running_fold_stream(clicks.where(F.col("user_name").isNotNull()), "user_name",
                               "arrival_seq", None, None, ["user_name"])
    return fold.select(F.col("seq").alias("arrival_seq"), "user_name", F.col("n").alias("pv"))


def running_extreme_by_stream(clicks: DataFrame, largest: bool) -> DataFrame:
    timed = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    fold = running_fold_stream(timed, "user_name", "arrival_seq", "ts_ms", "url", ["user_name"])
    p = "hi" if largest else "lo"
    return fold.select(F.col("seq").alias("arrival_seq"), "user_name",
                       F.col(f"{p}_seq").alias("best_arrival_seq"),
                       F.col(f"{p}_payload").alias("best_url"),
                       F.col(f"{p}_v").alias("best_ts_ms"))


def running_sum_stream(clicks: DataFrame) -> DataFrame:
    fold = running_fold_stream(clicks.where(F.col("user_name").isNotNull()), "user_name",
                               "arrival_seq", "ts_ms", "url", ["user_name"])
    return fold.select(F.col("seq").alias("arrival_seq"), "user_name",
                       F.col("first_payload").alias("first_url"),
                       F.col("first_value").alias("first_ts_ms"), F.col("n").alias("total"))


def running_max_min_stream(clicks: DataFrame, largest: bool) -> DataFrame:
    timed = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    fold = running_fold_stream(timed, "user_name", "arrival_seq", "ts_ms", "url", ["user_name"])
    name = "max_ts_ms" if largest else "min_ts_ms"
    return fold.select(F.col("seq").alias("arrival_seq"), "user_name",
                       F.col("first_payload").alias("first_url"),
                       F.col("max_v" if largest else "min_v").alias(name))


def url_count_changelog_stream(clicks: DataFrame) -> DataFrame:
    """+I / -U / +U records of the per-user count of non-null URLs (null users grouped)."""
    marked = clicks.withColumn("__has_url", F.when(F.col("url").isNotNull(), F.lit(1)))
    fold = running_fold_stream(marked, "user_name", "arrival_seq", "__has_url", None,
                               ["user_name", "url"])
    counted = fold.select(F.col("seq").alias("arrival_seq"), "user_name", "url",
                          F.col("n_value").alias("__cnt"), F.col("n").alias("__rows"))
    return changelog_records(counted, "user_name", "url", "arrival_seq")


def global_running_total_stream(clicks: DataFrame) -> DataFrame:
    """Clicks so far over all users.  Serial by nature: every row shares one key."""
    keyed = clicks.withColumn("__all", F.lit(0))
    fold = running_fold_stream(keyed, "__all", "arrival_seq", None, "user_name", [])
    return fold.select(F.col("seq").alias("arrival_seq"),
                       F.col("first_payload").alias("first_user"), F.col("n").alias("total"))


# --- words -----------------------------------------------------------------------------


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Per token occurrence, the occurrences of its word so far; counts persist in state.

    Files must arrive in file_name order; inside a micro-batch a word's tokens
    are sorted by (file_name, line_no, pos) before counting.
    """
    words = tokens(lines, line_col="value", token_col="word")
    words = words.withColumn("__order", F.lit(0).cast("bigint"))
    fold = running_fold_stream(words, "word", "__order", None, None,
                               ["file_name", "line_no", "pos", "word"],
                               sort_cols=["file_name", "line_no", "pos"])
    return fold.select("file_name", "line_no", "pos", "word", F.col("n").alias("count"))


def broker_word_count_stream(records: DataFrame, topic: str = APP_NOTES) -> DataFrame:
    """Word counts of a topic's text values, as an update-mode aggregation keyed by word."""
    notes = topic_strings(records, topic).where(F.col("value").isNotNull())
    words = tokens(notes, line_col="value", keep=[], token_col="word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def broker_word_count_upsert(records: DataFrame, table_dir: str, checkpoint_dir: str,
                             topic: str = APP_NOTES) -> StreamingQuery:
    """Word counts of a topic's text values, kept up to date in a table keyed by word."""
    return upsert_stream(broker_word_count_stream(records, topic), table_dir, "word", checkpoint_dir)


def group_count_upsert(clicks: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Non-null URLs per user, each changed count upserted into a table keyed by user."""
    counts = clicks.groupBy("user_name").agg(F.count("url").alias("cnt"))
    return upsert_stream(counts, table_dir, "user_name", checkpoint_dir)


# --- broker ingest -------------------------------------------------------------------------

INGEST_COLUMNS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType())])


class FirstCopyProcessor(StatefulProcessor):
    """Keyed by a retried record's identity: emit the lowest offset once, forget it later.

    A retry is written again at a later offset, so the first micro-batch that
    sees an identity holds its lowest offset.  The identity is forgotten a
    retry horizon of wall-clock time after it was seen, which bounds the state.
    Record times play no part, so records that arrive late are kept.
    """

    def __init__(self, horizon_ms: int):
        self.horizon_ms = horizon_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "offset long")

    def handleInputRows(self, key, rows, timerValues):
        pdf = _frames(rows)
        if self.seen.exists():
            return
        first = pdf.sort_values("offset").head(1)
        self.seen.update((int(first["offset"].iloc[0]),))
        self.handle.registerTimer(int(first["received_ms"].iloc[0]) + self.horizon_ms)
        yield first[["partition", "offset", "user_name", "url", "ts_ms"]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.seen.clear()
        return iter([])

    def close(self) -> None:
        pass


def ingest_clicks_stream(records: DataFrame, retry_horizon_ms: int = 600_000) -> DataFrame:
    """Clean clicks from a web-click record stream, retries dropped across micro-batches."""
    # The watermark follows the time of receipt, behind which no record can be.
    received = valid_web_clicks(parse_web_clicks(records)).withColumn(
        "received", F.current_timestamp()).withWatermark("received", "1 minute")
    valid = received.withColumn("received_ms", F.unix_millis("received"))
    kept = valid.groupBy("partition", "key", "value", "timestamp").transformWithStateInPandas(
        statefulProcessor=FirstCopyProcessor(retry_horizon_ms), outputStructType=INGEST_COLUMNS,
        outputMode="Append", timeMode="EventTime")
    return kept.withColumn("event_hour", hour_bucket("ts_ms", "yyyy-MM-dd-HH"))


def start_ingest(records: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 retry_horizon_ms: int = 600_000) -> list[StreamingQuery]:
    """Write clean clicks partitioned by event_hour and quarantine invalid records."""
    clean = (ingest_clicks_stream(records, retry_horizon_ms).writeStream.format("parquet")
             .partitionBy("event_hour").option("path", table_dir)
             .option("checkpointLocation", f"{checkpoint_dir}/clean").outputMode("append").start())
    bad = (quarantined_records(parse_web_clicks(records)).writeStream.format("parquet")
           .option("path", quarantine_dir)
           .option("checkpointLocation", f"{checkpoint_dir}/quarantine").start())
    return [clean, bad]


def broker_windows_upsert(records: DataFrame, table_dir: str, quarantine_dir: str,
                          checkpoint_dir: str, size_ms: int = 5000) -> list[StreamingQuery]:
    """Page views and users of web clicks per window of record time, in a table keyed by its start.

    A window is published with its first records and corrected by later ones, however late: after a
    replay of the whole topic the table holds each window once, with its final values.  The
    checkpoint keeps every window's users, so all windows stay open.  Invalid records go to
    ``quarantine_dir``.
    """
    parsed = parse_web_clicks(records)
    pairs = assign_windows(valid_web_clicks(parsed).select("user_name", "ts_ms"), size_ms, size_ms)
    windows = pairs.groupBy("window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("pv"), F.sort_array(F.collect_set("user_name")).alias("users"))
    windows = windows.select("window_start_ms", "window_end_ms", "pv",
                             F.size("users").cast("long").alias("uv"), "users")
    bad = (quarantined_records(parsed).writeStream.format("parquet").option("path", quarantine_dir)
           .option("checkpointLocation", f"{checkpoint_dir}/quarantine").start())
    return [upsert_stream(windows, table_dir, "window_start_ms", f"{checkpoint_dir}/windows"), bad]


def start_click_text_export(clicks: DataFrame, out_dir: str, checkpoint_dir: str,
                            roll_interval: str = "15 minutes") -> StreamingQuery:
    """Render clicks as text lines into hour-bucket folders, rolling files by age and size."""
    return export_text_stream(click_text_lines(clicks), out_dir, checkpoint_dir, roll_interval)
