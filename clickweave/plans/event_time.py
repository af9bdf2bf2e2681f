"""Watermarks, delay timers and timer-driven reports over the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.event_time import with_watermark_flags
from clickweave.operators.timers import (as_fired_reports, deadline_chain_reports,
                                         delay_timer_records)
from clickweave.sources.tables import click_log


def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Per click: the watermark after it (5 s bounded disorder) and whether it arrived late."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "ts_ms")
    return with_watermark_flags(clicks, delay_ms).select(
        "arrival_seq", "ts_ms", "watermark_ms", "is_late")


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click: the watermark for time-ordered input (no delay) and whether it is behind it."""
    return watermark_bounded(spark, data_dir, delay_ms=0)


def delay_timer_events(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Arrival records, plus one timer record per distinct click time + 10 s."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "ts_ms")
    return delay_timer_records(clicks, delay_ms)


def delay_timer_wall_clock(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Arrival records stamped with the wall clock and timers 10 s of wall-clock time later.

    A batch query reads the clock once, so every click shares one arrival time
    and, timers at the same time firing once, there is a single timer record.
    The streaming form stamps each micro-batch with its own processing time.
    """
    clicks = click_log(spark, data_dir).select("arrival_seq")
    now_ms = F.unix_millis(F.current_timestamp())
    arrivals = clicks.select(F.lit("arrival").alias("kind"), now_ms.alias("time_ms"),
                             "arrival_seq")
    timers = (clicks.select((now_ms + F.lit(delay_ms)).alias("time_ms")).distinct()
              .select(F.lit("timer").alias("kind"), "time_ms",
                      F.lit(None).cast("bigint").alias("arrival_seq")))
    return arrivals.unionByName(timers)


def periodic_user_pv(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative clicks, reported 10 s after a click that found no report pending."""
    clicks = click_log(spark, data_dir).select("user_name", "ts_ms")
    return deadline_chain_reports(clicks, "user_name", delay_ms)


def periodic_report_lines(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """The reports of ``periodic_user_pv`` as text lines: the name, then ``pv：`` and the count."""
    line = F.concat("user_name", F.lit(" pv："), F.col("pv").cast("string"))
    return periodic_user_pv(spark, data_dir, delay_ms).select(
        "user_name", "deadline_ms", line.alias("line"))


def periodic_user_pv_as_fired(spark: SparkSession, data_dir: str,
                              delay_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative clicks as printed when their 10 s timer fires.

    Unlike ``periodic_user_pv``, the count holds whatever had arrived when the
    watermark (after every click) reached the deadline, late clicks included.
    """
    clicks = click_log(spark, data_dir).select("arrival_seq", "user_name", "ts_ms")
    return as_fired_reports(clicks, "user_name", delay_ms)


_WATERMARK_SQL = """
WITH c AS (
  SELECT arrival_seq, ts_ms,
    max(ts_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx,
    max(ts_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM click_log WHERE ts_ms IS NOT NULL)
SELECT arrival_seq, ts_ms, mx - {d1} AS watermark_ms,
       coalesce(ts_ms <= mb - {d1}, false) AS is_late FROM c
"""
WATERMARK_BOUNDED_SQL = _WATERMARK_SQL.format(d1=5001)
WATERMARK_MONOTONIC_SQL = _WATERMARK_SQL.format(d1=1)

DELAY_TIMER_EVENTS_SQL = """
SELECT 'arrival' AS kind, ts_ms AS time_ms, arrival_seq FROM click_log WHERE ts_ms IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer', ts_ms + 10000, CAST(NULL AS BIGINT) FROM click_log
WHERE ts_ms IS NOT NULL
"""

PERIODIC_USER_PV_SQL = """
WITH RECURSIVE c AS (
  SELECT user_name, ts_ms FROM click_log WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
chain(user_name, deadline_ms) AS (
  SELECT user_name, min(ts_ms) + 10000 FROM c GROUP BY user_name
  UNION ALL
  SELECT ch.user_name, min(c.ts_ms) + 10000
  FROM chain ch JOIN c ON c.user_name = ch.user_name AND c.ts_ms > ch.deadline_ms
  GROUP BY ch.user_name, ch.deadline_ms)
SELECT ch.user_name, ch.deadline_ms, count(*) AS pv
FROM chain ch JOIN c ON c.user_name = ch.user_name AND c.ts_ms <= ch.deadline_ms
GROUP BY ch.user_name, ch.deadline_ms
"""

PERIODIC_REPORT_LINES_SQL = f"""
SELECT user_name, deadline_ms, user_name || ' pv：' || pv AS line FROM ({PERIODIC_USER_PV_SQL})
"""
