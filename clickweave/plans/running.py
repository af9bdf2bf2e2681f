"""Per-click running aggregates over the click log, in arrival order.

Every job emits one row per click with the state of its user (or of the whole
log) after that click, as a keyed stream reduce would print it.  Rows are
ordered by arrival_seq; user names compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.running import (count_changelog, first_of, keyed_running,
                                          running_count, running_extreme_by)
from clickweave.operators.scan import count_of, max_of, min_of
from clickweave.sources.tables import click_log


def _clicks(spark: SparkSession, data_dir: str, need_ts: bool) -> DataFrame:
    df = click_log(spark, data_dir).select("arrival_seq", "user_name", "url", "ts_ms")
    df = df.where(F.col("user_name").isNotNull())
    return df.where(F.col("ts_ms").isNotNull()) if need_ts else df


def running_clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's click count so far, one row per click (a keyed reduce of (user, 1))."""
    out = running_count(_clicks(spark, data_dir, False), "user_name", "pv")
    return out.select("arrival_seq", "user_name", "pv")


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's click with the latest event time so far; earliest arrival wins ties."""
    out = running_extreme_by(_clicks(spark, data_dir, True), "user_name", "ts_ms", ["url"],
                             largest=True)
    return out.select("arrival_seq", "user_name", "best_arrival_seq", "best_url", "best_ts_ms")


def running_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's click with the earliest event time so far; earliest arrival wins ties."""
    out = running_extreme_by(_clicks(spark, data_dir, True), "user_name", "ts_ms", ["url"],
                             largest=False)
    return out.select("arrival_seq", "user_name", "best_arrival_seq", "best_url", "best_ts_ms")


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of 1 per click per user; other fields from the user's first click."""
    out = keyed_running(_clicks(spark, data_dir, False),
                        [count_of("total"), first_of("arrival_seq", ["url", "ts_ms"])],
                        "user_name")
    return out.select("arrival_seq", "user_name", F.col("__first.url").alias("first_url"),
                      F.col("__first.ts_ms").alias("first_ts_ms"), "total")


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's largest event time so far; url stays that of the user's first click."""
    out = keyed_running(_clicks(spark, data_dir, True),
                        [max_of("max_ts_ms", F.col("ts_ms")), first_of("arrival_seq", ["url"])],
                        "user_name")
    return out.select("arrival_seq", "user_name", F.col("__first.url").alias("first_url"),
                      "max_ts_ms")


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's smallest event time so far; url stays that of the user's first click."""
    out = keyed_running(_clicks(spark, data_dir, True),
                        [min_of("min_ts_ms", F.col("ts_ms")), first_of("arrival_seq", ["url"])],
                        "user_name")
    return out.select("arrival_seq", "user_name", F.col("__first.url").alias("first_url"),
                      "min_ts_ms")


def global_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks so far over all users, labelled with the user of the very first click."""
    df = click_log(spark, data_dir).select("arrival_seq", "user_name")
    out = keyed_running(df, [count_of("total"), first_of("arrival_seq", ["user_name"])], None)
    return out.select("arrival_seq", F.col("__first.user_name").alias("first_user"), "total")


def user_url_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog (+I, -U, +U) of the per-user count of non-null URLs, row by row."""
    df = click_log(spark, data_dir).select("arrival_seq", "user_name", "url")
    return count_changelog(df, "user_name", "url")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_BY_USER = "PARTITION BY user_name ORDER BY arrival_seq"

RUNNING_CLICKS_PER_USER_SQL = f"""
SELECT arrival_seq, user_name, count(*) OVER ({_BY_USER}) AS pv
FROM click_log WHERE user_name IS NOT NULL
"""

RUNNING_MAX_BY_SQL = f"""
WITH c AS (SELECT * FROM click_log WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
b AS (SELECT arrival_seq, user_name,
        max({{'v': ts_ms, 't': -arrival_seq, 'u': url}}) OVER ({_BY_USER}) AS best FROM c)
SELECT arrival_seq, user_name, -best.t AS best_arrival_seq, best.u AS best_url,
       best.v AS best_ts_ms FROM b
"""

RUNNING_MIN_BY_SQL = f"""
WITH c AS (SELECT * FROM click_log WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
b AS (SELECT arrival_seq, user_name,
        min({{'v': ts_ms, 't': arrival_seq, 'u': url}}) OVER ({_BY_USER}) AS best FROM c)
SELECT arrival_seq, user_name, best.t AS best_arrival_seq, best.u AS best_url,
       best.v AS best_ts_ms FROM b
"""

RUNNING_SUM_SQL = f"""
SELECT arrival_seq, user_name,
       first_value(url) OVER ({_BY_USER}) AS first_url,
       first_value(ts_ms) OVER ({_BY_USER}) AS first_ts_ms,
       count(*) OVER ({_BY_USER}) AS total
FROM click_log WHERE user_name IS NOT NULL
"""

RUNNING_MAX_SQL = f"""
SELECT arrival_seq, user_name, first_value(url) OVER ({_BY_USER}) AS first_url,
       max(ts_ms) OVER ({_BY_USER}) AS max_ts_ms
FROM click_log WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
"""

RUNNING_MIN_SQL = f"""
SELECT arrival_seq, user_name, first_value(url) OVER ({_BY_USER}) AS first_url,
       min(ts_ms) OVER ({_BY_USER}) AS min_ts_ms
FROM click_log WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
"""

GLOBAL_RUNNING_TOTAL_SQL = """
SELECT arrival_seq, first_value(user_name) OVER (ORDER BY arrival_seq) AS first_user,
       count(*) OVER (ORDER BY arrival_seq) AS total
FROM click_log
"""

USER_URL_COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT arrival_seq, user_name, url,
         count(url) OVER (PARTITION BY user_name ORDER BY arrival_seq) AS cnt,
         row_number() OVER (PARTITION BY user_name ORDER BY arrival_seq) AS rn
  FROM click_log)
SELECT arrival_seq, '+I' AS op, user_name, cnt FROM r WHERE rn = 1
UNION ALL
SELECT arrival_seq, '-U', user_name, cnt - 1 FROM r WHERE rn > 1 AND url IS NOT NULL
UNION ALL
SELECT arrival_seq, '+U', user_name, cnt FROM r WHERE rn > 1 AND url IS NOT NULL
"""
