"""Windowed click reports over the click log, with the arrival-order late rule.

Clicks are read in arrival order (arrival_seq) with event time ts_ms.  A click
is left out of a window when the largest event time among earlier arrivals,
minus the allowed delay, has reached the window's end: a streaming job would
already have emitted that window.  Redelivered copies count like other clicks.

Each job has a DuckDB statement beside it that states the same result over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.text import window_report_line
from clickweave.operators.event_time import (kept_window_ranges, kept_window_weights,
                                             windowed_clicks)
from clickweave.operators.scan import ROWS_PER_TASK
from clickweave.operators.windows import (WindowFold, range_uv_pv, top_per_window, window_accumulate,
                                          window_apply_column, window_counts_per_key,
                                          window_pv_approx_uv, window_uv_pv)
from clickweave.sources.tables import click_log

HOUR_MS = 3_600_000


def kept_pairs(spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int,
               delay_ms: int, rows_per_block: int = ROWS_PER_TASK) -> DataFrame:
    """(click, window) pairs that the late rule keeps."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "user_name", "url", "ts_ms")
    pairs = windowed_clicks(clicks, size_ms, slide_ms, delay_ms, rows_per_block=rows_per_block)
    return pairs.where(~F.col("is_late"))


def kept_weights(spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int,
                 delay_ms: int, run_col: str | None = None) -> DataFrame:
    """Kept (user, window) click counts, pre-aggregated before the window fan-out."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "user_name", "ts_ms")
    return kept_window_weights(clicks, size_ms, slide_ms, delay_ms, ["user_name"], run_col=run_col)


def tumbling_user_click_count(spark: SparkSession, data_dir: str,
                              size_ms: int = 5000, delay_ms: int = 0) -> DataFrame:
    """Clicks per user in 5-second tumbling windows, late clicks left out."""
    pairs = kept_weights(spark, data_dir, size_ms, size_ms, delay_ms)
    return window_counts_per_key(pairs, "user_name", "weight").select(
        "user_name", "window_start_ms", "window_end_ms", "pv")


def tumbling_uv_pv(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                   delay_ms: int = 0) -> DataFrame:
    """Per 5-second window over all users: page views, distinct visitors and their sorted names."""
    pairs = kept_weights(spark, data_dir, size_ms, size_ms, delay_ms)
    return window_uv_pv(pairs, with_users=True, weight="weight").select(
        "window_start_ms", "window_end_ms", "pv", "uv", "users")


def hourly_uv_pv(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """Exact hourly page views and distinct visitors over all users."""
    pairs = kept_weights(spark, data_dir, HOUR_MS, HOUR_MS, delay_ms)
    return window_uv_pv(pairs, weight="weight").select("window_start_ms", "window_end_ms", "pv", "uv")


def approx_hourly_uv_pv(spark: SparkSession, data_dir: str, delay_ms: int = 0,
                        rsd: float = 0.02) -> DataFrame:
    """Hourly page views with a sketch-based distinct-visitor estimate (bounded state)."""
    pairs = kept_weights(spark, data_dir, HOUR_MS, HOUR_MS, delay_ms)
    return window_pv_approx_uv(pairs, rsd=rsd, weight="weight").select(
        "window_start_ms", "window_end_ms", "pv", "uv_approx")


def window_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tumbling visitor report as labelled text lines, one per window."""
    return tumbling_uv_pv(spark, data_dir).select(
        "window_start_ms",
        window_report_line("window_start_ms", "window_end_ms", "users", "pv").alias("line"))


def _per_user_ratio(spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int,
                    delay_ms: int) -> DataFrame:
    pairs = kept_weights(spark, data_dir, size_ms, slide_ms, delay_ms, run_col="run")
    pairs = pairs.where(F.col("user_name").isNotNull())
    return window_uv_pv(pairs, key="user_name", weight="weight", run_col="run")


def _ratio_over_all(spark: SparkSession, data_dir: str, size_ms: int, slide_ms: int,
                    delay_ms: int) -> DataFrame:
    clicks = click_log(spark, data_dir).select("arrival_seq", "user_name", "ts_ms")
    ranges = kept_window_ranges(clicks, size_ms, slide_ms, delay_ms, ["user_name"])
    return range_uv_pv(ranges, slide_ms, size_ms)


def sliding_pv_per_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, pv div uv over 30 s windows every 2 s with 5 s delay, as a double."""
    out = _per_user_ratio(spark, data_dir, 30_000, 2_000, 5_000)
    return out.select("user_name", "window_start_ms", "window_end_ms", "pv", "uv",
                      F.expr("pv div uv").cast("double").alias("ratio"))


def sliding_pv_per_uv_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """pv div uv over all users, 30 s windows every 2 s, 5 s delay; null when uv is 0."""
    out = _ratio_over_all(spark, data_dir, 30_000, 2_000, 5_000)
    ratio = F.when(F.col("uv") == 0, F.lit(None)).otherwise(F.expr("pv div uv"))
    return out.select("window_start_ms", "window_end_ms", "pv", "uv",
                      ratio.cast("double").alias("ratio"))


def sliding_uv_per_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, uv / pv over 10 s windows every 5 s, bounds in ms."""
    out = _per_user_ratio(spark, data_dir, 10_000, 5_000, 0)
    return out.select("user_name", "window_start_ms", "window_end_ms", "pv", "uv",
                      (F.col("uv") / F.col("pv")).cast("double").alias("ratio"))


def sliding_uv_per_pv_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """uv / pv over all users, 10 s windows every 5 s."""
    out = _ratio_over_all(spark, data_dir, 10_000, 5_000, 0)
    return out.select("window_start_ms", "window_end_ms", "pv", "uv",
                      (F.col("uv") / F.col("pv")).cast("double").alias("ratio"))


def late_rows_dropped(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                      delay_ms: int = 0) -> DataFrame:
    """The (click, window) pairs that windowing leaves out, with the time that closed them."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "user_name", "ts_ms")
    pairs = windowed_clicks(clicks, size_ms, size_ms, delay_ms)
    return pairs.where(F.col("is_late")).select(
        "arrival_seq", "ts_ms", "window_start_ms", "window_end_ms", "max_before_ms")


def hot_pages(spark: SparkSession, data_dir: str, k: int = 3, size_ms: int = 10_000,
              slide_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """The ``k`` most viewed pages of the last 10 seconds, every 5 seconds.

    ``clickweave.streaming.windows.hot_pages_stream`` gives the same ranking from a stream.
    """
    clicks = click_log(spark, data_dir).select("arrival_seq", "url", "ts_ms")
    pairs = kept_window_weights(clicks, size_ms, slide_ms, delay_ms, ["url"])
    return top_per_window(window_counts_per_key(pairs, "url", "weight"), k).select(
        "window_start_ms", "window_end_ms", "rank", "url", "pv")


def click_pace() -> WindowFold:
    """Number of clicks and the mean pause between them."""
    def add(acc: Column, row: Column) -> Column:
        return _pace(acc["clicks"] + 1, F.least(acc["lo"], row["ts_ms"]),
                     F.greatest(acc["hi"], row["ts_ms"]))

    def merge(a: Column, b: Column) -> Column:
        return _pace(a["clicks"] + b["clicks"], F.least(a["lo"], b["lo"]),
                     F.greatest(a["hi"], b["hi"]))

    def result(acc: Column) -> Column:
        gaps = acc["clicks"] - 1
        mean = F.when(gaps > 0, (acc["hi"] - acc["lo"]).cast("double") / gaps)
        return F.struct(acc["clicks"].alias("clicks"), mean.alias("mean_gap_ms"))

    none = F.lit(None).cast("bigint")
    return WindowFold(_pace(F.lit(0).cast("bigint"), none, none), add, merge, result)


def _pace(clicks: Column, lo: Column, hi: Column) -> Column:
    return F.struct(clicks.alias("clicks"), lo.alias("lo"), hi.alias("hi"))


def user_click_pace(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                    slide_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """Clicks and mean pause per user and sliding window, by a user-defined aggregate."""
    pairs = kept_pairs(spark, data_dir, size_ms, slide_ms, delay_ms)
    return window_accumulate(pairs, "user_name", ["ts_ms"], click_pace())


def user_window_paths(spark: SparkSession, data_dir: str, size_ms: int = 5_000,
                      delay_ms: int = 0) -> DataFrame:
    """The pages each user visited in a tumbling window, in the order visited."""
    def path(_key: Column, _start: Column, _end: Column, rows: Column) -> Column:
        return F.filter(F.transform(rows, lambda r: r["url"]), lambda url: url.isNotNull())

    pairs = kept_pairs(spark, data_dir, size_ms, size_ms, delay_ms)
    return window_apply_column(pairs, "user_name", ["ts_ms", "arrival_seq"], ["url"], path, "path")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

def _kept_pairs_sql(size_ms: int, slide_ms: int, delay_ms: int) -> str:
    fan_out = -(-size_ms // slide_ms)
    return f"""
WITH c AS (
  SELECT arrival_seq, user_name, url, ts_ms,
         max(ts_ms) OVER (ORDER BY arrival_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM click_log WHERE ts_ms IS NOT NULL),
p AS (
  SELECT c.*, ts_ms - (((ts_ms % {slide_ms}) + {slide_ms}) % {slide_ms}) - k * {slide_ms}
         AS window_start_ms
  FROM c, range(0, {fan_out}) AS r(k)),
w AS (
  SELECT *, window_start_ms + {size_ms} AS window_end_ms FROM p
  WHERE window_start_ms + {size_ms} > ts_ms),
kept AS (
  SELECT * FROM w WHERE max_before_ms IS NULL OR max_before_ms - {delay_ms} < window_end_ms)
"""


TUMBLING_USER_CLICK_COUNT_SQL = _kept_pairs_sql(5000, 5000, 0) + """
SELECT user_name, window_start_ms, window_end_ms, count(*) AS pv
FROM kept WHERE user_name IS NOT NULL GROUP BY ALL
"""

TUMBLING_UV_PV_SQL = _kept_pairs_sql(5000, 5000, 0) + """
SELECT window_start_ms, window_end_ms, count(*) AS pv, count(DISTINCT user_name) AS uv,
       list_sort(list_distinct(list(user_name))) AS users
FROM kept GROUP BY ALL
"""

HOURLY_UV_PV_SQL = _kept_pairs_sql(HOUR_MS, HOUR_MS, 0) + """
SELECT window_start_ms, window_end_ms, count(*) AS pv, count(DISTINCT user_name) AS uv
FROM kept GROUP BY ALL
"""

WINDOW_REPORT_LINES_SQL = _kept_pairs_sql(5000, 5000, 0) + """
, agg AS (
  SELECT window_start_ms, window_end_ms, count(*) AS pv,
         list_sort(list_distinct(list(user_name))) AS users
  FROM kept GROUP BY ALL)
SELECT window_start_ms,
  '时间段: ' || strftime(make_timestamp(window_start_ms * 1000), '%Y-%m-%d %H:%M:%S.')
     || regexp_replace(lpad(CAST(window_start_ms % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '')
     || '~' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.')
     || regexp_replace(lpad(CAST(window_end_ms % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '')
     || ' UV：[' || array_to_string(users, ', ') || '] PV: ' || CAST(pv AS VARCHAR) AS line
FROM agg
"""

SLIDING_PV_PER_UV_SQL = _kept_pairs_sql(30_000, 2_000, 5_000) + """
SELECT user_name, window_start_ms, window_end_ms, count(*) AS pv, 1::BIGINT AS uv,
       CAST(count(*) // 1 AS DOUBLE) AS ratio
FROM kept WHERE user_name IS NOT NULL GROUP BY ALL
"""

SLIDING_PV_PER_UV_GLOBAL_SQL = _kept_pairs_sql(30_000, 2_000, 5_000) + """
SELECT window_start_ms, window_end_ms, count(*) AS pv, count(DISTINCT user_name) AS uv,
       CASE WHEN count(DISTINCT user_name) = 0 THEN NULL
            ELSE CAST(count(*) // count(DISTINCT user_name) AS DOUBLE) END AS ratio
FROM kept GROUP BY ALL
"""

SLIDING_UV_PER_PV_SQL = _kept_pairs_sql(10_000, 5_000, 0) + """
SELECT user_name, window_start_ms, window_end_ms, count(*) AS pv, 1::BIGINT AS uv,
       1.0 / count(*) AS ratio
FROM kept WHERE user_name IS NOT NULL GROUP BY ALL
"""

SLIDING_UV_PER_PV_GLOBAL_SQL = _kept_pairs_sql(10_000, 5_000, 0) + """
SELECT window_start_ms, window_end_ms, count(*) AS pv, count(DISTINCT user_name) AS uv,
       count(DISTINCT user_name) / count(*) AS ratio
FROM kept GROUP BY ALL
"""

LATE_ROWS_DROPPED_SQL = """
WITH c AS (
  SELECT arrival_seq, ts_ms,
         max(ts_ms) OVER (ORDER BY arrival_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM click_log WHERE ts_ms IS NOT NULL)
SELECT arrival_seq, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms, max_before_ms
FROM c WHERE max_before_ms >= ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000
"""

HOT_PAGES_SQL = _kept_pairs_sql(10_000, 5_000, 0) + """,
n AS (SELECT window_start_ms, window_end_ms, url, count(*) AS pv FROM kept
      WHERE url IS NOT NULL GROUP BY ALL)
SELECT window_start_ms, window_end_ms, url, pv,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY pv DESC, url) AS rank
FROM n QUALIFY rank <= 3
"""

USER_CLICK_PACE_SQL = _kept_pairs_sql(10_000, 5_000, 0) + """
SELECT user_name, window_start_ms, window_end_ms, count(*) AS clicks,
       CASE WHEN count(*) > 1 THEN (max(ts_ms) - min(ts_ms))::DOUBLE / (count(*) - 1) END
       AS mean_gap_ms
FROM kept WHERE user_name IS NOT NULL GROUP BY user_name, window_start_ms, window_end_ms
"""

USER_WINDOW_PATHS_SQL = _kept_pairs_sql(5_000, 5_000, 0) + """
SELECT user_name, window_start_ms, window_end_ms,
       coalesce(list(url ORDER BY ts_ms, arrival_seq) FILTER (url IS NOT NULL), []) AS path
FROM kept WHERE user_name IS NOT NULL GROUP BY user_name, window_start_ms, window_end_ms
"""
