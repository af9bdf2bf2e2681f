"""Streaming window reports: each window emitted once, when the watermark passes its end.

Exact distinct visitors chain two stateful aggregations, both in append mode:
first one row per (window, visitor), then one row per window from those rows,
the second window derived with ``window_time``.  State is per open window and
visitor, never a set of all visitors per key.  The approximate form keeps a
HyperLogLog++ sketch per window instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.windows import WindowFold
from clickweave.streaming.sources import event_time_clicks


def _window(col, size_ms: int, slide_ms: int):
    return F.window(col, f"{size_ms} milliseconds", f"{slide_ms} milliseconds")


def _bounds(col: str = "window"):
    return [F.unix_millis(F.col(f"{col}.start")).alias("window_start_ms"),
            F.unix_millis(F.col(f"{col}.end")).alias("window_end_ms")]


def window_counts_stream(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                         key: str = "user_name") -> DataFrame:
    """Clicks per key and window (null keys take part in the watermark only)."""
    timed = event_time_clicks(clicks, delay_ms)
    agg = (timed.groupBy(_window("event_time", size_ms, slide_ms), F.col(key))
           .agg(F.count(F.lit(1)).alias("pv")))
    return agg.where(F.col(key).isNotNull()).select(key, *_bounds(), "pv")


def window_uv_pv_stream(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                        with_users: bool = False, key: str | None = None) -> DataFrame:
    """pv, exact uv (and the sorted visitors) per window, over all users or for each ``key``."""
    timed = event_time_clicks(clicks, delay_ms)
    keys = [F.col(key).alias("_key")] if key else []
    per_visitor = (timed.groupBy(_window("event_time", size_ms, slide_ms).alias("w"), *keys,
                                 "user_name")
                   .agg(F.count(F.lit(1)).alias("n")))
    aggs = [F.sum("n").alias("pv"), F.count("user_name").alias("uv")]
    if with_users:
        aggs.append(F.sort_array(F.collect_list("user_name")).alias("users"))
    # The window column carries the event-time watermark, so the second
    # aggregation also emits each window once, in append mode.
    per_window = per_visitor.groupBy("w", *(["_key"] if key else [])).agg(*aggs)
    cols = _bounds("w") + ["pv", "uv"] + (["users"] if with_users else [])
    if key:
        return per_window.where("_key is not null").select(F.col("_key").alias(key), *cols)
    return per_window.select(*cols)


def window_pv_approx_uv_stream(clicks: DataFrame, size_ms: int, delay_ms: int,
                               rsd: float = 0.02) -> DataFrame:
    """Exact pv and a sketch-based distinct-visitor estimate per tumbling window."""
    timed = event_time_clicks(clicks, delay_ms)
    agg = (timed.groupBy(_window("event_time", size_ms, size_ms))
           .agg(F.count(F.lit(1)).alias("pv"),
                F.approx_count_distinct("user_name", rsd).alias("uv_approx")))
    return agg.select(*_bounds(), "pv", "uv_approx")


def window_ratios_stream(clicks: DataFrame, size_ms: int, slide_ms: int,
                         delay_ms: int, key: str | None = None) -> DataFrame:
    """Views per visitor (whole number) and visitors per view of each window.

    Windows are over all users, or for each ``key``, such as user_name.
    """
    windows = window_uv_pv_stream(clicks, size_ms, slide_ms, delay_ms, key=key)
    per_visitor = F.when(F.col("uv") > 0, F.call_function("div", F.col("pv"), F.col("uv")))
    return windows.select("*", per_visitor.cast("double").alias("pv_per_uv"),
                          (F.col("uv") / F.col("pv")).alias("uv_per_pv"))


def hot_pages_stream(clicks: DataFrame, k: int = 3, size_ms: int = 10_000, slide_ms: int = 5_000,
                     delay_ms: int = 0, parts: int = 64) -> DataFrame:
    """The ``k`` most viewed pages of each window, ties going to the smaller URL.

    The best of each of ``parts`` groups of pages are found first, then the best of those, so no
    list holds all pages of a window.
    """
    timed = event_time_clicks(clicks, delay_ms)
    pages = (timed.groupBy(_window("event_time", size_ms, slide_ms).alias("w"), "url")
             .agg(F.count(F.lit(1)).alias("pv")).where(F.col("url").isNotNull()))
    page = F.struct((-F.col("pv")).alias("order"), "url", "pv")
    best = pages.groupBy("w", F.pmod(F.xxhash64("url"), F.lit(parts)).alias("part")).agg(
        F.slice(F.sort_array(F.collect_list(page)), 1, k).alias("best"))
    top = best.groupBy("w").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
                                .alias("best"))
    return (top.select("w", F.posexplode("best").alias("rank", "page"))
            .select(*_bounds("w"), (F.col("rank") + 1).alias("rank"), "page.url", "page.pv"))


def window_accumulate_stream(clicks: DataFrame, values: list[str], fold: WindowFold, size_ms: int,
                             slide_ms: int, delay_ms: int, key: str = "user_name") -> DataFrame:
    """Streaming form of ``operators.windows.window_accumulate``."""
    rows = _window_rows(clicks, values, size_ms, slide_ms, delay_ms, key)
    out = F.aggregate("rows", fold.start, fold.add, fold.result)
    return rows.select(key, *_bounds("w"), out.alias("out")).select(
        key, "window_start_ms", "window_end_ms", "out.*")


def window_apply_stream(clicks: DataFrame, columns: list[str],
                        function: Callable[[Column, Column, Column, Column], Column], out: str,
                        size_ms: int, slide_ms: int, delay_ms: int,
                        key: str = "user_name") -> DataFrame:
    """Streaming form of ``operators.windows.window_apply_column``; rows are ordered by ``columns``."""
    rows = _window_rows(clicks, columns, size_ms, slide_ms, delay_ms, key)
    rows = rows.select(key, *_bounds("w"), F.array_sort("rows").alias("rows"))
    bounds = ["window_start_ms", "window_end_ms"]
    return rows.select(key, *bounds, function(*[F.col(c) for c in [key, *bounds, "rows"]]).alias(out))


def _window_rows(clicks: DataFrame, columns: list[str], size_ms: int, slide_ms: int, delay_ms: int,
                 key: str) -> DataFrame:
    timed = event_time_clicks(clicks, delay_ms)
    return (timed.groupBy(_window("event_time", size_ms, slide_ms).alias("w"), key)
            .agg(F.collect_list(F.struct(*columns)).alias("rows")).where(F.col(key).isNotNull()))
