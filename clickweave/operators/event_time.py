"""Event time in arrival order: per-row watermarks, window assignment and late rows.

A stream's watermark after a row is the largest event time seen so far minus the
allowed disorder.  In batch the same quantity is a running maximum in arrival
order, computed with the blocked scan so that no single task sees the whole
table.  A click is late for a window when the largest event time among the
clicks that arrived before it, minus the delay, has already reached the window's
end: that window has fired and the click is left out of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.scan import ROWS_PER_TASK, gathered, max_of, running, sequence_blocks

# Sliding windows are counted in runs of so many, and a task holds so many rows of them.
WINDOWS_PER_RUN = 256
WINDOW_ROWS_PER_TASK = 2_000_000


def with_max_event_time(df: DataFrame, order_col: str = "arrival_seq",
                        time_col: str = "ts_ms", before_col: str | None = "max_before_ms",
                        through_col: str | None = None,
                        rows_per_block: int = ROWS_PER_TASK, rows: int | None = None) -> DataFrame:
    """Add the largest event time among rows strictly before (and/or up to) each row.

    ``before_col`` excludes the row itself (null for the first row);
    ``through_col`` includes it.  Rows with a null time do not move the maximum.
    ``rows`` is the number of rows, if known.
    """
    rows = df.count() if rows is None else rows
    blk = sequence_blocks(df, order_col, rows_per_block, rows)
    out = running(df, [max_of(before_col or "__mb", F.col(time_col))], [order_col], [blk],
                  inclusive=False, rows=rows)
    if through_col:
        out = out.withColumn(through_col, F.greatest(F.col(before_col or "__mb"), F.col(time_col)))
    if before_col is None:
        out = out.drop("__mb")
    return out


def with_watermark_flags(df: DataFrame, delay_ms: int, order_col: str = "arrival_seq",
                         time_col: str = "ts_ms",
                         rows_per_block: int = ROWS_PER_TASK) -> DataFrame:
    """Per row: ``watermark_ms`` after it and ``is_late`` (behind the watermark before it).

    The watermark is the largest event time so far minus the delay minus 1 ms, the
    bounded-disorder rule; a row is late when its time is at most the watermark
    just before it.  The first row is never late.  Rows with a null time are
    dropped first: they carry no event time.
    """
    clicks = df.where(F.col(time_col).isNotNull())
    out = with_max_event_time(clicks, order_col, time_col, "__before", "__through", rows_per_block)
    return (out
            .withColumn("watermark_ms", F.col("__through") - F.lit(delay_ms + 1))
            .withColumn("is_late", F.coalesce(
                F.col(time_col) <= F.col("__before") - F.lit(delay_ms + 1), F.lit(False)))
            .drop("__before", "__through"))


def assign_windows(df: DataFrame, size_ms: int, slide_ms: int, time_col: str = "ts_ms",
                   start_col: str = "window_start_ms", end_col: str = "window_end_ms") -> DataFrame:
    """One row per (row, window containing its time); windows [start, start + size), starts
    multiples of the slide.  Sliding windows fan each row out to ceil(size / slide) rows."""
    t = F.col(time_col)
    last_start = t - F.pmod(t, F.lit(slide_ms))
    fan_out = math.ceil(size_ms / slide_ms)
    if fan_out == 1:
        out = df.withColumn(start_col, last_start)
    else:
        k = F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1)))
        out = df.withColumn("__k", k).withColumn(start_col, last_start - F.col("__k") * slide_ms)
        out = out.drop("__k")
    out = out.withColumn(end_col, F.col(start_col) + F.lit(size_ms))
    return out.where(F.col(end_col) > t) if size_ms % slide_ms else out


def late_condition(delay_ms: int, before_col: str = "max_before_ms",
                   end_col: str = "window_end_ms") -> Column:
    """True for a (click, window) pair whose window fired before the click arrived."""
    return F.coalesce(F.col(before_col) - F.lit(delay_ms) >= F.col(end_col), F.lit(False))


def windowed_clicks(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                    order_col: str = "arrival_seq", time_col: str = "ts_ms",
                    rows_per_block: int = ROWS_PER_TASK) -> DataFrame:
    """Click and window pairs with ``max_before_ms`` and an ``is_late`` flag per pair."""
    timed = clicks.where(F.col(time_col).isNotNull())
    timed = with_max_event_time(timed, order_col, time_col, "max_before_ms",
                                rows_per_block=rows_per_block)
    pairs = assign_windows(timed, size_ms, slide_ms, time_col)
    return pairs.withColumn("is_late", late_condition(delay_ms))


def kept_window_weights(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                        keep: list[str], order_col: str = "arrival_seq", time_col: str = "ts_ms",
                        rows_per_block: int = ROWS_PER_TASK, run_col: str | None = None) -> DataFrame:
    """Kept (row, window) pairs, pre-aggregated: ``keep`` columns, window bounds, ``weight``.

    A click belongs to the windows starting at its last slide start and the
    fan-out - 1 starts before it; the late rule keeps exactly the first
    ``kept`` of them (the latest windows), where ``kept`` follows from the
    click's time and the largest earlier time.  Clicks are counted per
    (keep columns, slide start, kept) before the fan-out, so the expansion
    multiplies groups, not clicks.

    ``run_col`` names a further column, the run of neighbouring windows that a window is in.  All
    rows with the same ``keep`` columns and run are then in one task, so that an aggregate per
    window needs no shuffle of the multiplied rows.  This suits keys with few clicks in a run.
    """
    timed = clicks.where(F.col(time_col).isNotNull())
    rows = timed.count()
    timed = with_max_event_time(timed, order_col, time_col, "__before",
                                rows_per_block=rows_per_block, rows=rows)
    t = F.col(time_col)
    fan_out = math.ceil(size_ms / slide_ms)
    last_start = t - F.pmod(t, F.lit(slide_ms))
    # Window k (start = last_start - k * slide) is kept while its end exceeds
    # before - delay: k < (last_start + size - before + delay) / slide.
    room = last_start + F.lit(size_ms) - F.col("__before") + F.lit(delay_ms)
    # Clamped before the cast: an absurd time far from the others still counts in its windows.
    windows = F.call_function("div", room + F.lit(slide_ms - 1), F.lit(slide_ms))
    kept = F.when(F.col("__before").isNull(), F.lit(fan_out)).otherwise(
        F.least(F.lit(fan_out), F.greatest(F.lit(0), windows)).cast("int"))
    grouped = (timed.select(*keep, last_start.alias("__last"), kept.alias("__kept"),
                            t.alias("__t"))
               .where(F.col("__kept") > 0))
    if run_col:
        earliest = F.col("__last") - (F.col("__kept") - 1) * slide_ms
        runs = F.sequence(_run_of(earliest, slide_ms), _run_of(F.col("__last"), slide_ms),
                          F.lit(WINDOWS_PER_RUN * slide_ms).cast("bigint"))
        keep = [*keep, run_col]
        grouped = gathered(grouped.withColumn(run_col, F.explode(runs)), rows * fan_out, *keep,
                           rows_per_task=WINDOW_ROWS_PER_TASK)
    if size_ms % slide_ms:
        # Windows that do not contain the click depend on its exact time.
        grouped = grouped.groupBy(*keep, "__last", "__kept", "__t").agg(
            F.count(F.lit(1)).alias("weight"))
    else:
        grouped = grouped.groupBy(*keep, "__last", "__kept").agg(F.count(F.lit(1)).alias("weight"))
    out = (grouped.withColumn("__k", F.explode(F.sequence(F.lit(0), F.col("__kept") - 1)))
           .withColumn("window_start_ms", F.col("__last") - F.col("__k") * slide_ms)
           .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))
    if size_ms % slide_ms:
        out = out.where(F.col("window_end_ms") > F.col("__t"))
    if run_col:
        out = out.where(_run_of(F.col("window_start_ms"), slide_ms) == F.col(run_col))
    return out.select(*keep, "window_start_ms", "window_end_ms", "weight")


def _run_of(start: Column, slide_ms: int) -> Column:
    """The first start in the run of windows that the window starting at ``start`` is in."""
    return start - F.pmod(start, F.lit(WINDOWS_PER_RUN * slide_ms))


def kept_window_ranges(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                       keep: list[str], order_col: str = "arrival_seq", time_col: str = "ts_ms",
                       rows_per_block: int = ROWS_PER_TASK) -> DataFrame:
    """The windows that keep each click, as the range ``first_ms`` to ``last_ms`` of their starts.

    Equal rows are counted in ``weight``.  The late rule always keeps a click's latest windows, so
    they are one range.  The size must be a multiple of the slide.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    timed = clicks.where(F.col(time_col).isNotNull())
    timed = with_max_event_time(timed, order_col, time_col, "__before",
                                rows_per_block=rows_per_block)
    last = F.col(time_col) - F.pmod(F.col(time_col), F.lit(slide_ms))
    # The first window that had not fired: its end is above the largest earlier time - delay.
    fired = F.col("__before") - F.lit(delay_ms + size_ms)
    open_from = fired - F.pmod(fired, F.lit(slide_ms)) + F.lit(slide_ms)
    first = F.greatest(last - F.lit(size_ms - slide_ms), open_from)
    return (timed.select(*keep, first.alias("first_ms"), last.alias("last_ms"))
            .where("first_ms <= last_ms")
            .groupBy(*keep, "first_ms", "last_ms").agg(F.count(F.lit(1)).alias("weight")))
