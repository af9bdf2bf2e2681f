"""Window aggregates: page views, distinct visitors and their ratios per window.

Every aggregate here merges partially before its shuffle.  Exact distinct
visitors go through two aggregations: first one row per (window, visitor), with
its click count, keyed by both so that a hot visitor is already summed on the
map side; then one row per window.  Visitor arrays are built from those
distinct pairs, and only for short windows, where the array is the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_COLS = ["window_start_ms", "window_end_ms"]


def _weight(pairs: DataFrame, weight: str | None):
    return F.sum(weight) if weight else F.count(F.lit(1))


def window_uv_pv(pairs: DataFrame, key: str | None = None, visitor: str = "user_name",
                 with_users: bool = False, weight: str | None = None,
                 run_col: str | None = None) -> DataFrame:
    """pv (rows) and uv (distinct non-null visitors) per window, optionally per key.

    ``pairs`` holds one row per kept (row, window), or pre-aggregated rows whose
    ``weight`` column counts rows.  With ``with_users`` the sorted distinct
    visitors are returned as ``users``.  ``run_col`` is the run of each window, if a
    visitor's rows of a run are in one task already.
    """
    group = ([key] if key else []) + WINDOW_COLS
    if key == visitor:
        # Under a visitor key each group holds exactly one visitor.
        runs = [run_col] if run_col else []
        return (pairs.groupBy(*group, *runs).agg(_weight(pairs, weight).alias("pv")).drop(*runs)
                .withColumn("uv", F.lit(1).cast("bigint")))
    per_visitor = pairs.groupBy(*group, visitor).agg(_weight(pairs, weight).alias("__n"))
    aggs = [F.sum("__n").alias("pv"), F.count(visitor).alias("uv")]
    if with_users:
        aggs.append(F.sort_array(F.collect_list(visitor)).alias("users"))
    return per_visitor.groupBy(*group).agg(*aggs)


def range_uv_pv(ranges: DataFrame, slide_ms: int, size_ms: int,
                visitor: str = "user_name") -> DataFrame:
    """pv and uv per sliding window from ``kept_window_ranges`` that keep ``visitor``.

    A visitor's overlapping ranges are cut so that each window is in one of them.  Ranges are then
    counted over all visitors, and only these counts are spread over their windows: what is
    shuffled doesn't grow with the number of windows a click is in.
    """
    views = ranges.groupBy("first_ms", "last_ms").agg(F.sum("weight").alias("pv"))
    widest = (ranges.where(F.col(visitor).isNotNull())
              .groupBy(visitor, "first_ms").agg(F.max("last_ms").alias("last_ms")))
    earlier = (Window.partitionBy(visitor).orderBy("first_ms")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("first_ms"), F.max("last_ms").over(earlier) + F.lit(slide_ms))
    visitors = (widest.select(fresh.alias("first_ms"), "last_ms").where("first_ms <= last_ms")
                .groupBy("first_ms", "last_ms").agg(F.count(F.lit(1)).alias("uv")))
    both = views.withColumn("uv", F.lit(0).cast("bigint")).unionByName(
        visitors.withColumn("pv", F.lit(0).cast("bigint")))
    start = F.explode(F.sequence("first_ms", "last_ms", F.lit(slide_ms).cast("bigint")))
    return (both.select(start.alias("window_start_ms"), "pv", "uv")
            .groupBy("window_start_ms").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


def window_pv_approx_uv(pairs: DataFrame, visitor: str = "user_name",
                        rsd: float = 0.02, weight: str | None = None) -> DataFrame:
    """Exact pv and a HyperLogLog++ estimate of distinct visitors per window.

    The sketch merges across partitions in any order, so the estimate does not
    depend on row order or layout; state per window is a few kilobytes however
    many visitors it holds.  rsd 0.02 keeps every window well inside 15%.
    """
    return pairs.groupBy(*WINDOW_COLS).agg(
        _weight(pairs, weight).alias("pv"),
        F.approx_count_distinct(visitor, rsd).alias("uv_approx"))


def window_counts_per_key(pairs: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Rows per key and window (null keys are counted nowhere)."""
    return (pairs.where(F.col(key).isNotNull())
            .groupBy(key, *WINDOW_COLS).agg(_weight(pairs, weight).alias("pv")))


def window_aggregate(pairs: DataFrame, aggs: dict, key: str | None = None,
                     finish: dict | None = None) -> DataFrame:
    """A user-defined incremental window aggregate with an optional last step.

    ``aggs`` maps output names to aggregate Columns (the accumulator: built-in
    aggregates merge partially before the shuffle); ``finish`` maps names to
    Columns over the key, the window bounds and the accumulators, like a
    process-window step that sees the key and the window.
    """
    group = ([key] if key else []) + WINDOW_COLS
    out = pairs.groupBy(*group).agg(*[c.alias(n) for n, c in aggs.items()])
    for name, col in (finish or {}).items():
        out = out.withColumn(name, col)
    return out


def window_apply(pairs: DataFrame, fn, schema, key: str | None = None) -> DataFrame:
    """A user function over all rows of one key and window (pandas in, pandas out).

    Each (key, window) group goes whole to one Python call, so use it for
    logic that cannot be an incremental aggregate; groups are as large as a
    key's rows in one window.
    """
    group = ([key] if key else []) + WINDOW_COLS
    return pairs.groupBy(*group).applyInPandas(fn, schema)


# Rows of one key, window and arrival range that are folded in one go.
FOLD_ROWS = 65_536


@dataclass(frozen=True)
class WindowFold:
    """A user's own incremental aggregate, as functions of columns.

    ``start`` is the empty accumulator, ``add`` takes an accumulator and a row, ``merge`` two
    accumulators, and ``result`` turns the last one into a struct of output columns.
    """

    start: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    result: Callable[[Column], Column]


def window_accumulate(pairs: DataFrame, key: str, values: list[str], fold: WindowFold,
                      order_col: str = "arrival_seq",
                      last_step: Callable[[Column, Column, Column, Column], Column] | None = None
                      ) -> DataFrame:
    """Run ``fold`` over the rows of each key and window.

    ``pairs`` holds one row per kept (row, window).  Rows are folded by ranges of ``order_col``
    first and the ranges' accumulators are merged, so a window with many rows of one key is never
    in one place.  ``last_step`` gets the result, the key and the window's bounds, and returns the
    struct to use instead.
    """
    group = [key, *WINDOW_COLS]
    part = F.call_function("div", F.col(order_col), F.lit(FOLD_ROWS))
    parts = (pairs.where(F.col(key).isNotNull()).groupBy(*group, part.alias("__part"))
             .agg(F.collect_list(F.struct(*values)).alias("__rows"))
             .select(*group, F.aggregate("__rows", fold.start, fold.add).alias("__acc")))
    merged = parts.groupBy(*group).agg(F.collect_list("__acc").alias("__accs"))
    result = F.aggregate("__accs", fold.start, fold.merge, fold.result)
    if last_step:
        result = last_step(result, *[F.col(c) for c in group])
    return merged.select(*group, result.alias("__out")).select(*group, "__out.*")


def window_apply_column(pairs: DataFrame, key: str, order_cols: list[str], values: list[str],
                        function: Callable[[Column, Column, Column, Column], Column],
                        out: str) -> DataFrame:
    """Like ``window_apply``, for a function of columns, which needs no Python on the executors.

    The function takes the key, the window's bounds and an array of structs in ``order_cols``
    order, and returns the value of column ``out``.  It sees all rows at once, so windows should be short; an aggregate that
    can be built up step by step belongs in ``window_accumulate``.
    """
    group = [key, *WINDOW_COLS]
    rows = F.array_sort(F.collect_list(F.struct(*order_cols, *values)))
    return (pairs.where(F.col(key).isNotNull()).groupBy(*group).agg(rows.alias("__rows"))
            .select(*group, function(*[F.col(c) for c in group], F.col("__rows")).alias(out)))


def top_per_window(counts: DataFrame, k: int, value: str = "pv", name: str = "url") -> DataFrame:
    """The ``k`` rows with the largest ``value`` of each window, ranked from 1; ties by ``name``.

    Spark keeps the best k of each window in every task before the shuffle.
    """
    best = Window.partitionBy("window_start_ms").orderBy(F.col(value).desc(), F.col(name))
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
