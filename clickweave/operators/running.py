"""Keyed running aggregates in arrival order: one output row per input row.

Each function emits, for every row, the aggregate of its key's rows up to and
including it in ``order_col`` order.  They are built on the blocked scan in
``clickweave.operators.scan``, so a key holding a large share of the rows is
spread over many tasks rather than sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.scan import (DEFAULT_ROWS_PER_BLOCK, RunningAgg, count_of, max_of,
                                       min_of, running, sequence_blocks)


def keyed_running(df: DataFrame, aggs: list[RunningAgg], key: str | None,
                  order_col: str = "arrival_seq", inclusive: bool = True,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Running aggregates per ``key`` (or over all rows when ``key`` is None)."""
    blk = sequence_blocks(df, order_col, rows_per_block)
    return running(df, aggs, [order_col], [blk], [key] if key else [], inclusive)


def running_count(df: DataFrame, key: str, out: str = "pv", **kw) -> DataFrame:
    """Running reduce of (key, 1) pairs: the key's row count so far (keyed reduce / sum)."""
    return keyed_running(df, [count_of(out)], key, **kw)


def running_extreme_by(df: DataFrame, key: str, value: str, payload: list[str],
                       largest: bool, order_col: str = "arrival_seq",
                       prefix: str = "best_", **kw) -> DataFrame:
    """The whole row with the largest (or smallest) ``value`` so far; earliest arrival wins ties.

    The comparison key is a struct (value, tie-breaker, payload...): for the
    maximum the tie-breaker is the negated order so that the earliest row wins.
    """
    tie = -F.col(order_col) if largest else F.col(order_col)
    best = F.struct(F.col(value).alias("v"), tie.alias("t"),
                    *[F.col(c).alias(f"p{i}") for i, c in enumerate(payload)])
    agg = (max_of if largest else min_of)("__best", best)
    out = keyed_running(df, [agg], key, order_col=order_col, **kw)
    order = -F.col("__best.t") if largest else F.col("__best.t")
    out = out.withColumn(f"{prefix}{order_col}", order)
    for i, c in enumerate(payload):
        out = out.withColumn(f"{prefix}{c}", F.col(f"__best.p{i}"))
    return out.withColumn(f"{prefix}{value}", F.col("__best.v")).drop("__best")


def first_of(order_col: str, cols: list[str], name: str = "__first") -> RunningAgg:
    """Running 'first row' aggregate: the smallest (order, cols...) struct so far."""
    return min_of(name, F.struct(F.col(order_col).alias("o"),
                                 *[F.col(c).alias(c) for c in cols]))


def count_changelog(df: DataFrame, key: str, counted: str, order_col: str = "arrival_seq",
                    **kw) -> DataFrame:
    """Change records of a per-key ``count(counted)`` kept up to date row by row.

    A key's first row inserts (``+I``) its count; each later row that changes the
    count retracts the old value (``-U``) and adds the new one (``+U``).  Rows
    that do not change the count (``counted`` null) emit nothing.  Null keys
    form one group.
    """
    out = keyed_running(df, [count_of("__cnt", F.col(counted)), count_of("__rows")], key,
                        order_col=order_col, **kw)
    return changelog_records(out, key, counted, order_col)


def changelog_records(counted: DataFrame, key: str, counted_col: str,
                      order_col: str = "arrival_seq") -> DataFrame:
    """Turn running ``__cnt`` (count so far) and ``__rows`` (rows so far) into change rows."""
    changed = F.col(counted_col).isNotNull()
    first = F.col("__rows") == 1
    rec = "array<struct<op:string,cnt:bigint>>"
    records = (F.when(first, F.array(F.struct(F.lit("+I").alias("op"),
                                              F.col("__cnt").alias("cnt"))))
               .when(changed, F.array(
                   F.struct(F.lit("-U").alias("op"), (F.col("__cnt") - 1).alias("cnt")),
                   F.struct(F.lit("+U").alias("op"), F.col("__cnt").alias("cnt"))))
               .otherwise(F.array().cast(rec)))
    return (counted.select(order_col, key, F.explode(records).alias("__rec"))
            .select(order_col, F.col("__rec.op").alias("op"), key,
                    F.col("__rec.cnt").alias("cnt")))
