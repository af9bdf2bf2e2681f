"""Stateless per-row operators: projections, filters, splits and merges.

None of these keeps state, so the same functions apply unchanged to batch and
streaming DataFrames.  Splits are a ``tag`` column computed in one pass over
the input; each output is a filter on the tag, and a writer partitioned by tag
delivers all outputs in that single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equals_exactly(col: str, value: str) -> Column:
    """Exact string equality; null never matches."""
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def keep_user(df: DataFrame, name: str, col: str = "user_name") -> DataFrame:
    """Rows whose ``col`` equals ``name`` exactly (case, spaces and Unicode form matter).

    A plain equality: a null compares as unknown and is filtered out, and the
    predicate reaches the Parquet scan, which skips row groups by statistics.
    """
    return df.where(F.col(col) == F.lit(name))


def route_exclusive(df: DataFrame, routes: list[tuple[str, str]], default: str = "main",
                    col: str = "user_name") -> DataFrame:
    """Add ``tag``: the first route (tag, value) whose value equals ``col``, else ``default``."""
    tag = F.lit(default)
    for route_tag, value in reversed(routes):
        tag = F.when(equals_exactly(col, value), F.lit(route_tag)).otherwise(tag)
    return df.withColumn("tag", tag)


def tee(df: DataFrame, outputs: dict[str, Column], keep: list[str]) -> DataFrame:
    """Send every row to each output: one row per (input row, output) with ``tag`` and ``value``."""
    items = F.array(*[F.struct(F.lit(t).alias("tag"), v.cast("string").alias("value"))
                      for t, v in outputs.items()])
    return df.select(*keep, F.inline(items))


def split_outputs(tagged: DataFrame, tags: list[str]) -> dict[str, DataFrame]:
    """One DataFrame per tag (filters on the tag column; a write can instead partition by it)."""
    return {t: tagged.where(F.col("tag") == F.lit(t)) for t in tags}


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Merge frames of one schema by column name, keeping duplicates; no order is promised."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled_union(int_stream: DataFrame, long_stream: DataFrame, int_col: str = "value",
                   long_col: str = "value") -> DataFrame:
    """Two streams of different types, each element labelled by its own handler.

    Integers become ``<n>integer`` and longs ``<n>Long``; elements are never
    paired, so this is a union of two projections, not a join.
    """
    a = int_stream.select(F.concat(F.col(int_col).cast("string"),
                                   F.lit("integer")).alias("value"))
    b = long_stream.select(F.concat(F.col(long_col).cast("bigint").cast("string"),
                                    F.lit("Long")).alias("value"))
    return a.unionByName(b)
