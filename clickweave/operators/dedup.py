"""Duplicate removal: redelivered clicks and producer retries.

Both keep the earliest copy of each logical record.  Copies share a small
group key (a click id, or the retried record's fields), so grouping shuffles
on that key with partial aggregation and no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """One row per ``id_col``: the row with the smallest ``order_col``, columns unchanged."""
    others = [c for c in df.columns if c not in (id_col, order_col)]
    best = F.min(F.struct(F.col(order_col).alias(order_col),
                          *[F.col(c).alias(c) for c in others])).alias("__best")
    return (df.groupBy(id_col).agg(best)
            .select(F.col(f"__best.{order_col}").alias(order_col), id_col,
                    *[F.col(f"__best.{c}").alias(c) for c in others])
            .select(*df.columns))


def drop_retries(df: DataFrame, identity: list[str], order_col: str) -> DataFrame:
    """Keep, among rows equal on ``identity`` (nulls equal), the one with the smallest order."""
    others = [c for c in df.columns if c not in identity and c != order_col]
    best = F.min(F.struct(F.col(order_col).alias(order_col),
                          *[F.col(c).alias(c) for c in others])).alias("__best")
    return (df.groupBy(*identity).agg(best)
            .select(*identity, F.col(f"__best.{order_col}").alias(order_col),
                    *[F.col(f"__best.{c}").alias(c) for c in others])
            .select(*df.columns))
