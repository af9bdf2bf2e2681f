"""Data layout: which partition holds which row, before a write or a costly step.

None of these changes the rows.  Each adds ``part``, the partition that holds
the row afterwards.  Partition choices are functions of the row (and a seed),
never of arrival order or randomness drawn at run time, so a retried task puts
every row where the first attempt did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.running import keyed_running
from clickweave.operators.scan import count_of


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition on the keys: equal keys (nulls included) share a partition."""
    return _with_part(df.repartition(n, *keys))


def random_spread(df: DataFrame, n: int, seed: int, *identity: str) -> DataFrame:
    """Spread rows over n partitions by a seeded hash of the row's identity columns.

    Independent of every other column, so a user's rows spread over all partitions.
    """
    target = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(n)).cast("int")
    return _with_part(df.repartitionById(n, target))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Even spread regardless of content (round-robin repartition)."""
    return _with_part(df.repartition(n))


def custom(df: DataFrame, n: int, chooser: Column) -> DataFrame:
    """Put each row in the exact partition ``chooser`` (an int expression in [0, n)) picks."""
    return _with_part(df.repartitionById(n, chooser.cast("int")))


def rescale(df: DataFrame, in_part: Column, m: int, n: int, order_col: str) -> DataFrame:
    """Go from m input partitions to n (a multiple of m): input i feeds only outputs
    i*f .. i*f + f - 1, with f = n / m.

    Each row's rank inside its input partition (in ``order_col`` order) deals it
    in turn over that partition's own outputs, so the outputs of one input
    differ by at most one row.  The rank is a running count computed in blocks,
    so an input partition of any size is ranked by many tasks.
    """
    if n % m:
        raise ValueError("n must be a multiple of m")
    f = n // m
    staged = df.withColumn("in_part", in_part.cast("int"))
    ranked = keyed_running(staged, [count_of("__rank")], "in_part", order_col=order_col)
    target = (F.col("in_part") * f + F.pmod(F.col("__rank"), F.lit(f))).cast("int")
    dealt = ranked.withColumn("__target", target).drop("__rank")
    return _with_part(dealt.repartitionById(n, F.col("__target"))).drop("__target")
