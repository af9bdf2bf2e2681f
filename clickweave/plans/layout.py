"""Layout jobs over the click log: key, random, round-robin, rescale and custom placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.layout import by_key, custom, random_spread, rescale, round_robin
from clickweave.sources.tables import CLICK_COLUMNS, click_log


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log(spark, data_dir).select(*CLICK_COLUMNS)


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """All rows of one user in one partition (nulls together)."""
    return by_key(_clicks(spark, data_dir), n, "user_name")


def partition_random(spark: SparkSession, data_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Rows spread at random over n partitions, repeatably for the seed."""
    return random_spread(_clicks(spark, data_dir), n, seed, "arrival_seq")


def partition_round_robin(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Rows spread evenly over n partitions regardless of content."""
    return round_robin(_clicks(spark, data_dir), n)


def partition_rescale(spark: SparkSession, data_dir: str, m: int = 2, n: int = 4) -> DataFrame:
    """From m = 2 input partitions (click_id mod 2) to n = 4, each input feeding its own pair."""
    df = _clicks(spark, data_dir)
    out = rescale(df, F.pmod(F.col("click_id"), F.lit(m)), m, n, "arrival_seq")
    return out.select(*CLICK_COLUMNS, "in_part", "part")


def partition_custom(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The user's function picks the partition: even click_id to 0, odd to 1."""
    return custom(_clicks(spark, data_dir), n, F.pmod(F.col("click_id"), F.lit(2)))
