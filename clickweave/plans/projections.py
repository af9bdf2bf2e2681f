"""Per-click projections, filters, splits and merges over the click log.

All are single-pass and stateless; each output column is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.routing import (equals_exactly, keep_user, labelled_union,
                                          route_exclusive, tee, union_all)
from clickweave.sources.tables import CLICK_COLUMNS, click_log

HOT_USER = "Ostravel"


def busiest_other_user(clicks: DataFrame, exclude: str) -> str | None:
    """The non-null user with the most clicks other than ``exclude`` (ties by name).

    One aggregate returns a single name, used as the second route of the split jobs.
    """
    row = (clicks.where(F.col("user_name").isNotNull() & (F.col("user_name") != exclude))
           .groupBy("user_name").count()
           .orderBy(F.desc("count"), F.asc("user_name")).select("user_name").first())
    return row[0] if row else None


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its user name (arrival_seq kept as the row's identity)."""
    return click_log(spark, data_dir).select("arrival_seq", "user_name")


def filter_rows(spark: SparkSession, data_dir: str, name: str = HOT_USER) -> DataFrame:
    """The clicks of one user, all five columns."""
    return keep_user(click_log(spark, data_dir), name).select(*CLICK_COLUMNS)


def route_side_outputs(spark: SparkSession, data_dir: str, name_a: str = HOT_USER,
                       name_b: str | None = None) -> DataFrame:
    """Exclusive split: name_a to 'a', name_b to 'b', the rest to 'main', in one pass.

    Side outputs hold (user, user, time) like the tuples they model; the main
    output holds (user, url, time).
    """
    clicks = click_log(spark, data_dir)
    if name_b is None:
        name_b = busiest_other_user(clicks, name_a)
    tagged = route_exclusive(clicks, [("a", name_a), ("b", name_b)])
    second = F.when(F.col("tag") == "main", F.col("url")).otherwise(F.col("user_name"))
    return tagged.select("tag", "arrival_seq", "user_name", second.alias("second"), "ts_ms")


def tee_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-exclusive split: url to 'main' and 'side' + user to 'side' for every click."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "user_name", "url")
    return tee(clicks, {"main": F.col("url"),
                        "side": F.concat(F.lit("side"), F.col("user_name"))},
               ["arrival_seq"]).select("tag", "arrival_seq", "value")


def conditional_project(spark: SparkSession, data_dir: str, name: str = HOT_USER) -> DataFrame:
    """The user name for one named user's clicks and the URL for all others."""
    clicks = click_log(spark, data_dir)
    value = F.when(equals_exactly("user_name", name), F.col("user_name")).otherwise(F.col("url"))
    return clicks.select("arrival_seq", value.alias("value"))


def union_all_users(spark: SparkSession, data_dir: str, name_a: str = HOT_USER,
                    name_b: str | None = None) -> DataFrame:
    """The clicks of two users merged into one frame, duplicates kept."""
    clicks = click_log(spark, data_dir).select(*CLICK_COLUMNS)
    if name_b is None:
        name_b = busiest_other_user(clicks, name_a)
    return union_all([keep_user(clicks, name_a), keep_user(clicks, name_b)])


def connect_coprocess(spark: SparkSession, data_dir: str, n_int: int | None = None,
                      n_long: int | None = None) -> DataFrame:
    """An integer stream 1..n_int and a long stream 1..n_long, each labelled by its own handler.

    By default both lengths are the click log's row count, which may exceed 32 bits.
    """
    if n_int is None or n_long is None:
        n = click_log(spark, data_dir).count()
        n_int = n if n_int is None else n_int
        n_long = n if n_long is None else n_long
    ints = spark.range(1, n_int + 1).select(F.col("id").alias("value"))
    longs = spark.range(1, n_long + 1).select(F.col("id").alias("value"))
    return labelled_union(ints, longs)


def process_with_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's ts_ms beside the event time assigned from it, in epoch ms."""
    clicks = click_log(spark, data_dir)
    event_time = F.timestamp_millis("ts_ms")
    return clicks.select("arrival_seq", "ts_ms", F.unix_millis(event_time).alias("event_time_ms"))


MAP_PROJECT_SQL = "SELECT arrival_seq, user_name FROM click_log"
FILTER_ROWS_SQL = "SELECT * FROM click_log WHERE user_name = 'Ostravel'"
CONDITIONAL_PROJECT_SQL = """
SELECT arrival_seq, CASE WHEN user_name = 'Ostravel' THEN user_name ELSE url END AS value
FROM click_log
"""
TEE_SIDE_OUTPUT_SQL = """
SELECT 'main' AS tag, arrival_seq, url AS value FROM click_log
UNION ALL SELECT 'side', arrival_seq, 'side' || user_name FROM click_log
"""
PROCESS_WITH_TIMESTAMP_SQL = "SELECT arrival_seq, ts_ms, ts_ms AS event_time_ms FROM click_log"
_OTHER_USER = """
(SELECT user_name FROM click_log WHERE user_name IS NOT NULL AND user_name <> 'Ostravel'
 GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1)
"""
ROUTE_SIDE_OUTPUTS_SQL = f"""
SELECT CASE WHEN user_name = 'Ostravel' THEN 'a' WHEN user_name = {_OTHER_USER} THEN 'b'
            ELSE 'main' END AS tag,
       arrival_seq, user_name,
       CASE WHEN user_name = 'Ostravel' OR user_name = {_OTHER_USER} THEN user_name
            ELSE url END AS second,
       ts_ms
FROM click_log
"""
UNION_ALL_SQL = f"""
SELECT * FROM click_log WHERE user_name = 'Ostravel'
UNION ALL SELECT * FROM click_log WHERE user_name = {_OTHER_USER}
"""
CONNECT_COPROCESS_SQL = """
SELECT CAST(i AS VARCHAR) || 'integer' AS value
FROM range(1, (SELECT count(*) FROM click_log) + 1) t(i)
UNION ALL SELECT CAST(i AS VARCHAR) || 'Long' FROM range(1, (SELECT count(*) FROM click_log) + 1) t(i)
"""
