"""SQL over registered views of the click log: projections, group counts, functions.

The click log is registered as a temporary view and queried with Spark SQL, so
Catalyst plans the statements exactly as it plans DataFrame code: filters and
column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.udfs import (register_java_string_hash, register_trunc_avg,
                                       trunc_avg_accumulator_sql)
from clickweave.sources.tables import click_log

CLICKS_VIEW = "clicks"


def register_clicks(spark: SparkSession, data_dir: str, view: str = CLICKS_VIEW) -> DataFrame:
    """Register the click log (five typed columns) as a temporary view and return it."""
    df = click_log(spark, data_dir)
    df.createOrReplaceTempView(view)
    return df


def sql_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the user name of every click in SQL over the registered click view.

    The view's schema is available as ``spark.table(view).schema``; the result is
    a projection, so in streaming form it is append-only.
    """
    register_clicks(spark, data_dir)
    return spark.sql(f"SELECT user_name FROM {CLICKS_VIEW}")


def click_view_schema(spark: SparkSession, data_dir: str) -> str:
    """The registered click view's schema as a tree string (what printSchema shows)."""
    return register_clicks(spark, data_dir).schema.treeString()


def table_select_where(spark: SparkSession, data_dir: str, name: str = "Ostravel") -> DataFrame:
    """User and URL of one user's clicks, through the DataFrame expression interface."""
    clicks = click_log(spark, data_dir)
    return clicks.select("user_name", "url").where(F.col("user_name") == F.lit(name))


def sql_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null URLs per user in SQL; null user names form one group."""
    register_clicks(spark, data_dir)
    return spark.sql(
        f"SELECT user_name, count(url) AS cnt FROM {CLICKS_VIEW} GROUP BY user_name")


def udaf_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer mean of ts_ms per user through the named SQL aggregate."""
    register_clicks(spark, data_dir)
    fn = register_trunc_avg(spark)
    return spark.sql(
        f"SELECT user_name, {fn}({trunc_avg_accumulator_sql('ts_ms')}) AS avg_ts_ms "
        f"FROM {CLICKS_VIEW} GROUP BY user_name")


def sql_scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """hash, user and URL for every click, the hash from a SQL function registered by name."""
    register_clicks(spark, data_dir)
    fn = register_java_string_hash(spark)
    return spark.sql(
        f"SELECT arrival_seq, {fn}(user_name) AS hash, user_name, url FROM {CLICKS_VIEW}")


def rowtime_view(spark: SparkSession, data_dir: str, view: str = "clicks_rowtime") -> DataFrame:
    """Register user, URL and an event-time column ``rt`` (UTC timestamp) as a view."""
    df = click_log(spark, data_dir).select(
        "user_name", "url", F.timestamp_millis("ts_ms").alias("rt"))
    df.createOrReplaceTempView(view)
    return spark.table(view)


def register_click_stream(clicks: DataFrame, view: str, delay: str = "5 seconds") -> DataFrame:
    """Register a stream of clicks as a view for SQL, with ``rt`` as its event time.

    A projection or filter over the view is an append-only stream.  A window over ``rt`` ends when
    the largest event time has passed it by ``delay``.  Clicks without a time have a null ``rt``.
    """
    timed = clicks.withColumn("rt", F.timestamp_millis("ts_ms")).withWatermark("rt", delay)
    timed.createOrReplaceTempView(view)
    return clicks.sparkSession.table(view)


SQL_OVER_STREAM_SQL = "SELECT user_name FROM click_log"

TABLE_SELECT_WHERE_SQL = "SELECT user_name, url FROM click_log WHERE user_name = 'Ostravel'"

SQL_GROUP_COUNT_SQL = "SELECT user_name, count(url) AS cnt FROM click_log GROUP BY user_name"

UDAF_AVG_SQL = """
SELECT user_name,
       CASE WHEN count(ts_ms) = 0 THEN NULL
            ELSE CAST(sum(CAST(ts_ms AS HUGEINT)) // count(ts_ms) AS BIGINT) END
         AS avg_ts_ms
FROM click_log GROUP BY user_name
"""

ROWTIME_VIEW_SQL = "SELECT user_name, url, make_timestamp(ts_ms * 1000) AS rt FROM click_log"

SQL_SCALAR_UDF_SQL = """
SELECT arrival_seq,
  CASE WHEN user_name IS NULL THEN NULL ELSE CAST((list_reduce(list_prepend(0::BIGINT,
    flatten(list_transform(range(1, length(user_name) + 1), lambda i:
      CASE WHEN unicode(substr(user_name, i::BIGINT, 1)) < 65536
           THEN [unicode(substr(user_name, i::BIGINT, 1))::BIGINT]
           ELSE [55296 + ((unicode(substr(user_name, i::BIGINT, 1)) - 65536) >> 10),
                 56320 + ((unicode(substr(user_name, i::BIGINT, 1)) - 65536) & 1023)]::BIGINT[]
      END))),
    lambda h, u: (h * 31 + u) % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER)
  END AS hash,
  user_name, url
FROM click_log
"""
