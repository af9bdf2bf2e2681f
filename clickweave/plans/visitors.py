"""What visitors do: visits, product funnels, a directory of names, searches, abandoned carts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.utf8 import decode_utf8
from clickweave.operators.keyed import Cell, process_keyed, running_reduce
from clickweave.operators.visits import reached_steps, with_activity_spans
from clickweave.plans.clicks import click_dedup_redeliveries
from clickweave.sources.tables import click_log

PRODUCT_PAGE = "./prod?id="
SEARCH_PAGE = "./search?q="
CART, ORDERS = "./cart", "./orders"
HALF_HOUR_MS = 1_800_000


def visitor_sessions(spark: SparkSession, data_dir: str, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Each visitor's visits, separated by more than ``gap_ms`` without a click.

    Redelivered clicks count once.  A visit has its first and last time, clicks, distinct pages,
    and the pages it began and ended on.
    """
    clicks = with_activity_spans(click_dedup_redeliveries(spark, data_dir), "user_name", "ts_ms",
                                 gap_ms, "start_ms")
    at = F.struct("ts_ms", "arrival_seq", "url")
    pages = clicks.groupBy("user_name", "start_ms", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
    visits = pages.groupBy("user_name", "start_ms").agg(
        F.sum("n").alias("clicks"), F.count("url").alias("pages"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return visits.select("user_name", "start_ms", F.col("last.ts_ms").alias("end_ms"), "clicks",
                         "pages", F.col("first.url").alias("entry_url"),
                         F.col("last.url").alias("exit_url"))


def product_funnel(spark: SparkSession, data_dir: str, span_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Per product page: visitors who saw it, then their cart, then their orders in ``span_ms``."""
    url = F.col("url")
    step = (F.when(url.startswith(PRODUCT_PAGE), 0).when(url == CART, 1).when(url == ORDERS, 2))
    clicks = (click_log(spark, data_dir).where("user_name is not null and ts_ms is not null")
              .select("user_name", "url", "ts_ms", step.alias("step")).where("step is not null")
              .distinct())
    views = reached_steps(clicks, "user_name", "ts_ms", "step", 2, span_ms)
    visitors = views.groupBy("url", "user_name").agg(F.max("reached").alias("reached"))
    return visitors.groupBy("url").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("reached") >= 1).alias("to_cart"),
        F.count_if(F.col("reached") >= 2).alias("to_orders"))


def match_form(name: str) -> str:
    """A name without case, accents and outer spaces; spellings with one form are one visitor."""
    letters = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in letters if unicodedata.category(c) != "Mn").strip(" ")


def visitor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visitor, the spellings of their name merged, with their activity.

    The most used spelling is the main one, ties going to the smallest.  Names are normalised in
    Python, once per distinct spelling, since Spark has no function for it.
    """
    @F.pandas_udf("string")
    def form(names: pd.Series) -> pd.Series:
        return names.map(match_form)

    spellings = (click_dedup_redeliveries(spark, data_dir).where("user_name is not null")
                 .groupBy("user_name").agg(F.count(F.lit(1)).alias("n"),
                                           F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")))
    main = F.min(F.struct((-F.col("n")).alias("n"), "user_name"))["user_name"]
    return (spellings.withColumn("visitor", form("user_name")).groupBy("visitor").agg(
        main.alias("main_name"), F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("clicks"),
        F.min("lo").alias("first_ms"), F.max("hi").alias("last_ms")))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term that visitors search for, with its number of searches and searchers.

    Terms are separated by ``+`` and percent-decoded as UTF-8.  Case and Unicode form matter.
    """
    query = F.regexp_extract(F.substr("url", F.lit(len(SEARCH_PAGE) + 1)), "^[^&#]*+", 0)
    pieces = F.lit("(?:%[0-9A-Fa-f]{2})++|[^%]++|%")

    def decoded(term):
        return F.array_join(F.transform(F.regexp_extract_all(term, pieces, F.lit(0)), lambda p:
                                        F.when(p.startswith("%") & (F.length(p) > 1),
                                               decode_utf8(F.unhex(F.replace(p, F.lit("%")))))
                                        .otherwise(p)), "")

    terms = F.array_distinct(F.transform(F.filter(F.split(query, r"\+"), lambda t: t != ""),
                                         decoded))
    clicks = click_dedup_redeliveries(spark, data_dir).where(F.col("url").startswith(SEARCH_PAGE))
    return (clicks.select("user_name", F.explode(terms).alias("term"))
            .groupBy("term", "user_name").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("term").agg(F.sum("n").alias("searches"),
                                 F.count("user_name").alias("searchers")))


class AbandonedCart:
    """Reports a cart that is not followed by a look at the orders within ``wait_ms``."""

    OUTPUT = T.StructType([T.StructField("cart_ms", T.LongType()),
                           T.StructField("deadline_ms", T.LongType())])

    def __init__(self, wait_ms: int) -> None:
        self.wait_ms = wait_ms

    def on_row(self, cell: Cell, time_ms: int, row: tuple) -> list[tuple]:
        if row[0] == ORDERS:
            cell.timer_ms = None
        elif row[0] == CART and cell.timer_ms is None:
            cell.state, cell.timer_ms = time_ms, time_ms + self.wait_ms
        return []

    def on_timer(self, cell: Cell, time_ms: int) -> list[tuple]:
        return [(cell.state, time_ms)]


def abandoned_carts(spark: SparkSession, data_dir: str, wait_ms: int = 900_000) -> DataFrame:
    """Carts that their visitor left for ``wait_ms`` without a look at the orders."""
    clicks = (click_log(spark, data_dir).where(F.col("url").isin(CART, ORDERS))
              .select("user_name", "ts_ms", "arrival_seq", "url"))
    return process_keyed(clicks, "user_name", ["ts_ms", "arrival_seq"], ["url"],
                         AbandonedCart(wait_ms), AbandonedCart.OUTPUT, wait_ms)


def longer_pause(a: tuple, b: tuple) -> tuple:
    """Join two stretches of clicks, each (first_ms, last_ms, longest_ms)."""
    return a[0], b[1], max(a[2], b[2], b[0] - a[1])


def longest_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, in arrival order, the visitor's first and last time and longest pause so far."""
    clicks = click_log(spark, data_dir).where("ts_ms is not null").select(
        "arrival_seq", "user_name", F.col("ts_ms").alias("first_ms"),
        F.col("ts_ms").alias("last_ms"), F.lit(0).cast("bigint").alias("longest_ms"))
    return running_reduce(clicks, "user_name", "arrival_seq",
                          ["first_ms", "last_ms", "longest_ms"], longer_pause)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_FIRST_COPIES = """
WITH c AS (SELECT * FROM click_log
           QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY arrival_seq) = 1)
"""

VISITOR_SESSIONS_SQL = _FIRST_COPIES + """,
t AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, arrival_seq) AS gap
      FROM c WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
v AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000)
        OVER (PARTITION BY user_name ORDER BY ts_ms, arrival_seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM t)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks,
       count(DISTINCT url) AS pages, list(url ORDER BY ts_ms, arrival_seq)[1] AS entry_url,
       list(url ORDER BY ts_ms, arrival_seq)[-1] AS exit_url
FROM v GROUP BY user_name, visit
"""

PRODUCT_FUNNEL_SQL = """
WITH c AS (SELECT DISTINCT user_name, url, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT * FROM c WHERE starts_with(url, './prod?id=')),
k AS (SELECT p.url, p.user_name, k.ts_ms AS cart_ms, p.ts_ms FROM p JOIN c AS k
      ON k.user_name = p.user_name AND k.url = './cart' AND k.ts_ms > p.ts_ms
      AND k.ts_ms <= p.ts_ms + 1800000),
o AS (SELECT k.url, k.user_name FROM k JOIN c AS o
      ON o.user_name = k.user_name AND o.url = './orders' AND o.ts_ms > k.cart_ms
      AND o.ts_ms <= k.ts_ms + 1800000)
SELECT url, count(DISTINCT user_name) AS viewers,
  (SELECT count(DISTINCT user_name) FROM k WHERE k.url = p.url) AS to_cart,
  (SELECT count(DISTINCT user_name) FROM o WHERE o.url = p.url) AS to_orders
FROM p GROUP BY url
"""

LONGEST_PAUSES_SQL = """
WITH t AS (SELECT *, lag(ts_ms) OVER u AS before FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
           WINDOW u AS (PARTITION BY user_name ORDER BY arrival_seq))
SELECT arrival_seq, user_name, first_value(ts_ms) OVER u AS first_ms, ts_ms AS last_ms,
       greatest(0, max(ts_ms - before) OVER u) AS longest_ms
FROM t WINDOW u AS (PARTITION BY user_name ORDER BY arrival_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
