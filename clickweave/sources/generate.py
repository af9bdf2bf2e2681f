"""Generated inputs: seeded click tables and streams, partitioned integer ranges.

Generated values are pure functions of (seed, seq), so a table, a stream, a
retried task or a different cluster layout all give the same rows.  Users and
URLs are drawn from lists held as small indexed tables; the index of a list
element is computed with a blocked running count, so lists of any length are
indexed without collecting them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.scan import count_of, running

ROWS_PER_BUCKET = 1_000_000
# Lists of at most so many users or URLs are sent whole to the task that makes a stream's rows.
SENT_VALUES = 1_000_000


def indexed_values(values: DataFrame, col: str, out: str = "idx") -> tuple[DataFrame, int]:
    """Distinct non-null values of ``col`` with a dense 0-based index, and their number.

    Values are bucketed by a hash; within a bucket they are ranked by value, and
    a bucket's offset is the count of the buckets before it.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    n = distinct.count()
    buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
    distinct = distinct.withColumn("__bucket", F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)))
    # Order is (bucket, value); each bucket is one block of that order.
    ranked = running(distinct, [count_of("__rank")], ["__bucket", col], [F.col("__bucket")])
    return ranked.select(col, (F.col("__rank") - 1).alias(out)), n


def pick(index_col: str, seq_col: str, seed: int, salt: str, n: int):
    """A uniform index in [0, n) as a function of (seed, salt, seq) only."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col(seq_col)), F.lit(n)).alias(index_col)


def generate_clicks(spark: SparkSession, n_rows: int, seed: int, start_ms: int,
                    users: DataFrame, urls: DataFrame, partitions: int | None = None) -> DataFrame:
    """``n_rows`` clicks one second apart, users and URLs drawn uniformly from the lists.

    ``users`` and ``urls`` are frames with a ``user_name`` and a ``url`` column.
    """
    user_idx, n_users = indexed_values(users, "user_name")
    url_idx, n_urls = indexed_values(urls, "url")
    if n_users == 0 or n_urls == 0:
        raise ValueError("user and URL lists must not be empty")
    seqs = spark.range(0, n_rows, 1, partitions) if partitions else spark.range(0, n_rows)
    return clicks_from_seq(seqs.withColumnRenamed("id", "seq"), seed, start_ms,
                           user_idx, n_users, url_idx, n_urls)


def clicks_from_seq(seqs: DataFrame, seed: int, start_ms: int, user_idx: DataFrame, n_users: int,
                    url_idx: DataFrame, n_urls: int) -> DataFrame:
    """Attach generated user, URL and time to a frame of ``seq`` values (table or stream)."""
    base = seqs.select("seq", pick("__u", "seq", seed, "user", n_users),
                       pick("__r", "seq", seed, "url", n_urls))
    out = (base.join(user_idx.withColumnRenamed("idx", "__u"), "__u")
           .join(url_idx.withColumnRenamed("idx", "__r"), "__r"))
    return out.select("seq", "user_name", "url",
                      (F.lit(start_ms) + F.col("seq") * 1000).alias("ts_ms"))


def generate_click_stream(spark: SparkSession, rows_per_second: int, seed: int, start_ms: int,
                          users: DataFrame, urls: DataFrame) -> DataFrame:
    """Streaming form: rows in seq order at a given rate, same values as the table form.

    The rate is kept by the clock, one task makes the rows in order, and lists that go to it whole
    leave the order as it is.  With longer lists than SENT_VALUES, only the rows of different
    micro-batches come in order.
    """
    user_idx, n_users = indexed_values(users, "user_name")
    url_idx, n_urls = indexed_values(urls, "url")
    if n_users == 0 or n_urls == 0:
        raise ValueError("user and URL lists must not be empty")
    if max(n_users, n_urls) <= SENT_VALUES:
        user_idx, url_idx = F.broadcast(user_idx), F.broadcast(url_idx)
    seqs = (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
            .option("numPartitions", "1").load().select(F.col("value").alias("seq")))
    return clicks_from_seq(seqs, seed, start_ms, user_idx, n_users, url_idx, n_urls)


def parallel_range(spark: SparkSession, start: int, end: int, partitions: int) -> DataFrame:
    """Integers in [start, end) split over ``partitions``; ``part`` is the producing partition.

    Each partition produces one run of consecutive values, runs follow the
    order of the partitions, and sizes differ by at most one.
    """
    return spark.range(start, end, 1, partitions).select(
        F.col("id").alias("value"), F.spark_partition_id().alias("part"))
