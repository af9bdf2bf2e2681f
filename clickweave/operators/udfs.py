"""User-defined functions callable from SQL, and per-task user logic.

Scalar functions are registered as SQL functions whose bodies are built-in
expressions, so they run inside generated code with no Python round trip.  The
truncated-mean aggregate keeps its accumulator (exact decimal sum, count) in
built-in aggregates, which merge partially on the map side; only the final step
is the named function.  ``rich_map`` runs Python per partition with setup and
teardown, through Arrow batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Java's String.hashCode as a SQL expression over the argument ``s``: fold the
# UTF-16 code units (a code point above U+FFFF is a surrogate pair) modulo 2^32,
# then re-sign to 32 bits.
JAVA_STRING_HASH_BODY = (
    "CASE WHEN s IS NULL THEN NULL ELSE CAST((aggregate("
    "transform(sequence(1, char_length(s)), i -> ascii(substr(s, i, 1))), CAST(0 AS BIGINT), "
    "(h, c) -> CASE WHEN c < 65536 THEN pmod(h * 31 + c, 4294967296) "
    "ELSE pmod(h * 961 + (55296 + ((c - 65536) div 1024)) * 31 "
    "+ (56320 + pmod(c - 65536, 1024)), 4294967296) END) "
    "+ 2147483648) % 4294967296 - 2147483648 AS INT) END"
)


def register_java_string_hash(spark: SparkSession, name: str = "java_string_hash") -> str:
    """Register ``name(s STRING) -> INT``, Java's polynomial string hash, for SQL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {JAVA_STRING_HASH_BODY}")
    return name


def register_trunc_avg(spark: SparkSession, name: str = "trunc_avg") -> str:
    """Register the finishing step of the truncated integer mean.

    ``name(acc)`` takes the accumulator ``named_struct('total', sum(CAST(x AS
    DECIMAL(38,0))), 'n', count(x))`` and returns total div n (truncated toward
    zero) as BIGINT, or null when n is 0.  The decimal sum cannot overflow for
    any realistic row count.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        f"(acc STRUCT<total: DECIMAL(38,0), n: BIGINT>) RETURNS BIGINT "
        f"RETURN CASE WHEN acc.n = 0 THEN NULL ELSE CAST(acc.total div acc.n AS BIGINT) END")
    return name


def trunc_avg_accumulator_sql(column: str) -> str:
    """The accumulator expression the registered mean finishes (see ``register_trunc_avg``)."""
    return (f"named_struct('total', coalesce(sum(CAST({column} AS DECIMAL(38,0))), "
            f"CAST(0 AS DECIMAL(38,0))), 'n', count({column}))")


def register_trunc_avg_pandas(spark: SparkSession, name: str = "trunc_avg_small") -> str:
    """A one-call grouped-aggregate form of the truncated mean, for small groups.

    Grouped-aggregate pandas functions cannot merge partial results, so each
    group travels whole to one Python worker; prefer ``register_trunc_avg`` for
    large or skewed groups.
    """
    @F.pandas_udf(T.LongType())
    def trunc_avg(values: pd.Series) -> int | None:
        present = values.dropna()
        if present.empty:
            return None
        total = sum(int(v) for v in present)  # Python ints: exact, no 64-bit overflow
        q = abs(total) // len(present)
        return q if total >= 0 else -q

    spark.udf.register(name, trunc_avg)
    return name


def rich_map(df: DataFrame, fn: Callable[[pd.DataFrame, int], pd.DataFrame],
             schema: T.StructType | str,
             setup: Callable[[int], object] | None = None,
             teardown: Callable[[int, object], None] | None = None) -> DataFrame:
    """Map with per-task setup and teardown and access to the task index.

    ``setup(task_index)`` runs once before a task's first batch (also for an
    empty task), ``fn(batch, task_index)`` maps each Arrow batch, and
    ``teardown(task_index, resource)`` runs once after the last batch, even on
    failure.
    """
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        resource = setup(index) if setup else None
        log.info("task %d: setup", index)
        try:
            for batch in batches:
                yield fn(batch, index)
        finally:
            if teardown:
                teardown(index, resource)
            log.info("task %d: teardown", index)

    return df.mapInPandas(per_task, schema)


def task_index_column() -> Column:
    """The index of the task (partition) evaluating the row, as a built-in expression."""
    return F.spark_partition_id()
