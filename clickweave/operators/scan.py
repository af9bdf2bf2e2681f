"""Running (prefix) aggregates over an order, computed in bounded blocks.

A running aggregate per key in arrival order is, in its plain form, a window
``partitionBy(key).orderBy(seq)``.  That puts a whole key in one task, and with
no key the whole table in one task, so one hot user or a global total would
serialise the job.  Here rows are cut into blocks of consecutive order values:

1. every (key, block) is a window partition of bounded size, giving the
   running value inside the block;
2. an aggregate, merged partially before its shuffle, gives one total per (key, block);
3. an exclusive running aggregate over those totals gives each block its
   carry-in (the summary has at most one row per key and block);
4. a join on (key, block) adds the carry-in to every row.

The result is exactly the single-window result.  Only aggregates whose
combination is associative are offered: count, sum, max and min (max and min
also over structs, which covers "value at the largest or smallest order").
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per block: large enough that the carry-in table stays small, small enough
# that one block sorts in a task's memory.
DEFAULT_ROWS_PER_BLOCK = 4_000_000
# The carry-in table of a keyless scan is broadcast; this many blocks is its bound.
MAX_BLOCKS = 1_000_000
# Stretches of an order column with equal parts of its rows, and the part that each end has alone.
STRETCHES = 16
TAIL = 0.001
# The sketch of quantiles is right to one in so many rows, well below TAIL.
SKETCH = 10_000
# Rows that a task sorts or groups at once.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: output ``name``, ``kind`` (count/sum/max/min) of ``expr``."""

    name: str
    kind: str
    expr: Column


def count_of(name: str, expr: Column | None = None) -> RunningAgg:
    return RunningAgg(name, "count", expr if expr is not None else F.lit(1))


def sum_of(name: str, expr: Column) -> RunningAgg:
    return RunningAgg(name, "sum", expr)


def max_of(name: str, expr: Column) -> RunningAgg:
    return RunningAgg(name, "max", expr)


def min_of(name: str, expr: Column) -> RunningAgg:
    return RunningAgg(name, "min", expr)


def gathered(df: DataFrame, rows: int, *cols: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Bring rows with equal ``cols`` into one task, with more tasks the more ``rows`` there are.

    Shuffles that Spark plans have a set number of tasks, so that each one's share, and the memory to
    sort or group it, grows with the table.
    """
    spark = df.sparkSession
    tasks = math.ceil(rows / rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*cols)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *cols)


def sequence_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                    rows: int | None = None) -> Column:
    """Block number of an integer order column, for blocks of about ``rows_per_block`` rows.

    Blocks follow the order and stay below MAX_BLOCKS or a few more.  A sketch of the column's
    quantiles cuts it into stretches with a known part of the rows, and each stretch into blocks of
    equal width.  So values far from all others, or dense and sparse times, leave most blocks near
    their size: one block holds a sixteenth of the rows at most, and the ends a thousandth.
    ``rows`` is their number, if known.
    """
    n = df.agg(F.count(order_col)).first()[0] if rows is None else rows
    blocks = min(MAX_BLOCKS, math.ceil(n / rows_per_block))
    if blocks <= 1:
        return F.lit(0).cast("bigint")
    parts = sorted({0.0, TAIL, *(i / STRETCHES for i in range(1, STRETCHES)), 1 - TAIL, 1.0})
    cuts = df.agg(F.percentile_approx(order_col, parts, SKETCH)).first()[0]
    # The sketch may miss the outermost values; they belong to the outermost stretches.
    counts = [max(1, math.ceil(blocks * (b - a))) for a, b in zip(parts, parts[1:])]
    value = F.col(order_col)

    def block(first: int, last: int) -> Column:
        """The block of a value that lies in stretches ``first`` to ``last``."""
        if first < last:
            middle = (first + last + 1) // 2
            return F.when(value < cuts[middle], block(first, middle - 1)).otherwise(
                block(middle, last))
        width = (cuts[first + 1] - cuts[first]) // counts[first] + 1
        # Integer division keeps 64-bit order values exact.
        within = F.call_function("div", value - F.lit(cuts[first]), F.lit(width))
        return F.when(value.isNotNull(), sum(counts[:first]) + F.greatest(
            F.lit(0), F.least(F.lit(counts[first] - 1), within))).cast("bigint")

    return block(0, len(counts) - 1)


def _key_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Null-safe join keys: a null flag plus the value with nulls replaced."""
    out: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            filler = F.lit("")
        elif isinstance(dtype, T.BooleanType):
            filler = F.lit(False)
        else:
            filler = F.lit(0).cast(dtype)
        df = df.withColumn(f"__k{i}n", F.col(k).isNull()).withColumn(
            f"__k{i}v", F.coalesce(F.col(k), filler))
        out += [f"__k{i}n", f"__k{i}v"]
    return df, out


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind in ("count", "sum"):
        return (F.when(carry.isNull(), inner).when(inner.isNull(), carry)
                .otherwise(carry + inner))
    if kind == "max":
        return F.greatest(carry, inner)
    if kind == "min":
        return F.least(carry, inner)
    raise ValueError(f"unsupported running aggregate: {kind}")


def _window_agg(kind: str, expr: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[kind](expr)


def _merge_agg(kind: str, expr: Column) -> Column:
    # Totals of counts and sums add up; max and min merge with themselves.
    return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[kind](expr)


def running(df: DataFrame, aggs: list[RunningAgg], order_cols: list[str],
            block_cols: list[Column], keys: list[str] | None = None,
            inclusive: bool = True, rows: int | None = None) -> DataFrame:
    """Add running aggregates per key in ``order_cols`` order.

    ``block_cols`` must be non-decreasing along ``order_cols`` (a block is a run of
    consecutive rows in that order).  With ``inclusive`` the row itself counts;
    otherwise only rows strictly before it.  Keys may be null; nulls form a group.
    If the number of ``rows`` is given, the blocks are spread over as many tasks as it needs.
    """
    keys = list(keys or [])
    blk_names = [f"__b{i}" for i in range(len(block_cols))]
    work = df
    for name, col in zip(blk_names, block_cols):
        work = work.withColumn(name, col)
    work, key_cols = _key_columns(work, keys)
    part = key_cols + blk_names

    for i, a in enumerate(aggs):
        work = work.withColumn(f"__x{i}", a.expr)

    # One row per key and block, summed in each task before the shuffle.
    totals = work.groupBy(*part).agg(
        *[_window_agg(a.kind, F.col(f"__x{i}")).alias(f"__t{i}") for i, a in enumerate(aggs)])

    if rows is not None:
        work = gathered(work, rows, *part)
    frame_end = Window.currentRow if inclusive else -1
    in_block = (Window.partitionBy(*part).orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    for i, a in enumerate(aggs):
        work = work.withColumn(f"__r{i}", _window_agg(a.kind, F.col(f"__x{i}")).over(in_block))

    before = Window.partitionBy(*key_cols) if key_cols else Window.partitionBy()
    before = before.orderBy(*blk_names).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part,
        *[_merge_agg(a.kind, F.col(f"__t{i}")).over(before).alias(f"__c{i}")
          for i, a in enumerate(aggs)])
    if not key_cols:
        # One row per block, and the number of blocks is bounded by MAX_BLOCKS.
        carry = F.broadcast(carry)

    out = work.join(carry, on=part, how="left")
    for i, a in enumerate(aggs):
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"__c{i}"), F.col(f"__r{i}")))
    helpers = part + [f"__{p}{i}" for i in range(len(aggs)) for p in ("x", "r", "c")]
    return out.drop(*helpers)
