"""Spans of activity per key, and steps that follow each other within a time limit.

Both look at one key's rows in time order.  Neither sorts a whole key in one task: a busy key is
cut at fixed points in time, and what crosses a cut is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Time blocks of a funnel are this many times as long as its limit, so that about one follow-up
# row in as many is needed in two blocks.
BLOCK_SPANS = 8


def _slot(time_col: str, width_ms: int):
    return F.col(time_col) - F.pmod(F.col(time_col), F.lit(width_ms))


def with_activity_spans(df: DataFrame, key: str, time_col: str, gap_ms: int,
                        span_col: str = "span_start_ms") -> DataFrame:
    """Add the start of each row's span: a stretch without a pause of more than ``gap_ms``.

    Rows within one slot of ``gap_ms`` always belong together, so the search for pauses sorts one
    row per key and slot in which the key was active, however many rows it has there.  Rows with a
    null key or time have no span and are left out.
    """
    rows = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .withColumn("__slot", _slot(time_col, gap_ms)))
    slots = rows.groupBy(key, "__slot").agg(F.min(time_col).alias("__lo"),
                                            F.max(time_col).alias("__hi"))
    in_order = Window.partitionBy(key).orderBy("__slot")
    before = F.lag("__hi").over(in_order)
    starts = F.when(before.isNull() | (F.col("__lo") - before > gap_ms), F.col("__lo"))
    spans = (slots.withColumn("__first", starts)
             .select(key, "__slot", F.max("__first").over(in_order).alias(span_col)))
    return rows.join(spans, [key, "__slot"]).drop("__slot")


def reached_steps(df: DataFrame, key: str, time_col: str, step_col: str, steps: int,
                  span_ms: int) -> DataFrame:
    """How far each entry row (step 0) gets: column ``reached``, 0 to ``steps``.

    An entry at time t reaches step n if the key has rows of steps 1 to n, each later than the one
    before and the last at t + ``span_ms`` at most.  Rows with another or no step are ignored.

    A key's rows are cut into time blocks; the follow-up rows of a block's first ``span_ms`` also
    go to the block before, where the entries that they may complete are.
    """
    width = BLOCK_SPANS * span_ms
    block = _slot(time_col, width)
    follows = (F.col(step_col) > 0) & (F.pmod(F.col(time_col), F.lit(width)) <= span_ms)
    rows = (df.where(F.col(step_col).between(0, steps))
            .withColumn("__block", F.explode(F.when(follows, F.array(block, block - width))
                                             .otherwise(F.array(block))))
            .withColumn("__back", -F.col(time_col)))
    later = (Window.partitionBy(key, "__block").orderBy("__back")
             .rangeBetween(Window.unboundedPreceding, -1))
    reached = F.lit(0)
    for last in range(1, steps + 1):
        # The earliest time at which steps 1 to ``last`` are complete, found from the last one.
        done = f"__done{last}"
        rows = rows.withColumn(done, F.min(F.when(F.col(step_col) == last, F.col(time_col)))
                               .over(later))
        for step in range(last - 1, 0, -1):
            rows = rows.withColumn(done, F.min(F.when(F.col(step_col) == step, F.col(done)))
                                   .over(later))
        reached = F.when(F.col(done) <= F.col(time_col) + span_ms, F.lit(last)).otherwise(reached)
    rows = rows.where(F.col(step_col) == 0).withColumn("reached", reached)
    return rows.drop("__block", "__back", *[f"__done{n}" for n in range(1, steps + 1)])
