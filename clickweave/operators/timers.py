"""Timer-driven reports in batch form: delay timers and per-user deadline chains.

A streaming job sets an event-time timer and reports when the watermark passes
it.  Over a bounded table the same reports follow from the event times alone,
which makes the batch result independent of how rows fall into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.chains import NEVER, follow_chains
from clickweave.operators.event_time import with_max_event_time
from clickweave.operators.scan import DEFAULT_ROWS_PER_BLOCK, min_of, running, sequence_blocks

# A key's chain of deadlines is followed in blocks of ten minutes.  Even a click in each of their
# milliseconds gives a block no more rows, or hardly more, than a task has anyway.
CHAIN_BLOCK_MS = 600_000


def delay_timer_records(clicks: DataFrame, delay_ms: int, time_col: str = "ts_ms",
                        id_col: str = "arrival_seq") -> DataFrame:
    """An 'arrival' row per click and one 'timer' row per distinct time + delay.

    Timers registered for the same time fire once, hence the distinct; the
    distinct is a shuffle on the timer time alone, partially deduplicated per task.
    """
    timed = clicks.where(F.col(time_col).isNotNull())
    arrivals = timed.select(F.lit("arrival").alias("kind"), F.col(time_col).alias("time_ms"),
                            F.col(id_col).alias(id_col))
    timers = (timed.select((F.col(time_col) + F.lit(delay_ms)).alias("time_ms")).distinct()
              .select(F.lit("timer").alias("kind"), "time_ms",
                      F.lit(None).cast("bigint").alias(id_col)))
    return arrivals.unionByName(timers)


def deadline_chain_reports(clicks: DataFrame, key: str, delay_ms: int, time_col: str = "ts_ms",
                           block_ms: int = CHAIN_BLOCK_MS) -> DataFrame:
    """Cumulative clicks per key reported at a chain of deadlines.

    A key's first deadline is its smallest time + delay; each next deadline is
    the smallest time after the previous deadline, + delay; the chain ends when
    no click is later than the last deadline.  At each deadline the report holds
    the number of the key's clicks with time <= deadline, never reset.

    A key is followed in blocks of ``block_ms``, so its rows in a task are at most the distinct
    milliseconds of a block, however busy it is.
    """
    deadline = F.col(time_col) + F.lit(delay_ms)
    steps = follow_chains(clicks, key, F.col(time_col), deadline, deadline, F.lit(1),
                          F.col(time_col) - F.pmod(F.col(time_col), F.lit(block_ms)), clicks.count())
    return steps.select(key, F.col("until").alias("deadline_ms"), F.col("total").alias("pv"))


def as_fired_reports(clicks: DataFrame, key: str, delay_ms: int, order_col: str = "arrival_seq",
                     time_col: str = "ts_ms",
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Timer reports as a streaming job prints them, with a watermark after every click.

    Clicks apply in ``order_col`` order; the watermark after a click is the
    largest event time so far minus 1 ms.  A key's click that finds no timer
    pending sets one at its time + delay; the timer fires after the first click
    (any key) that lifts the watermark to it, and reports the key's clicks that
    arrived by then, that click included.  The key's next click sets the next
    timer.  Timers still pending at the end of input fire then
    (``fired_after_seq`` null).

    The firing click of each candidate timer is an as-of lookup: the smallest
    order value whose running maximum time reaches time + delay + 1, found with
    a running minimum over a union of running maxima and lookups sorted by
    time, in blocks.  Each key's chain is followed in blocks of arrival order.
    """
    timed = clicks.where(F.col(time_col).isNotNull())
    count = timed.count()
    maxima = with_max_event_time(timed.select(order_col, time_col), order_col, time_col,
                                 before_col=None, through_col="__m", rows=count)
    marks = maxima.select((-F.col("__m")).alias("__v"), F.lit(0).alias("__kind"),
                          F.col(order_col).alias("__s"),
                          F.lit(None).cast("bigint").alias("__q"))
    asks = (timed.where(F.col(key).isNotNull())
            .select((-(F.col(time_col) + F.lit(delay_ms + 1))).alias("__v"),
                    F.lit(1).alias("__kind"), F.lit(None).cast("bigint").alias("__s"),
                    F.col(order_col).alias("__q")))
    both = marks.unionByName(asks)
    blk = sequence_blocks(both, "__v")
    looked = running(both, [min_of("__first", F.col("__s"))], ["__v", "__kind"], [blk])
    fire = looked.where(F.col("__kind") == 1).select(
        F.col("__q").alias(order_col), F.col("__first").alias("__fire_from"))
    cand = (timed.where(F.col(key).isNotNull()).select(key, order_col, time_col)
            .join(fire, order_col)
            .withColumn("__fire", F.when(F.col("__fire_from").isNotNull(),
                                         F.greatest(F.col(order_col), F.col("__fire_from")))))
    fired = F.coalesce("__fire", F.lit(NEVER))
    steps = follow_chains(cand, key, F.col(order_col), fired, F.col(time_col) + F.lit(delay_ms),
                          F.lit(1), sequence_blocks(timed, order_col, rows_per_block, count), count)
    return steps.select(key, F.col("label").alias("deadline_ms"), F.col("total").alias("pv"),
                        F.when(F.col("until") != NEVER, F.col("until")).alias("fired_after_seq"))
