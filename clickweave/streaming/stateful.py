"""Stateful stream processors (``transformWithStateInPandas``).

Spark's own streaming aggregations emit one row per key per micro-batch.  The
click jobs need one output row per input row (running aggregates, changelogs)
and chains of event-time timers (periodic reports, delay timers), so these
processors keep per-key state in Spark's state store (RocksDB) and emit rows
themselves.  Each micro-batch's rows of one key are sorted by the order
columns before folding; state carries over between micro-batches and
restarts through the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

_INT64_MIN = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max


def _frames(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    batches = list(rows)
    return pd.concat(batches, ignore_index=True) if len(batches) > 1 else batches[0]


# ---------------------------------------------------------------------------
# Running fold: one output row per input row.

FOLD_STATE = T.StructType([
    T.StructField("n", T.LongType()),            # rows so far
    T.StructField("n_value", T.LongType()),      # non-null values so far
    T.StructField("total", T.LongType()),        # sum of values
    T.StructField("max_v", T.LongType()),
    T.StructField("min_v", T.LongType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("first_payload", T.StringType()),
    T.StructField("first_value", T.LongType()),
    T.StructField("hi_v", T.LongType()),         # row with the largest value, earliest first
    T.StructField("hi_seq", T.LongType()),
    T.StructField("hi_payload", T.StringType()),
    T.StructField("lo_v", T.LongType()),         # row with the smallest value, earliest first
    T.StructField("lo_seq", T.LongType()),
    T.StructField("lo_payload", T.StringType()),
])

FOLD_OUTPUT_FIELDS = [
    ("n", T.LongType()), ("n_value", T.LongType()), ("total", T.LongType()),
    ("max_v", T.LongType()), ("min_v", T.LongType()),
    ("first_seq", T.LongType()), ("first_payload", T.StringType()), ("first_value", T.LongType()),
    ("hi_v", T.LongType()), ("hi_seq", T.LongType()), ("hi_payload", T.StringType()),
    ("lo_v", T.LongType()), ("lo_seq", T.LongType()), ("lo_payload", T.StringType()),
]


class RunningFoldProcessor(StatefulProcessor):
    """Running count, sum, max, min, first row and extreme rows per key, row by row.

    Input columns: ``seq`` (order, unique), ``value`` (long, nullable),
    ``payload`` (string, nullable) and any pass-through columns.  ``sort_cols``
    order a key's rows inside a micro-batch (default ``seq``).  Output: the
    pass-through columns plus the FOLD_OUTPUT_FIELDS after each row.
    """

    def __init__(self, passthrough: list[str], sort_cols: list[str] | None = None):
        self.passthrough = passthrough
        self.sort_cols = sort_cols or ["seq"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("fold", FOLD_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows).sort_values(self.sort_cols, kind="stable").reset_index(drop=True)
        prev = self.state.get() if self.state.exists() else None
        prev = dict(zip(FOLD_STATE.fieldNames(), prev)) if prev else None
        out, last = fold_batch(pdf, prev)
        self.state.update(tuple(last[f] for f in FOLD_STATE.fieldNames()))
        yield out[self.passthrough + [f for f, _ in FOLD_OUTPUT_FIELDS]]

    def close(self) -> None:
        pass


def _scalar(x):
    return None if x is pd.NA or x is None else int(x)


def fold_batch(pdf: pd.DataFrame, prev: dict | None) -> tuple[pd.DataFrame, dict]:
    """Vectorised fold of one key's sorted rows, continuing from ``prev`` state."""
    m = len(pdf)
    seq = pdf["seq"].to_numpy(dtype=np.int64)
    has = pdf["value"].notna().to_numpy()
    val = pdf["value"].fillna(0).to_numpy(dtype=np.int64)
    payload = pdf["payload"].astype(object).where(pdf["payload"].notna(), None).to_numpy()
    p = prev or {}

    n = (p.get("n") or 0) + np.arange(1, m + 1, dtype=np.int64)
    n_value = (p.get("n_value") or 0) + np.cumsum(has.astype(np.int64))
    total = (p.get("total") or 0) + np.cumsum(np.where(has, val, 0))
    run_max = np.maximum.accumulate(np.where(has, val, _INT64_MIN))
    run_min = np.minimum.accumulate(np.where(has, val, _INT64_MAX))
    if p.get("max_v") is not None:
        run_max = np.maximum(run_max, p["max_v"])
        run_min = np.minimum(run_min, p["min_v"])
    any_value = n_value > 0

    if p.get("first_seq") is not None:
        first = (p["first_seq"], p["first_payload"], p["first_value"])
    else:
        first = (int(seq[0]), payload[0], int(val[0]) if has[0] else None)

    def extreme(larger: bool, state_v, state_seq, state_payload):
        # Running index of the best row in the batch: a row replaces the best only
        # when strictly better, so the earliest of equal values wins.
        acc = np.maximum if larger else np.minimum
        sentinel = _INT64_MIN if larger else _INT64_MAX
        cand = np.where(has, val, sentinel)
        prior = np.concatenate(([sentinel], acc.accumulate(cand)[:-1]))
        if state_v is not None:
            prior = acc(prior, state_v)
        better = has & ((cand > prior) if larger else (cand < prior))
        if state_v is None:
            better |= has & (np.cumsum(has) == 1)
        pos = np.maximum.accumulate(np.where(better, np.arange(m), -1))
        found = pos >= 0
        at = np.where(found, pos, 0)
        best_v = pd.array(val[at], dtype="Int64")
        best_seq = pd.array(seq[at], dtype="Int64")
        best_payload = payload[at].copy()
        best_v[~found] = pd.NA if state_v is None else state_v
        best_seq[~found] = pd.NA if state_seq is None else state_seq
        best_payload[~found] = state_payload
        return best_v, best_seq, best_payload

    hi = extreme(True, p.get("hi_v"), p.get("hi_seq"), p.get("hi_payload"))
    lo = extreme(False, p.get("lo_v"), p.get("lo_seq"), p.get("lo_payload"))

    out = pdf.copy()
    out["n"] = n
    out["n_value"] = n_value
    out["total"] = pd.Series(total, dtype="Int64").where(any_value)
    out["max_v"] = pd.Series(run_max, dtype="Int64").where(any_value)
    out["min_v"] = pd.Series(run_min, dtype="Int64").where(any_value)
    out["first_seq"] = first[0]
    out["first_payload"] = first[1]
    out["first_value"] = pd.array([first[2]] * m, dtype="Int64")
    out["hi_v"], out["hi_seq"], out["hi_payload"] = hi
    out["lo_v"], out["lo_seq"], out["lo_payload"] = lo

    last = {
        "n": int(n[-1]), "n_value": int(n_value[-1]),
        "total": int(total[-1]) if any_value[-1] else None,
        "max_v": int(run_max[-1]) if any_value[-1] else None,
        "min_v": int(run_min[-1]) if any_value[-1] else None,
        "first_seq": first[0], "first_payload": first[1], "first_value": first[2],
        "hi_v": _scalar(hi[0][-1]), "hi_seq": _scalar(hi[1][-1]), "hi_payload": hi[2][-1],
        "lo_v": _scalar(lo[0][-1]), "lo_seq": _scalar(lo[1][-1]), "lo_payload": lo[2][-1],
    }
    return out, last


def running_fold_stream(stream: DataFrame, key: str, seq: str, value: str | None,
                        payload: str | None, passthrough: list[str],
                        sort_cols: list[str] | None = None) -> DataFrame:
    """Apply RunningFoldProcessor per ``key`` (nulls form one group).

    Returns the pass-through columns plus the fold columns after each row.
    """
    shaped = stream.select(
        *[F.col(c) for c in passthrough if c not in ("seq", "value", "payload")],
        F.col(seq).alias("seq"),
        (F.col(value).cast("bigint") if value else F.lit(None).cast("bigint")).alias("value"),
        (F.col(payload).cast("string") if payload else F.lit(None).cast("string")).alias("payload"),
        F.col(key).isNull().alias("__key_null"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("__key"))
    keep = [c for c in passthrough if c not in ("seq", "value", "payload")] + ["seq"]
    schema = T.StructType([shaped.schema[c] for c in keep] +
                          [T.StructField(f, t) for f, t in FOLD_OUTPUT_FIELDS])
    return shaped.groupBy("__key_null", "__key").transformWithStateInPandas(
        statefulProcessor=RunningFoldProcessor(keep, sort_cols),
        outputStructType=schema, outputMode="Append", timeMode="None")


# ---------------------------------------------------------------------------
# Deadline chain: cumulative count reported at event-time deadlines.

CHAIN_OUTPUT = T.StructType([T.StructField("user_name", T.StringType()),
                             T.StructField("deadline_ms", T.LongType()),
                             T.StructField("pv", T.LongType())])


class DeadlineChainProcessor(StatefulProcessor):
    """Per key: a click with no report pending sets a deadline at its time + delay.

    When the watermark passes the deadline, the report holds the key's clicks
    with time <= deadline (counted from the start, never reset); the first
    pending click after the deadline sets the next one.  State: the settled
    count, the unsettled click times, the pending deadline and the last one reported.

    A click at or before the last reported deadline counts in the next report.  If none is pending,
    it sets one at its time + delay, or repeats the last report with the new count if that is later.
    """

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.settled = handle.getValueState("settled", "n long")
        self.pending = handle.getListState("pending", "ts long")
        self.deadline = handle.getValueState("deadline", "t long")
        self.reported = handle.getValueState("reported", "t long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        times = np.concatenate([r["ts_ms"].to_numpy(dtype=np.int64) for r in rows])
        reported = self.reported.get()[0] if self.reported.exists() else _INT64_MIN
        late, times = times[times <= reported], times[times > reported].tolist()
        if len(late):
            count = self.settled.get()[0] if self.settled.exists() else 0
            self.settled.update((count + len(late),))
        current = self.deadline.get()[0] if self.deadline.exists() else None
        wanted = current
        if times:
            self.pending.appendList([(t,) for t in times])
            if current is None or min(times) < current - self.delay_ms:
                wanted = min(times) + self.delay_ms
        elif current is None and len(late):
            wanted = max(int(late.min()) + self.delay_ms, reported)
        if wanted != current:
            if current is not None:
                self.handle.deleteTimer(current)
            self._set(wanted)
        return iter([])

    def _set(self, deadline: int) -> None:
        self.deadline.update((deadline,))
        self.handle.registerTimer(deadline)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        deadline = expiredTimerInfo.getExpiryTimeInMs()
        times = sorted(t for (t,) in self.pending.get()) if self.pending.exists() else []
        count = self.settled.get()[0] if self.settled.exists() else 0
        out = []
        while deadline is not None:
            k = int(np.searchsorted(times, deadline, side="right"))
            count += k
            times = times[k:]
            out.append((key[0], deadline, count))
            self.reported.update((deadline,))
            deadline = times[0] + self.delay_ms if times else None
            if deadline is not None and deadline > watermark:
                break
        self.settled.update((count,))
        self.pending.clear()
        if times:
            self.pending.put([(t,) for t in times])
        if deadline is not None:
            self._set(deadline)
        else:
            self.deadline.clear()
        yield pd.DataFrame(out, columns=["user_name", "deadline_ms", "pv"])

    def close(self) -> None:
        pass


def with_timer_clock(clicks: DataFrame, disorder_ms: int) -> DataFrame:
    """Clicks with a time, under a watermark that drives timers but drops no late click.

    Spark drops late rows by the column that carries the watermark, so that column goes no further.
    """
    return (clicks.where(F.col("ts_ms").isNotNull())
            .withColumn("__event_time", F.timestamp_millis("ts_ms"))
            .withWatermark("__event_time", f"{disorder_ms + 1} milliseconds").drop("__event_time"))


def periodic_reports_stream(clicks: DataFrame, delay_ms: int = 10_000,
                            disorder_ms: int = 0) -> DataFrame:
    """Streaming deadline-chain reports per user over clicks with ``ts_ms``.

    The watermark trails the largest event time by ``disorder_ms`` + 1 ms.  It only fires timers:
    clicks behind it count too, however late they are.
    """
    timed = with_timer_clock(clicks.where("user_name IS NOT NULL"), disorder_ms)
    return timed.select("user_name", "ts_ms").groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=DeadlineChainProcessor(delay_ms), outputStructType=CHAIN_OUTPUT,
        outputMode="Append", timeMode="EventTime")


# ---------------------------------------------------------------------------
# Delay timers: an arrival record now, a timer record later, once per time.

TIMER_OUTPUT = T.StructType([T.StructField("kind", T.StringType()),
                             T.StructField("time_ms", T.LongType()),
                             T.StructField("arrival_seq", T.LongType())])


class DelayTimerProcessor(StatefulProcessor):
    """Keyed by the timer time itself, so equal timers share one key and fire once.

    Event-time mode registers the key's time; processing-time mode registers
    the wall clock + delay and stamps arrivals with the wall clock.  A fired event-time timer is
    remembered for ``memory_ms``, so that a click later than it doesn't fire it again.
    """

    def __init__(self, delay_ms: int, processing_time: bool = False, memory_ms: int = 86_400_000):
        self.delay_ms = delay_ms
        self.memory_ms = memory_ms
        self.processing_time = processing_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.registered = handle.getValueState("registered", "t long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows)
        if self.processing_time:
            now = timerValues.getCurrentProcessingTimeInMs()
            times = pd.Series([now] * len(pdf), dtype="int64")
            fire = now + self.delay_ms
        else:
            times = pdf["ts_ms"].astype("int64")
            fire = int(key[0])
        if self.processing_time or not self.registered.exists():
            self.registered.update((fire,))
            self.handle.registerTimer(fire)
        yield pd.DataFrame({"kind": "arrival", "time_ms": times.to_numpy(),
                            "arrival_seq": pdf["arrival_seq"].astype("int64").to_numpy()})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        if fired != self.registered.get()[0]:
            self.registered.clear()
            return
        if self.processing_time:
            self.registered.clear()
        else:
            self.handle.registerTimer(fired + self.memory_ms)
        yield pd.DataFrame({"kind": ["timer"], "time_ms": [fired],
                            "arrival_seq": pd.array([None], dtype="Int64")})

    def close(self) -> None:
        pass


def delay_timers_stream(clicks: DataFrame, delay_ms: int = 10_000,
                        disorder_ms: int = 0) -> DataFrame:
    """Streaming delay timers in event time; timers at one time fire once.

    Every click gets its arrival record at once, however late it is.
    """
    timed = with_timer_clock(clicks, disorder_ms).select(
        "arrival_seq", "ts_ms", (F.col("ts_ms") + delay_ms).alias("__fire"))
    return timed.groupBy("__fire").transformWithStateInPandas(
        statefulProcessor=DelayTimerProcessor(delay_ms), outputStructType=TIMER_OUTPUT,
        outputMode="Append", timeMode="EventTime")


def wall_clock_timers_stream(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Arrival records stamped with the wall clock; a timer 10 s of wall-clock time later.

    All clicks share one key, as in the demo this reproduces: each micro-batch
    registers one timer, which fires once.
    """
    keyed = clicks.select("arrival_seq", F.lit(0).alias("__all"))
    return keyed.groupBy("__all").transformWithStateInPandas(
        statefulProcessor=DelayTimerProcessor(delay_ms, processing_time=True),
        outputStructType=TIMER_OUTPUT, outputMode="Append", timeMode="ProcessingTime")


def keyed_process(stream: DataFrame, keys: list[str], processor: StatefulProcessor,
                  output_schema: T.StructType | str, time_mode: str = "None") -> DataFrame:
    """Run a user's StatefulProcessor per key: value, list and map state, event- or
    processing-time timers, and the current key, with state kept in the checkpoint."""
    return stream.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema,
        outputMode="Append", timeMode=time_mode)
