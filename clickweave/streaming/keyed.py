"""Streaming forms of a user's own logic per key: running folds, and state with a timer.

They take the same functions and logic objects as ``clickweave.operators.keyed``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickweave.operators.keyed import Cell, Combine, KeyedLogic, advance


class ReduceProcessor(StatefulProcessor):
    """Emits each row's values folded with all earlier ones of its key."""

    def __init__(self, order_col: str, values: T.StructType, combine: Combine) -> None:
        self.order_col, self.values, self.combine = order_col, values, combine

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.result = handle.getValueState("result", self.values)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order_col)
        result = tuple(self.result.get()) if self.result.exists() else None
        out = []
        for order, *row in zip(*[batch[c].tolist() for c in [self.order_col, *self.values.names]]):
            result = tuple(row) if result is None else self.combine(result, tuple(row))
            out.append((order, key[0], *result))
        self.result.update(result)
        yield pd.DataFrame(out, columns=[self.order_col, "key", *self.values.names])

    def close(self) -> None:
        pass


def running_reduce_stream(stream: DataFrame, key: str, order_col: str, values: list[str],
                          combine: Combine) -> DataFrame:
    """Per row, the fold of its key's values so far, kept across micro-batches and restarts.

    Rows of one micro-batch are folded in ``order_col`` order.
    """
    rows = stream.where(F.col(key).isNotNull()).select(order_col, F.col(key).alias("key"), *values)
    kept = T.StructType([rows.schema[c] for c in values])
    output = T.StructType([rows.schema[order_col], rows.schema["key"], *kept.fields])
    return rows.groupBy("key").transformWithStateInPandas(
        statefulProcessor=ReduceProcessor(order_col, kept, combine), outputStructType=output,
        outputMode="Append", timeMode="None").withColumnRenamed("key", key)


class LogicProcessor(StatefulProcessor):
    """Runs keyed logic in time order: rows wait until the watermark has passed them."""

    def __init__(self, order: int, logic: KeyedLogic, columns: list[str], names: list[str]) -> None:
        self.order, self.logic, self.columns, self.names = order, logic, columns, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "row binary")
        self.cell = handle.getValueState("cell", "cell binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            new = list(zip(*[batch[c].tolist() for c in self.columns]))
            self.waiting.appendList([(pickle.dumps(row),) for row in new])
            self.handle.registerTimer(max(row[0] for row in new))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        rows = sorted((pickle.loads(row) for (row,) in self.waiting.get()),
                      key=lambda row: row[:self.order]) if self.waiting.exists() else []
        cell = Cell(*pickle.loads(self.cell.get()[0])) if self.cell.exists() else Cell()
        ready = [row for row in rows if row[0] <= watermark]
        out = []
        for row in ready:
            out += advance(self.logic, cell, row[0])
            out += self.logic.on_row(cell, row[0], row[self.order:])
        out += advance(self.logic, cell, watermark)
        self.waiting.clear()
        if len(ready) < len(rows):
            self.waiting.put([(pickle.dumps(row),) for row in rows[len(ready):]])
        self.cell.update((pickle.dumps((cell.state, cell.timer_ms)),))
        if cell.timer_ms is not None:
            # Rows at the timer's own time still come first.
            self.handle.registerTimer(cell.timer_ms + 1)
        yield pd.DataFrame([(key[0], *row) for row in out], columns=self.names)

    def close(self) -> None:
        pass


def process_keyed_stream(stream: DataFrame, key: str, order_cols: list[str], values: list[str],
                         logic: KeyedLogic, output: T.StructType, disorder_ms: int) -> DataFrame:
    """Run ``logic`` over a stream; the first of ``order_cols`` is the event time in ms.

    Results equal those of ``process_keyed`` as long as no row arrives more than ``disorder_ms``
    behind the latest one; Spark drops rows that do.
    """
    columns = [*order_cols, *values]
    timed = (stream.where(F.col(key).isNotNull() & F.col(order_cols[0]).isNotNull())
             .select(key, *columns, F.timestamp_millis(order_cols[0]).alias("event_time"))
             .withWatermark("event_time", f"{disorder_ms + 1} milliseconds"))
    schema = T.StructType([stream.schema[key], *output.fields])
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=LogicProcessor(len(order_cols), logic, columns, schema.names),
        outputStructType=schema, outputMode="Append", timeMode="EventTime")
