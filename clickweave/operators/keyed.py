"""A user's own logic over one key's rows in order: folds, and state with a timer.

The logic is plain Python and sees one row at a time.  Spark lays the rows out and sorts them; a
task reads them as a stream and holds the state of one key, never a whole key's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.scan import DEFAULT_ROWS_PER_BLOCK, sequence_blocks
from clickweave.operators.visits import with_activity_spans

Combine = Callable[[tuple, tuple], tuple]


def _values(batch: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    return zip(*[batch[c].tolist() for c in columns])


def _folded(laid_out: DataFrame, group: list[str], values: list[str], combine: Combine,
            emit: str) -> DataFrame:
    """Fold each group's rows in the order they lie in; ``emit`` is "after", "before" or "last".

    "after" and "before" replace each row's values by the result with or without the row itself
    ("before" skips a group's first row); "last" gives one row per group.
    """
    columns = laid_out.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = [columns.index(c) for c in values]
        current, state, last = None, None, None

        def row_with(row: tuple, result: tuple) -> tuple:
            row = list(row)
            for place, value in zip(places, result):
                row[place] = value
            return tuple(row)

        for batch in batches:
            out = []
            for name, row, value in zip(_values(batch, group), _values(batch, columns),
                                        _values(batch, values)):
                if name != current:
                    if emit == "last" and last is not None:
                        out.append(row_with(last, state))
                    current, state = name, None
                elif emit == "before":
                    out.append(row_with(row, state))
                state = value if state is None else combine(state, value)
                last = row
                if emit == "after":
                    out.append(row_with(row, state))
            yield pd.DataFrame(out, columns=columns)
        if emit == "last" and last is not None:
            yield pd.DataFrame([row_with(last, state)], columns=columns)

    return laid_out.mapInPandas(run, laid_out.schema)


def running_reduce(df: DataFrame, key: str, order_col: str, values: list[str], combine: Combine,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per row, the fold of the key's ``values`` up to and including it, by a function of two.

    ``combine`` takes the result so far and the next row's values, both as tuples, and must be
    associative: a busy key is folded in blocks, and the blocks' results are folded in turn.  A
    key's first row passes unchanged.  Values must not be null; rows with a null key are left out.
    """
    rows = df.where(F.col(key).isNotNull()).select(order_col, key, *values)
    rows = rows.withColumn("__block", sequence_blocks(rows, order_col, rows_per_block))
    blocks = rows.repartition(key, "__block").sortWithinPartitions(key, "__block", order_col)
    totals = _folded(blocks, [key, "__block"], values, combine, "last")
    # One row per key and block.
    totals = totals.repartition(key).sortWithinPartitions(key, "__block")
    # What comes before a block stands in front of its first row.
    carried = (_folded(totals, [key], values, combine, "before")
               .withColumn(order_col, F.lit(None).cast(df.schema[order_col].dataType)))
    both = (rows.unionByName(carried).repartition(key, "__block")
            .sortWithinPartitions(key, "__block", F.col(order_col).asc_nulls_first()))
    return (_folded(both, [key, "__block"], values, combine, "after")
            .where(F.col(order_col).isNotNull()).drop("__block"))


@dataclass
class Cell:
    """What the logic keeps for one key: any state, and the time of its timer, if one is set."""

    state: Any = None
    timer_ms: int | None = None


class KeyedLogic(Protocol):
    """Callbacks of a keyed process; each returns the rows to emit, without the key."""

    def on_row(self, cell: Cell, time_ms: int, row: tuple) -> list[tuple]: ...

    def on_timer(self, cell: Cell, time_ms: int) -> list[tuple]: ...


def advance(logic: KeyedLogic, cell: Cell, until_ms: int | None) -> list[tuple]:
    """Fire the key's timers that lie before ``until_ms``; all of them where it is None."""
    out = []
    while cell.timer_ms is not None and (until_ms is None or cell.timer_ms < until_ms):
        fired, cell.timer_ms = cell.timer_ms, None
        out += logic.on_timer(cell, fired)
    return out


def process_keyed(df: DataFrame, key: str, order_cols: list[str], values: list[str],
                  logic: KeyedLogic, output: T.StructType, quiet_ms: int) -> DataFrame:
    """Run ``logic`` over each key's rows in order; the first of ``order_cols`` is their time.

    A row at a timer's time comes before the timer; timers left at the end fire too.  ``output``
    describes the rows that the logic emits; the key is put in front of them.

    ``quiet_ms`` is a promise of the logic: after a pause longer than this it holds no timer and
    nothing in its state that matters.  A key is cut at such pauses, so its parts run in parallel.
    """
    time_col = order_cols[0]
    spans = with_activity_spans(df, key, time_col, quiet_ms, "__span")
    laid_out = (spans.repartition(key, "__span")
                .sortWithinPartitions(key, "__span", *order_cols))
    schema = T.StructType([df.schema[key], *output.fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, cell = None, Cell()
        for batch in batches:
            out = []
            for name, time_ms, row in zip(_values(batch, [key, "__span"]),
                                          batch[time_col].tolist(), _values(batch, values)):
                if name != current:
                    if current:
                        out += [(current[0], *x) for x in advance(logic, cell, None)]
                    current, cell = name, Cell()
                out += [(name[0], *x) for x in advance(logic, cell, time_ms)]
                out += [(name[0], *x) for x in logic.on_row(cell, time_ms, row)]
            yield pd.DataFrame(out, columns=schema.names)
        if current:
            yield pd.DataFrame([(current[0], *x) for x in advance(logic, cell, None)],
                               columns=schema.names)

    return laid_out.mapInPandas(run, schema)
