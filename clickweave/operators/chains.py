"""Chains of steps over one key's rows, followed in blocks.

A step begins at a row and lasts until a point that the row states; the next step begins at the
first row after that point.  Timers that are set only while none is pending behave so.  Where a step
begins depends on all steps before it, yet a busy key need not be followed in one task:

1. Each block of a key's rows finds, for every point up to which an earlier step may last, the step
   that is still running when the block ends.  Steps soon meet, so few different ones are left.
2. The blocks of a key are linked in order by these short tables, which gives each block the step
   that runs into it and the number of rows before it.
3. Each block follows its own steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.scan import gathered

# The end of a step that lasts for good, and of one that isn't there.
NEVER, NOTHING = (1 << 63) - 1, -(1 << 63)
PASSAGE = ["name", "block", "at", "until", "label", "n"]
LINK = ["name", "block", "from_until", "from_label", "before", "is_last"]


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew, so that the rows of a name and block lie in one frame."""
    held, current = [], None
    for batch in batches:
        if batch.empty:
            continue
        name, block = batch["name"].iloc[-1], batch["block"].iloc[-1]
        cut = len(batch) - int(((batch["name"] == name) & (batch["block"] == block)).sum())
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        elif held and current != (name, block):
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
        current = name, block
    if held:
        yield pd.concat(held, ignore_index=True)


class _Steps:
    """The steps that may begin at the rows of a frame of whole groups."""

    def __init__(self, rows: pd.DataFrame) -> None:
        names, blocks = rows["name"].to_numpy(), rows["block"].to_numpy()
        first = np.append(True, (names[1:] != names[:-1]) | (blocks[1:] != blocks[:-1]))
        self.starts = np.flatnonzero(first)
        self.ends = np.append(self.starts[1:], len(rows))
        self.group = np.cumsum(first) - 1
        self.points = np.unique(rows["at"].to_numpy())
        self.places = self._place(self.group, rows["at"].to_numpy())
        self.until = rows["until"].to_numpy()
        # The row at which the next step begins, or the end of the group.
        self.next = self.first_after(self.group, self.until)

    def _place(self, group: np.ndarray, at: np.ndarray) -> np.ndarray:
        return group * (len(self.points) + 1) + np.searchsorted(self.points, at, "right")

    def first_after(self, group: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The first row of each group that lies after a point."""
        return np.searchsorted(self.places, self._place(group, at), "right")

    def last_steps(self) -> np.ndarray:
        """For each row, where the last step of its block begins if a step begins at the row."""
        step = np.where(self.next < self.ends[self.group], self.next, np.arange(len(self.next)))
        while not np.array_equal(step, further := step[step]):
            step = further
        return step


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block: a step that ends before ``at`` leads to the step (until, label) at the block's end."""
    for rows in _whole_groups(batches):
        steps = _Steps(rows)
        last = steps.last_steps()
        # Of neighbours that lead to one step, the last one stands for all.
        kept = np.append(last[1:] != last[:-1], True)
        kept[steps.ends - 1] = True
        total = np.add.reduceat(rows["n"].to_numpy(), steps.starts)[steps.group]
        yield rows.loc[kept, ["name", "block", "at"]].assign(
            until=steps.until[last[kept]], label=rows["label"].to_numpy()[last[kept]], n=total[kept])


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block of a key, in order: the step that runs into it, and the rows before it."""
    rows = chain.from_iterable(zip(*(b[c].tolist() for c in PASSAGE)) for b in batches)
    out = []
    for name, passages in groupby(rows, itemgetter(0)):
        until, label, before = NOTHING, 0, 0
        for (_, block), exits in groupby(passages, itemgetter(0, 1)):
            out.append((name, block, until, label, before, False))
            exits = list(exits)
            before += exits[0][5]
            until, label = next((x[3:5] for x in exits if x[2] > until), (until, label))
            if len(out) > 20_000:
                yield pd.DataFrame(out[:-1], columns=LINK)
                del out[:-1]
        out[-1] = (*out[-1][:-1], True)
    if out:
        yield pd.DataFrame(out, columns=LINK)


def _finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every step that ends in a block, and the one that outlasts a key's last block."""
    for rows in _whole_groups(batches):
        steps = _Steps(rows)
        starts, ends = steps.starts, steps.ends
        summed = np.append(0, np.cumsum(rows["n"].to_numpy()))
        names, labels = rows["name"].to_numpy(), rows["label"].to_numpy()
        earlier, until, label, is_last = (
            rows[c].to_numpy()[starts] for c in ("before", "from_until", "from_label", "is_last"))
        found = []

        def finish(group: np.ndarray, until: np.ndarray, label: np.ndarray, after: np.ndarray) -> None:
            """Note steps of these groups; ``after`` is the first row behind each."""
            done = (after < ends[group]) | is_last[group]
            group, first = group[done], starts[group[done]]
            found.append(pd.DataFrame({
                "name": names[first], "until": until[done], "label": label[done],
                "total": earlier[group] + summed[after[done]] - summed[first]}))

        group = np.arange(len(starts))
        row = steps.first_after(group, until)
        entered = until != NOTHING
        finish(group[entered], until[entered], label[entered], row[entered])
        while len(group := group[more := row < ends[group]]):
            row = row[more]
            after = steps.next[row]
            finish(group, steps.until[row], labels[row], after)
            row = after
        yield pd.concat(found, ignore_index=True)


def follow_chains(rows: DataFrame, key: str, at: Column, until: Column, label: Column, n: Column,
                  block: Column, count: int) -> DataFrame:
    """The steps of each key's chain: key, until, label and total.

    A step begins at a key's first row, and at the first row after each step.  ``total`` sums ``n``
    over the key's rows up to the end of the step.  ``at`` orders a key's rows; those with one
    ``at`` must agree in ``until``, which is at least ``at``, or NEVER, and in ``label``, a number
    to hand on.  ``block`` must not fall as ``at`` grows, and bounds the rows of a key that a task
    holds.  ``count`` is about the number of rows, which sets the number of tasks.
    Rows without a key or place are left out.
    """
    rows = rows.select(F.col(key).alias("name"), *(
        c.cast("long").alias(name) for name, c in (
            ("block", block), ("at", at), ("until", until), ("label", label), ("n", n))))
    kind = rows.schema["name"].dataType.simpleString()
    # Stated here, the join's own filters are the same on both sides, which then share one shuffle.
    rows = (gathered(rows.where("name IS NOT NULL AND block IS NOT NULL"), count, "name", "block")
            .groupBy("name", "block", "at", "until", "label").agg(F.sum("n").alias("n"))
            .sortWithinPartitions("name", "block", "at"))
    passages = rows.mapInPandas(_passages, f"name {kind}, " + ", ".join(f"{c} long" for c in PASSAGE[1:]))
    links = gathered(passages, count, "name").sortWithinPartitions("name", "block", "at").mapInPandas(
        _linked, f"name {kind}, block long, from_until long, from_label long, before long, is_last boolean")
    steps = (rows.join(links, ["name", "block"]).sortWithinPartitions("name", "block", "at")
             .mapInPandas(_finished, f"name {kind}, until long, label long, total long"))
    return steps.withColumnRenamed("name", key)
