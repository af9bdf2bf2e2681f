"""Large tables are sorted and grouped by more tasks, not by larger ones."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from clickweave.operators import timers
from clickweave.operators.event_time import WINDOWS_PER_RUN, kept_window_weights
from clickweave.operators.windows import window_uv_pv

SIZE, SLIDE, DELAY = 30_000, 2_000, 5_000


def tasks_by(df, column: str) -> list[int]:
    """The number of tasks of each shuffle by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(rf"Exchange hashpartitioning\({column}#[^()]*, (\d+)\)", plan)]


def many_clicks(spark, n: int):
    return spark.range(n).selectExpr("id AS arrival_seq", "concat('u', id % 99991) AS user_name", "id AS ts_ms")


def windows_per_user(clicks):
    pairs = kept_window_weights(clicks, SIZE, SLIDE, DELAY, ["user_name"], run_col="run")
    return window_uv_pv(pairs, key="user_name", weight="weight", run_col="run")


def test_sliding_windows_of_many_clicks(spark):
    out = windows_per_user(many_clicks(spark, 6_000_000))
    # One shuffle brings a user's clicks together, before they are multiplied by their windows.
    assert tasks_by(out, "user_name") == [6_000_000 * SIZE // SLIDE // 2_000_000]
    assert tasks_by(out, "__b0")[0] == 12


@pytest.mark.parametrize("start", [0, -7 * WINDOWS_PER_RUN * SLIDE])
def test_sliding_windows_over_the_borders_of_runs(spark, start):
    border = start + WINDOWS_PER_RUN * SLIDE
    times = [border + d for d in (-40_001, -9_000, -1, 0, 0, 1, 1_999, 31_000, 2_500, 600_000, 29_999)]
    clicks = [(i, "ab"[i % 2], t) for i, t in enumerate(times)]
    want, high = Counter(), None
    for _, user, t in clicks:
        for first in range(t - t % SLIDE - SIZE + SLIDE, t + 1, SLIDE):
            if high is None or high - DELAY < first + SIZE:
                want[user, first, first + SIZE] += 1
        high = t if high is None else max(high, t)
    df = spark.createDataFrame(clicks, "arrival_seq long, user_name string, ts_ms long")
    found = windows_per_user(df).select("user_name", "window_start_ms", "window_end_ms", "pv", "uv")
    assert sorted(map(tuple, found.collect())) == sorted((*k, n, 1) for k, n in want.items())


def test_a_busy_user_is_followed_in_small_blocks(spark, monkeypatch):
    follow, sizes = timers.follow_chains, []

    def measured(rows, key, at, until, label, n, block, count):
        sizes.extend(r["count"] for r in rows.groupBy(key, block).count().collect())
        return follow(rows, key, at, until, label, n, block, count)

    monkeypatch.setattr(timers, "follow_chains", measured)
    clicks = spark.range(2_000_000).selectExpr("concat('u', id % 1) AS user_name", "id AS ts_ms")
    found = timers.deadline_chain_reports(clicks, "user_name", 10_000).collect()
    assert max(sizes) <= 600_000
    deadlines = range(10_000, 2_010_000, 10_001)
    assert sorted(map(tuple, found)) == [("u0", d, min(d + 1, 2_000_000)) for d in deadlines]
