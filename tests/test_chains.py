"""Chains of timers followed in blocks, against a plain loop over each user's clicks."""

from __future__ import annotations

import numpy as np
import pytest

from clickweave.operators.timers import as_fired_reports, deadline_chain_reports
from tests.test_task_sizes import many_clicks, tasks_by

DELAY = 10_000
CLICKS = "arrival_seq long, user_name string, ts_ms long"


@pytest.fixture(scope="module")
def busy_clicks() -> list[tuple]:
    """Clicks of a user who never pauses for as long as a timer runs, and of others who do."""
    rng = np.random.default_rng(11)
    busy = np.cumsum(rng.integers(0, 3_000, 1_500))
    others = rng.integers(0, int(busy[-1]), 300)
    clicks = [("busy", int(t)) for t in busy] + [(f"u{i % 40}", int(t)) for i, t in enumerate(others)]
    # Most arrive nearly in order, some much later.
    late = rng.integers(0, 3_000, len(clicks)) + 200_000 * (rng.random(len(clicks)) < 0.03)
    order = np.argsort([t for _, t in clicks] + late)
    return [(3 * i, *clicks[j]) for i, j in enumerate(order)]


def plain_chain(times: list[int]) -> list[tuple[int, int]]:
    reports, deadline = [], None
    for time in sorted(times):
        if deadline is None or time > deadline:
            deadline = time + DELAY
            reports.append((deadline, sum(t <= deadline for t in times)))
    return reports


@pytest.mark.parametrize("block_ms", [1_000, 25_000, 600_000, 1 << 40])
def test_deadlines_of_a_busy_user(spark, busy_clicks, block_ms):
    times = {}
    for _, user, time in busy_clicks:
        times.setdefault(user, []).append(time)
    want = {(user, *report) for user, own in times.items() for report in plain_chain(own)}
    clicks = spark.createDataFrame([*busy_clicks, (-1, None, 5), (-2, "busy", None)], CLICKS)
    found = deadline_chain_reports(clicks, "user_name", DELAY, block_ms=block_ms).collect()
    assert sorted(map(tuple, found)) == sorted(want)


@pytest.mark.parametrize("rows_per_block", [40, 100_000])
def test_timers_fire_as_clicks_arrive(spark, busy_clicks, rows_per_block):
    counts, pending, want, high = {}, {}, [], 0
    for seq, user, time in busy_clicks:
        counts[user] = counts.get(user, 0) + 1
        pending.setdefault(user, time + DELAY)
        high = max(high, time)
        for name in [u for u, deadline in pending.items() if deadline < high]:
            want.append((name, pending.pop(name), counts[name], seq))
    want += [(name, deadline, counts[name], None) for name, deadline in pending.items()]
    clicks = spark.createDataFrame(busy_clicks, CLICKS)
    found = as_fired_reports(clicks, "user_name", DELAY, rows_per_block=rows_per_block).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_no_clicks_no_reports(spark):
    nothing = spark.createDataFrame([], CLICKS)
    assert deadline_chain_reports(nothing, "user_name", DELAY).isEmpty()
    assert as_fired_reports(nothing, "user_name", DELAY).isEmpty()


def test_chains_of_many_clicks_use_more_tasks(spark):
    out = deadline_chain_reports(many_clicks(spark, 6_000_000), "user_name", DELAY)
    found = tasks_by(out, "name")
    assert len(found) >= 3 and set(found) == {12}
