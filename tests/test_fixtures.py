"""Small hand-built inputs with known answers: windows, running state, timers, text."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickweave.functions.text import java_string_hash, space_split_tokens, timestamp_text, event_line
from clickweave.operators.event_time import windowed_clicks, with_watermark_flags
from clickweave.operators.running import count_changelog, running_extreme_by, keyed_running
from clickweave.operators.scan import count_of, max_of, min_of, sum_of
from clickweave.operators.running import first_of
from clickweave.operators.timers import deadline_chain_reports, delay_timer_records
from clickweave.operators.windows import window_uv_pv, window_counts_per_key

ORDERED = [("Mary", "./home", 1000), ("Alice", "./cart", 2000), ("Bob", "./prod?id=100", 3000),
           ("Bob", "./cart", 4000), ("Bob", "./home", 5000), ("Mary", "./home", 6000),
           ("Bob", "./home", 7000), ("Bob", "./home", 8000), ("Bob", "./prod?id=10", 9000),
           ("Mary", "./home", 11000), ("Bob", "./cart", 13000), ("Bob", "./cart", 15000)]

OUT_OF_ORDER = [("Mary", "./home", 1000), ("Bob", "./cart", 2000), ("Alice", "./prod?id=100", 3000),
                ("Alice", "./prod?id=200", 3500), ("Bob", "./prod?id=2", 2500),
                ("Alice", "./prod?id=300", 3600), ("Bob", "./home", 3000),
                ("Bob", "./prod?id=1", 2300), ("Bob", "./prod?id=3", 3300)]


def clicks(spark, rows):
    data = [(i + 1, u, url, ts) for i, (u, url, ts) in enumerate(rows)]
    return spark.createDataFrame(data, "arrival_seq bigint, user_name string, url string, ts_ms bigint")


def test_tumbling_windows_per_user_and_global(spark):
    pairs = windowed_clicks(clicks(spark, ORDERED), 5000, 5000, 0, rows_per_block=3)
    kept = pairs.where(~F.col("is_late"))
    glob = {r.window_start_ms: (r.pv, r.uv, r.users)
            for r in window_uv_pv(kept, with_users=True).collect()}
    assert glob == {0: (4, 3, ["Alice", "Bob", "Mary"]), 5000: (5, 2, ["Bob", "Mary"]),
                    10000: (2, 2, ["Bob", "Mary"]), 15000: (1, 1, ["Bob"])}
    per_user = {(r.user_name, r.window_start_ms): r.pv
                for r in window_counts_per_key(kept, "user_name").collect()}
    assert per_user[("Bob", 5000)] == 4 and per_user[("Alice", 0)] == 1
    assert sum(per_user.values()) == 12


def test_sliding_windows_without_key_start_before_epoch(spark):
    pairs = windowed_clicks(clicks(spark, ORDERED), 10000, 5000, 0).where(~F.col("is_late"))
    got = {r.window_start_ms: (r.pv, r.uv) for r in window_uv_pv(pairs).collect()}
    assert got == {-5000: (4, 3), 0: (9, 3), 5000: (7, 2), 10000: (3, 2), 15000: (1, 1)}


def test_sliding_thirty_seconds_truncating_ratio(spark):
    pairs = windowed_clicks(clicks(spark, ORDERED), 30000, 2000, 5000).where(~F.col("is_late"))
    per_user = {(r.user_name, r.window_start_ms): r.pv
                for r in window_uv_pv(pairs, key="user_name").collect()}
    assert per_user[("Alice", 0)] == 1 and per_user[("Bob", 0)] == 8 and per_user[("Mary", 0)] == 3
    glob = {r.window_start_ms: (r.pv, r.uv) for r in window_uv_pv(pairs).collect()}
    pv, uv = glob[2000]
    assert (pv, uv, float(pv // uv)) == (11, 3, 3.0)


def test_late_rows_out_of_order(spark):
    df = clicks(spark, OUT_OF_ORDER)
    flags = {r.arrival_seq: r.is_late for r in with_watermark_flags(df, 0).collect()}
    assert {s for s, late in flags.items() if late} == {5, 7, 8, 9}
    flags5 = with_watermark_flags(df, 5000).where("is_late").count()
    assert flags5 == 0
    pairs = windowed_clicks(df, 1000, 1000, 0, rows_per_block=2)
    assert {r.arrival_seq for r in pairs.where("is_late").collect()} == {5, 8}


def test_changelog_and_group_count(spark):
    data = ORDERED + [("Alice", None, 16000), (None, "./x", 17000), (None, None, 18000)]
    out = count_changelog(clicks(spark, data), "user_name", "url")
    ops = [r.op for r in out.collect()]
    assert ops.count("+I") == 4 and ops.count("-U") == 9 and ops.count("+U") == 9
    last = {}
    for r in sorted(out.collect(), key=lambda r: (r.arrival_seq, r.op != "-U")):
        if r.op != "-U":
            last[r.user_name] = r.cnt
    assert last == {"Alice": 1, "Bob": 8, "Mary": 3, None: 1}


def test_running_extremes_and_first_fields(spark):
    rows = [(1, "a", "p", 1), (2, "a", "q", 3), (3, "a", "r", 3), (4, "a", "s", 1),
            (5, "b", "t", 3), (6, "b", None, 4)]
    df = spark.createDataFrame(rows, "arrival_seq bigint, user_name string, url string, ts_ms bigint")
    best = running_extreme_by(df, "user_name", "ts_ms", ["url"], largest=True, rows_per_block=2)
    assert [r.best_url for r in best.orderBy("arrival_seq").collect()] == ["p", "q", "q", "q", "t", None]
    worst = running_extreme_by(df, "user_name", "ts_ms", ["url"], largest=False, rows_per_block=2)
    assert [r.best_url for r in worst.orderBy("arrival_seq").collect()] == ["p", "p", "p", "p", "t", "t"]
    agg = keyed_running(df, [sum_of("s", F.col("ts_ms")), max_of("mx", F.col("ts_ms")),
                             min_of("mn", F.col("ts_ms")), count_of("n"),
                             first_of("arrival_seq", ["url"])], "user_name", rows_per_block=2)
    got = [(r.s, r.mx, r.mn, r.n, r["__first"].url) for r in agg.orderBy("arrival_seq").collect()]
    assert got == [(1, 1, 1, 1, "p"), (4, 3, 1, 2, "p"), (7, 3, 1, 3, "p"), (8, 3, 1, 4, "p"),
                   (3, 3, 3, 1, "t"), (7, 4, 3, 2, "t")]


def test_deadline_chain(spark):
    got = {(r.user_name, r.deadline_ms, r.pv)
           for r in deadline_chain_reports(clicks(spark, ORDERED), "user_name", 10000).collect()}
    assert got == {("Mary", 11000, 3), ("Alice", 12000, 1), ("Bob", 13000, 7), ("Bob", 25000, 8)}


def test_delay_timers_fire_once_per_time(spark):
    df = clicks(spark, [("a", "u", 1000), ("b", "u", 1000), ("a", "u", 2000), ("a", "u", None)])
    rows = delay_timer_records(df, 10000).collect()
    assert sorted(r.time_ms for r in rows if r.kind == "timer") == [11000, 12000]
    assert len([r for r in rows if r.kind == "arrival"]) == 3


def test_space_split_follows_java(spark):
    lines = ["a  b ", " a", "", " ", "x\ty z", "hello she"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(space_split_tokens("line").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z"], ["hello", "she"]]


def test_java_string_hash(spark):
    cases = {"Mary": 2390779, "Alice": 63350368, "Bob": 66965, "Cary": 2092869, "": 0,
             "./prod?id=100": -855647850, "polygenelubricants": -2147483648,
             "\U0001F600": 1772899, "a": 97, "ab": 3105}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_event_line_and_timestamp_text(spark):
    df = spark.createDataFrame([("Mary", "./home", 1000), (None, "o'x", 3500), ("b", None, 1230)],
                               "u string, r string, t bigint")
    got = [r.l for r in df.select(event_line("u", "r", "t").alias("l")).collect()]
    assert got == ["Event{user='Mary', url='./home', timestamp=1970-01-01 00:00:01.0}",
                   "Event{user='null', url='o'x', timestamp=1970-01-01 00:00:03.5}",
                   "Event{user='b', url='null', timestamp=1970-01-01 00:00:01.23}"]
    assert df.select(timestamp_text(F.lit(5)).alias("x")).first().x.endswith(".005")


def test_window_aggregate_and_apply(spark):
    import pandas as pd
    from clickweave.operators.windows import window_aggregate, window_apply

    pairs = windowed_clicks(clicks(spark, ORDERED), 10000, 5000, 0).where(~F.col("is_late"))
    agg = window_aggregate(pairs, {"pv": F.count(F.lit(1)), "uv": F.size(F.collect_set("user_name"))},
                           finish={"ratio": F.col("uv") / F.col("pv")})
    got = {r.window_start_ms: r.ratio for r in agg.collect()}
    assert got[-5000] == 3 / 4 and got[0] == 1 / 3 and got[15000] == 1.0

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"window_start_ms": [pdf["window_start_ms"].iloc[0]],
                             "users": [",".join(sorted(set(pdf["user_name"])))]})

    applied = window_apply(pairs, summarise, "window_start_ms long, users string")
    assert {r.window_start_ms: r.users for r in applied.collect()}[5000] == "Bob,Mary"


def test_as_fired_reports_follow_arrival_order(spark):
    from clickweave.operators.timers import as_fired_reports

    rows = as_fired_reports(clicks(spark, ORDERED), "user_name", 10000).collect()
    got = {(r.user_name, r.deadline_ms, r.pv, r.fired_after_seq) for r in rows}
    # With a watermark after every click, Bob's 13000 timer fires only after the
    # click at 15000 (arrival 12), which is counted: a streaming job prints 8.
    assert ("Bob", 13000, 8, 12) in got
    assert got == {("Mary", 11000, 3, 11), ("Alice", 12000, 1, 11), ("Bob", 13000, 8, 12)}


def test_as_fired_reports_match_row_by_row_simulation(spark):
    import os

    import pyarrow.parquet as pq

    from clickweave.plans.event_time import periodic_user_pv_as_fired
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), "odd")
    rows = sorted(pq.read_table(os.path.join(data_dir, "click_log.parquet")).to_pylist(),
                  key=lambda r: r["arrival_seq"])
    counts, pending, reports, high = {}, {}, set(), None
    for r in rows:
        if r["ts_ms"] is None:
            continue
        user = r["user_name"]
        if user is not None:
            counts[user] = counts.get(user, 0) + 1
            if user not in pending:
                pending[user] = r["ts_ms"] + 10000
        high = r["ts_ms"] if high is None else max(high, r["ts_ms"])
        for u, deadline in list(pending.items()):
            if deadline <= high - 1:
                reports.add((u, deadline, counts[u], r["arrival_seq"]))
                del pending[u]
    for u, deadline in pending.items():
        reports.add((u, deadline, counts[u], None))
    got = {(r.user_name, r.deadline_ms, r.pv, r.fired_after_seq)
           for r in periodic_user_pv_as_fired(spark, data_dir).collect()}
    assert got == reports
