"""Streaming forms against the batch jobs, with replayed files and checkpoint restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickweave.plans import broker, running, text, windows
from clickweave.plans.event_time import periodic_user_pv
from clickweave.sources.broker import BROKER_COLUMNS
from clickweave.streaming import jobs
from clickweave.streaming.sources import CLICK_SCHEMA, read_parquet_stream
from clickweave.streaming.stateful import delay_timers_stream, periodic_reports_stream
from clickweave.streaming.windows import window_counts_stream, window_uv_pv_stream
from clickweave.operators.event_time import windowed_clicks
from clickweave.operators.windows import window_uv_pv
from clickweave.sources.text_files import read_text_lines_stream
from tests.conftest import data_root
from tests.replay import run_to_end, stage_parquet, stage_text_files
from tests.test_fixtures import ORDERED, clicks as fixture_clicks

SMALL = "sf0.001"


def _memory(df, name, checkpoint, mode="append"):
    return (df.writeStream.format("memory").queryName(name).outputMode(mode)
            .option("checkpointLocation", checkpoint).start())


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_windows_match_batch_row_by_row(spark, scratch):
    src = os.path.join(scratch, "src")
    table = fixture_clicks(spark, ORDERED + [("Zed", "./end", 10 ** 9)]).toPandas()
    import pyarrow as pa
    stage_parquet(pa.Table.from_pandas(table, preserve_index=False), src, "arrival_seq",
                  len(table))
    stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
    run_to_end(_memory(window_uv_pv_stream(stream, 5000, 5000, 0, with_users=True), "w1",
                       os.path.join(scratch, "ck1")))
    got = {r.window_start_ms: (r.pv, r.uv, r.users) for r in spark.table("w1").collect()}
    assert got == {0: (4, 3, ["Alice", "Bob", "Mary"]), 5000: (5, 2, ["Bob", "Mary"]),
                   10000: (2, 2, ["Bob", "Mary"]), 15000: (1, 1, ["Bob"])}
    run_to_end(_memory(window_counts_stream(stream, 10000, 5000, 0), "w2",
                       os.path.join(scratch, "ck2")))
    batch = windowed_clicks(fixture_clicks(spark, ORDERED), 10000, 5000, 0)
    want = _rows(batch.where(~F.col("is_late")).groupBy("user_name", "window_start_ms").count(),
                 ["user_name", "window_start_ms", "count"])
    assert _rows(spark.table("w2"), ["user_name", "window_start_ms", "pv"]) == want


def test_stream_timers_match_batch(spark, scratch):
    import pyarrow as pa
    src = os.path.join(scratch, "src")
    table = fixture_clicks(spark, ORDERED + [("Zed", "./end", 10 ** 9)]).toPandas()
    stage_parquet(pa.Table.from_pandas(table, preserve_index=False), src, "arrival_seq", 5)
    stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
    run_to_end(_memory(periodic_reports_stream(stream), "p", os.path.join(scratch, "ck1")))
    got = {(r.user_name, r.deadline_ms, r.pv) for r in spark.table("p").collect()}
    assert got == {("Mary", 11000, 3), ("Alice", 12000, 1), ("Bob", 13000, 7), ("Bob", 25000, 8)}
    run_to_end(_memory(delay_timers_stream(stream), "t", os.path.join(scratch, "ck2")))
    timers = sorted(r.time_ms for r in spark.table("t").where("kind = 'timer'").collect())
    assert timers == sorted({ts + 10000 for _, _, ts in ORDERED})
    assert spark.table("t").where("kind = 'arrival'").count() == len(ORDERED) + 1


@pytest.mark.parametrize("name,make,cols", [
    ("running_clicks_per_user", jobs.running_clicks_per_user_stream,
     ["arrival_seq", "user_name", "pv"]),
    ("running_max_by", lambda s: jobs.running_extreme_by_stream(s, True),
     ["arrival_seq", "user_name", "best_arrival_seq", "best_url", "best_ts_ms"]),
    ("running_min_by", lambda s: jobs.running_extreme_by_stream(s, False),
     ["arrival_seq", "user_name", "best_arrival_seq", "best_url", "best_ts_ms"]),
    ("running_sum", jobs.running_sum_stream,
     ["arrival_seq", "user_name", "first_url", "first_ts_ms", "total"]),
    ("running_max", lambda s: jobs.running_max_min_stream(s, True),
     ["arrival_seq", "user_name", "first_url", "max_ts_ms"]),
    ("running_min", lambda s: jobs.running_max_min_stream(s, False),
     ["arrival_seq", "user_name", "first_url", "min_ts_ms"]),
    ("user_url_count_changelog", jobs.url_count_changelog_stream,
     ["arrival_seq", "op", "user_name", "cnt"]),
    ("global_running_total", jobs.global_running_total_stream,
     ["arrival_seq", "first_user", "total"]),
])
def test_running_streams_survive_restart(spark, scratch, name, make, cols):
    data_dir = os.path.join(data_root(), "odd")
    table = pq.read_table(os.path.join(data_dir, "click_log.parquet"))
    src, ck, out = (os.path.join(scratch, d) for d in ("src", "ck", "out"))

    def run():
        stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
        run_to_end(make(stream).writeStream.format("parquet").option("path", out)
                   .option("checkpointLocation", ck).outputMode("append").start())

    stage_parquet(table, src, "arrival_seq", 6, 0, 3)
    run()
    stage_parquet(table, src, "arrival_seq", 6, 3, 6)
    run()  # restarts from the checkpoint: state and progress carry over
    got = _rows(spark.read.parquet(out), cols)
    want = _rows(getattr(running, name)(spark, data_dir), cols)
    assert got == want


def test_running_word_count_stream_over_text_files(spark, scratch):
    data_dir = os.path.join(data_root(), SMALL)
    lines = [(r["file_name"], r["line_no"], r["line"])
             for r in pq.read_table(os.path.join(data_dir, "word_lines.parquet")).to_pylist()]
    src = os.path.join(scratch, "texts")
    stage_text_files(lines, src)
    stream = read_text_lines_stream(spark, src, max_files_per_trigger=2)
    run_to_end(_memory(jobs.running_word_count_stream(stream), "wc", os.path.join(scratch, "ck")))
    cols = ["file_name", "line_no", "pos", "word", "count"]
    assert _rows(spark.table("wc"), cols) == _rows(
        text.bounded_word_count_running(spark, data_dir), cols)


def test_broker_streams_match_batch(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    table = pq.read_table(os.path.join(data_dir, "broker_records.parquet")).select(BROKER_COLUMNS)
    src = os.path.join(scratch, "records")
    # In the order of the broker, where some records are far behind others in time.
    stage_parquet(table, src, "offset", 4)
    schema = spark.read.parquet(os.path.join(data_dir, "broker_records.parquet")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    run_to_end(_memory(jobs.ingest_clicks_stream(stream), "ingest", os.path.join(scratch, "ck1")))
    cols = ["partition", "offset", "user_name", "url", "ts_ms", "event_hour"]
    assert _rows(spark.table("ingest"), cols) == _rows(broker.click_ingest_dedup(spark, data_dir), cols)
    run_to_end(_memory(jobs.broker_word_count_stream(stream), "bwc", os.path.join(scratch, "ck2"),
                       mode="complete"))
    assert _rows(spark.table("bwc"), ["word", "count"]) == _rows(
        text.broker_word_count(spark, data_dir), ["word", "count"])


def test_late_clicks_count_in_timer_streams(spark, scratch):
    import pyarrow as pa
    hour = 3_600_000
    times = [("Ann", 10 * hour), ("Bob", 10 * hour + 1), ("Ann", 10 * hour + 30_000), ("Zed", 11 * hour),
             # Hours late: one behind all reports, one after a deadline that was reported, one twice.
             ("Ann", hour), ("Bob", 10 * hour + 15_000), ("Bob", 10 * hour + 15_000), ("Zed", 12 * hour),
             ("Zed", 13 * hour)]
    table = pa.table({"arrival_seq": range(len(times)), "click_id": range(len(times)),
                      "user_name": [u for u, _ in times], "url": ["./home"] * len(times),
                      "ts_ms": [t for _, t in times]})
    stage_parquet(table, f"{scratch}/in", "arrival_seq", len(times))
    stream = read_parquet_stream(spark, f"{scratch}/in", CLICK_SCHEMA, max_files_per_trigger=1)
    run_to_end(_memory(delay_timers_stream(stream), "late_timers", f"{scratch}/ck1"))
    rows = spark.table("late_timers").collect()
    assert sorted(r.arrival_seq for r in rows if r.kind == "arrival") == list(range(len(times)))
    fired = sorted(r.time_ms for r in rows if r.kind == "timer")
    assert fired == sorted({t + 10_000 for _, t in times if t < 13 * hour})

    run_to_end(_memory(periodic_reports_stream(stream), "late_reports", f"{scratch}/ck2"))
    # A report is repeated where late clicks change its count: the last one holds them all.
    reports = {}
    for row in spark.table("late_reports").collect():
        user = reports.setdefault(row.user_name, {})
        user[row.deadline_ms - 10 * hour] = max(row.pv, user.get(row.deadline_ms - 10 * hour, 0))
    assert reports["Ann"] == {10_000: 1, 40_000: 3}
    assert reports["Bob"] == {10_001: 1, 25_000: 3}


@pytest.mark.parametrize("windows_of", [
    lambda clicks: window_uv_pv_stream(clicks, 600_000, 600_000, 5_000, with_users=True),
    lambda clicks: window_counts_stream(clicks, 600_000, 300_000, 5_000)], ids=["visitors", "users"])
def test_a_restart_neither_loses_nor_repeats_windows(spark, scratch, windows_of):
    log = pq.read_table(os.path.join(data_root(), "odd", "click_log.parquet"))

    def run(name: str, *parts: tuple[int, int]) -> list:
        for part in parts:
            stage_parquet(log, f"{scratch}/{name}/in", "ts_ms", 4, *part)
            clicks = read_parquet_stream(spark, f"{scratch}/{name}/in", CLICK_SCHEMA,
                                         max_files_per_trigger=1)
            run_to_end(windows_of(clicks).writeStream.format("parquet").outputMode("append")
                       .option("checkpointLocation", f"{scratch}/{name}/ck").start(f"{scratch}/{name}/out"))
        return sorted(map(str, spark.read.parquet(f"{scratch}/{name}/out").collect()))

    restarted = run("restarted", (0, 1), (1, 3), (3, 4))
    assert restarted == run("whole", (0, 4)) and len(restarted) > 10
    assert len(restarted) == len(set(restarted))
