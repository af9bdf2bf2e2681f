"""SQL over streams of clicks, and a paced stream of generated ones."""

from __future__ import annotations

import time
from collections import Counter

import pyarrow.parquet as pq

from clickweave.plans.projections import connect_coprocess
from clickweave.plans.sql import register_click_stream
from clickweave.sources.generate import generate_click_stream, generate_clicks
from clickweave.streaming.sources import CLICK_SCHEMA, read_parquet_stream
from tests.replay import run_to_end, stage_parquet


def memory(stream, name: str, checkpoint: str):
    return (stream.writeStream.format("memory").queryName(name).outputMode("append")
            .option("checkpointLocation", checkpoint).start())


def test_sql_over_a_stream_appends_rows(spark, scratch, odd):
    log = pq.read_table(f"{odd}/click_log.parquet")
    stage_parquet(log, f"{scratch}/in", "ts_ms", 3)
    stream = read_parquet_stream(spark, f"{scratch}/in", CLICK_SCHEMA, max_files_per_trigger=1)
    view = register_click_stream(stream, "streamed_clicks")
    assert view.isStreaming and view.schema["rt"].dataType.typeName() == "timestamp"

    run_to_end(memory(spark.sql("SELECT user_name FROM streamed_clicks"), "names", f"{scratch}/a"))
    names = Counter(r.user_name for r in spark.table("names").collect())
    assert names == Counter(log["user_name"].to_pylist())

    run_to_end(memory(spark.sql(
        "SELECT unix_millis(window.start) AS start, count(*) AS n FROM streamed_clicks "
        "WHERE rt IS NOT NULL GROUP BY window(rt, '1 hour')"), "hours", f"{scratch}/b"))
    times = [t for t in log["ts_ms"].to_pylist() if t is not None]
    hours = Counter(t - t % 3_600_000 for t in times)
    want = {h: n for h, n in hours.items() if h + 3_600_000 <= max(times) - 5_000}
    found = {r.start: r.n for r in spark.table("hours").collect()}
    # The stream is in time order, so no window misses a click.
    assert found == want and len(found) > 10


def test_generated_stream_keeps_order_and_pace(spark, scratch):
    users = spark.createDataFrame([(f"u{i}",) for i in range(4)], "user_name string")
    urls = spark.createDataFrame([(f"./{c}",) for c in "abcde"], "url string")
    started = time.monotonic()
    query = memory(generate_click_stream(spark, 50, 7, 1000, users, urls), "paced", scratch)
    while spark.table("paced").count() < 200 and time.monotonic() - started < 60:
        time.sleep(0.5)
    query.stop()
    rows = spark.table("paced").collect()
    assert 200 <= len(rows) <= 50 * (time.monotonic() - started)
    assert [r.seq for r in rows] == list(range(len(rows)))
    assert rows == generate_clicks(spark, len(rows), 7, 1000, users, urls).orderBy("seq").collect()


def test_numbers_past_32_bits_are_labelled(spark, sf0001):
    rows = connect_coprocess(spark, sf0001, n_int=(1 << 31) + 5, n_long=0)
    assert rows.where("value = '2147483650integer'").count() == 1
