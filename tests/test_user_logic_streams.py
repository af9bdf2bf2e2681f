"""Streams of user-defined windows, folds and keyed logic against the batch jobs."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickweave.operators.event_time import windowed_clicks
from clickweave.operators.windows import (top_per_window, window_accumulate, window_apply_column,
                                          window_counts_per_key)
from clickweave.plans import visitors
from clickweave.plans.windows import click_pace
from clickweave.sources.tables import click_log
from clickweave.streaming.keyed import process_keyed_stream, running_reduce_stream
from clickweave.streaming.sources import CLICK_SCHEMA, read_parquet_stream
from clickweave.streaming.windows import (hot_pages_stream, window_accumulate_stream,
                                          window_apply_stream, window_ratios_stream)
from tests.replay import run_to_end, stage_parquet
from tests.test_fixtures import ORDERED, clicks

FAR = [("Zed", "./end", 10 ** 9), ("Zed", "./end", 2 * 10 ** 9)]


def _urls(_key, _start, _end, rows):
    return F.transform(rows, lambda row: row["url"])


def _collected(stream, scratch: str, name: str) -> list[tuple]:
    out = os.path.join(scratch, name)
    run_to_end(stream.writeStream.format("parquet").option("path", out).outputMode("append")
               .option("checkpointLocation", f"{out}-state").start())
    return sorted(map(str, stream.sparkSession.read.schema(stream.schema).parquet(out).collect()))


@pytest.mark.parametrize("name", ["pages", "pace", "paths"])
def test_windows(spark, scratch, name):
    src = os.path.join(scratch, "src")
    table = clicks(spark, ORDERED + FAR).toPandas()
    stage_parquet(pa.Table.from_pandas(table, preserve_index=False), src, "arrival_seq", len(table))
    stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
    pairs = windowed_clicks(clicks(spark, ORDERED), 10_000, 5_000, 0).where("not is_late")
    if name == "pages":
        got = hot_pages_stream(stream, k=2, parts=3)
        want = top_per_window(window_counts_per_key(pairs, "url"), 2)
    elif name == "pace":
        got = window_accumulate_stream(stream, ["ts_ms"], click_pace(), 10_000, 5_000, 0)
        want = window_accumulate(pairs, "user_name", ["ts_ms"], click_pace())
    else:
        columns = ["ts_ms", "arrival_seq", "url"]
        got = window_apply_stream(stream, columns, _urls, "path", 10_000, 5_000, 0)
        want = window_apply_column(pairs, "user_name", columns[:2], ["url"], _urls, "path")
    rows = _collected(got.where("window_start_ms < 100000"), scratch, name)
    assert rows == sorted(map(str, want.select(got.columns).collect()))


def test_window_ratios(spark, scratch):
    src = os.path.join(scratch, "src")
    table = clicks(spark, ORDERED + FAR).toPandas()
    stage_parquet(pa.Table.from_pandas(table, preserve_index=False), src, "arrival_seq", len(table))
    stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
    ratios = window_ratios_stream(stream, 5_000, 5_000, 0).where("window_start_ms = 5000")
    assert _collected(ratios.select("pv", "uv", "pv_per_uv", "uv_per_pv"), scratch, "ratios") == [
        "Row(pv=5, uv=2, pv_per_uv=2.0, uv_per_pv=0.4)"]
    ratios = window_ratios_stream(stream, 5_000, 5_000, 0, "user_name").where(
        "window_start_ms = 5000").drop("window_start_ms", "window_end_ms")
    views = Counter(user for user, _, ms in ORDERED if user and 5_000 <= ms < 10_000)
    assert _collected(ratios, scratch, "user_ratios") == sorted(
        str(Row(user_name=user, pv=n, uv=1, pv_per_uv=float(n), uv_per_pv=1 / n))
        for user, n in views.items())


def test_running_reduce_survives_a_restart(spark, scratch, sf0001):
    src = os.path.join(scratch, "src")
    log = click_log(spark, sf0001).where("ts_ms is not null")
    table = pa.Table.from_pandas(log.toPandas(), preserve_index=False)
    for start, stop in ((0, 2), (2, 4)):
        stage_parquet(table, src, "arrival_seq", 4, start, stop)
        stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
        entered = stream.select("arrival_seq", "user_name", F.col("ts_ms").alias("first_ms"),
                                F.col("ts_ms").alias("last_ms"),
                                F.lit(0).cast("bigint").alias("longest_ms"))
        got = _collected(running_reduce_stream(
            entered, "user_name", "arrival_seq", ["first_ms", "last_ms", "longest_ms"],
            visitors.longer_pause), scratch, "pauses")
    assert got == sorted(map(str, visitors.longest_pauses(spark, sf0001).collect()))


def test_keyed_logic(spark, scratch):
    # Visits made up for this test: reported, cancelled, at the deadline, out of order, at the end.
    rows = [("Ann", "./cart", 100), ("Bob", "./cart", 200), ("Bob", "./orders", 900),
            ("Cid", "./cart", 1_000), ("Cid", "./orders", 2_000), ("Ann", "./cart", 1_101),
            ("Dan", "./orders", 2_500), ("Dan", "./cart", 2_100), ("Ann", "./home", 5_000)]
    src = os.path.join(scratch, "src")
    table = clicks(spark, rows + FAR).toPandas()
    stage_parquet(pa.Table.from_pandas(table, preserve_index=False), src, "arrival_seq", 6)
    stream = read_parquet_stream(spark, src, CLICK_SCHEMA, max_files_per_trigger=1)
    logic = visitors.AbandonedCart(1_000)
    got = _collected(process_keyed_stream(stream, "user_name", ["ts_ms", "arrival_seq"], ["url"],
                                          logic, logic.OUTPUT, 1_000), scratch, "carts")
    assert got == ["Row(user_name='Ann', cart_ms=100, deadline_ms=1100)",
                   "Row(user_name='Ann', cart_ms=1101, deadline_ms=2101)"]
