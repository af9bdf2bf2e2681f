"""Keyed tables: updates that stop half-way, restarts, and readers of earlier versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickweave.plans import broker, sql, text
from clickweave.sinks import tables
from clickweave.sinks.tables import KeyedTable, read_keyed_table
from clickweave.sources.tables import broker_records
from clickweave.streaming.jobs import (broker_windows_upsert, broker_word_count_upsert,
                                       group_count_upsert)
from clickweave.streaming.sources import CLICK_SCHEMA, read_parquet_stream
from tests.replay import run_to_end, stage_parquet


def counts(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1] for r in rows}


def test_a_stream_that_stops_before_publishing_loses_and_repeats_nothing(spark, scratch, odd, monkeypatch):
    log = pq.read_table(os.path.join(odd, "click_log.parquet"))
    stage_parquet(log, f"{scratch}/in", "arrival_seq", 4)
    clicks = read_parquet_stream(spark, f"{scratch}/in", CLICK_SCHEMA, max_files_per_trigger=1)
    publish, published = KeyedTable._publish, []

    def stops_at_the_third(table, version, state):
        if len(published) == 2:
            published.append(None)
            raise OSError("made up for this test: the job stops here")
        published.append(version)
        publish(table, version, state)

    monkeypatch.setattr(KeyedTable, "_publish", stops_at_the_third)
    with pytest.raises(StreamingQueryException):
        run_to_end(group_count_upsert(clicks, f"{scratch}/table", f"{scratch}/checkpoint"))
    half = counts(read_keyed_table(spark, f"{scratch}/table"))
    seen = log.sort_by("arrival_seq").slice(0, log.num_rows // 2).to_pylist()
    assert set(half) == {r["user_name"] for r in seen}
    assert sum(half.values()) == sum(r["url"] is not None for r in seen)

    run_to_end(group_count_upsert(clicks, f"{scratch}/table", f"{scratch}/checkpoint"))
    assert counts(read_keyed_table(spark, f"{scratch}/table")) == counts(sql.sql_group_count(spark, odd))


def test_readers_keep_their_version_and_old_ones_go(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 3)
    table = KeyedTable(spark, f"{scratch}/t", "k", buckets=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.createDataFrame([], "k string, n int"))
    assert table.read().isEmpty()
    table.upsert(spark.createDataFrame([("a", 0), (None, 0), ("b", 0)], "k string, n int"))
    before = table.read()
    for n in range(1, 3):
        table.upsert(spark.createDataFrame([(n, "a"), (n, None)], "n int, k string"))
    assert counts(before) == {"a": 0, None: 0, "b": 0}
    for n in range(3, 7):
        table.upsert(spark.createDataFrame([("a", n), (None, n)], "k string, n int"))
    assert counts(read_keyed_table(spark, f"{scratch}/t")) == {"a": 6, None: 6, "b": 0}
    assert len(os.listdir(f"{scratch}/t/versions")) == 3
    assert len(os.listdir(f"{scratch}/t/rows")) <= 5


def test_word_counts_of_a_topic_are_kept_in_a_table(spark, scratch, odd):
    records = pq.read_table(os.path.join(odd, "broker_records.parquet"))
    stage_parquet(records, f"{scratch}/in", "offset", 2)
    schema = broker_records(spark, odd).schema
    stream = read_parquet_stream(spark, f"{scratch}/in", schema, max_files_per_trigger=1)
    run_to_end(broker_word_count_upsert(stream, f"{scratch}/table", f"{scratch}/checkpoint"))
    want = counts(text.broker_word_count(spark, odd).select("word", "count"))
    assert counts(read_keyed_table(spark, f"{scratch}/table").select("word", "count")) == want


def test_windows_of_a_topic_end_with_final_values(spark, scratch, odd):
    records = pq.read_table(os.path.join(odd, "broker_records.parquet"))
    schema = broker_records(spark, odd).schema
    for files in ((0, 2), (2, 3)):  # the second part arrives after a restart
        stage_parquet(records, f"{scratch}/in", "offset", 3, *files)
        stream = read_parquet_stream(spark, f"{scratch}/in", schema, max_files_per_trigger=1)
        for query in broker_windows_upsert(stream, f"{scratch}/table", f"{scratch}/bad", f"{scratch}/ck"):
            run_to_end(query)
    want = broker.broker_click_window_uv_pv(spark, odd)
    found = read_keyed_table(spark, f"{scratch}/table").select(want.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert spark.read.parquet(f"{scratch}/bad").count() == broker.click_ingest_quarantine(spark, odd).count()
