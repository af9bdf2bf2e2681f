"""Rolled text files: their limits, and what a stopped or repeated write leaves."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from pyarrow import fs

from clickweave.plans import clicks
from clickweave.sinks.rolling import (Limits, RollingFiles, _Writer, read_rolling_text,
                                      write_rolling_text)
from clickweave.streaming.jobs import start_click_text_export
from clickweave.streaming.sources import CLICK_SCHEMA, read_parquet_stream
from tests.replay import run_to_end, stage_parquet


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_files_close_by_size_age_and_idleness(scratch):
    now = [0.0]
    files = RollingFiles(fs.LocalFileSystem(), scratch, Limits(10, 900, 300), lambda: now[0])
    files.write("a", ["123", "456", "789", "é" * 9, "", "x"])
    sizes = [os.path.getsize(f"{scratch}/{name}") for name in files.names[:2]]
    assert sizes == [12, 19] and list(files.open) == ["a"]
    files.write("b/c", ["y"])
    for second in (299, 598, 897):
        now[0] = second
        files.close_due()
        files.write("a", [""])
    assert list(files.open) == ["a"]  # b had no lines for 300 seconds
    now[0] = 900
    files.close_due()
    assert not files.open


def test_written_lines_are_read_back(spark, scratch, odd):
    named = spark.createDataFrame([("b/c 100%+", "x")], "bucket string, line string")
    lines = clicks.click_text_rolling_export(spark, odd).union(named)
    write_rolling_text(lines, scratch, Limits(max_bytes=5_000))
    assert rows(read_rolling_text(spark, scratch)) == rows(lines)
    write_rolling_text(lines.limit(0), scratch)
    assert read_rolling_text(spark, scratch).count() == lines.count()
    files = [os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/lines")
             for f in names if f.endswith(".txt")]
    assert max(files) < 5_000 + 4_000 and len(files) > 20


def test_a_restarted_export_repeats_no_line(spark, scratch, odd, monkeypatch):
    stage_parquet(pq.read_table(f"{odd}/click_log.parquet"), f"{scratch}/in", "arrival_seq", 3)
    stream = read_parquet_stream(spark, f"{scratch}/in", CLICK_SCHEMA, max_files_per_trigger=1)

    def export():
        run_to_end(start_click_text_export(stream, f"{scratch}/out", f"{scratch}/ck", "0 seconds"))

    export()
    want = rows(clicks.click_text_rolling_export(spark, odd))
    assert rows(read_rolling_text(spark, f"{scratch}/out")) == want
    # As if the job had stopped after the sink's commit and before its own: the batch comes again.
    for name in ("2", ".2.crc"):
        os.remove(f"{scratch}/ck/commits/{name}")
    export()
    assert rows(read_rolling_text(spark, f"{scratch}/out")) == want
