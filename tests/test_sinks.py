"""Sinks: written files and tables read back give the job's rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from clickweave.plans import clicks, csv_files, sql
from clickweave.sinks.files import (copy_click_csv, read_bucketed_text, write_bucketed_text)
from clickweave.sinks.jdbc import append_table, read_table
from clickweave.sinks.tables import read_keyed_table, upsert_by_key
from clickweave.sources.csv_clicks import read_written_clicks
from clickweave.sources.tables import click_log, user_url_log
from clickweave.sources.text_files import read_text_lines
from tests.conftest import data_root
from tests.replay import stage_text_files


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, x if x is not None else "") for x in t))


def test_csv_copy_round_trip(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    lines = [(r["file_name"], r["line_no"], r["line"])
             for r in pq.read_table(os.path.join(data_dir, "click_lines.parquet")).to_pylist()]
    src = os.path.join(scratch, "in")
    stage_text_files(lines, src)
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    copy_click_csv(spark, src, out, bad)
    cols = ["user_name", "url", "ts"]
    assert _rows(read_written_clicks(spark, out), cols) == _rows(
        csv_files.csv_click_table_copy(spark, data_dir), cols)
    qcols = ["file_name", "line_no", "line", "reason"]
    assert _rows(spark.read.parquet(bad), qcols) == _rows(
        csv_files.csv_click_quarantine(spark, data_dir), qcols)


def test_text_reader_keeps_line_numbers_across_splits(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    lines = [(r["file_name"], r["line_no"], r["line"])
             for r in pq.read_table(os.path.join(data_dir, "word_lines.parquet")).to_pylist()]
    src = os.path.join(scratch, "texts")
    stage_text_files(lines, src)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_text_lines(spark, src)
        cols = ["file_name", "line_no", "value"]
        assert _rows(got, cols) == sorted((n, no, line) for n, no, line in lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_bucketed_text_export_round_trip(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    lines = clicks.click_text_rolling_export(spark, data_dir)
    out = os.path.join(scratch, "export")
    write_bucketed_text(lines, out, max_records_per_file=1000)
    assert _rows(read_bucketed_text(spark, out), ["bucket", "line"]) == _rows(lines, ["bucket", "line"])


def test_jdbc_append_keeps_existing_rows(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    append_table(user_url_log(spark, data_dir).select("user_name", "url"), url, "CLICKS")
    append_table(click_log(spark, data_dir).select("user_name", "url"), url, "CLICKS")
    got = read_table(spark, url, "CLICKS")
    cols = ["user_name", "url"]
    assert _rows(got, cols) == _rows(clicks.click_db_append(spark, data_dir), cols)


def test_keyed_upsert_table(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    counts = sql.sql_group_count(spark, data_dir)
    table = os.path.join(scratch, "counts")
    first = counts.where("cnt % 2 = 0")
    upsert_by_key(spark, first, table, "user_name", buckets=8)
    upsert_by_key(spark, counts, table, "user_name", buckets=8)
    assert _rows(read_keyed_table(spark, table), ["user_name", "cnt"]) == _rows(counts, ["user_name", "cnt"])
