"""Legal but unusual input: long quoted fields, absurd times, odd paths, tables given by URI."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickweave.functions.csv import field, has_fields
from clickweave.operators.event_time import kept_window_weights
from clickweave.operators.routing import labelled_union
from clickweave.sinks.files import append_csv
from clickweave.sinks.tables import read_keyed_table, upsert_by_key
from clickweave.sources.csv_clicks import parse_click_lines, read_written_clicks
from clickweave.sources.text_files import read_text_lines


def test_long_quoted_fields_parse(spark):
    text = 'a,""b' * 200_000
    df = spark.createDataFrame([(f'"{text}",x,1',)], "line string")
    row = df.select(has_fields("line", 3).alias("ok"), field("line", 3, 1).alias("first")).first()
    assert row.ok and row.first == text.replace('""', '"')


@pytest.mark.parametrize("number,ok", [("5", True), (" 5 ", True), ("5\r", False), ("5\n", False)])
def test_times_are_digits_once_spaces_are_gone(spark, number, ok):
    parsed = parse_click_lines(spark.createDataFrame([(f"u,./p,{number}",)], "line string"))
    assert (parsed.first().reason is None) == ok


def test_a_time_in_microseconds_keeps_its_windows(spark):
    clicks = spark.createDataFrame(
        [(1, "a", 1_000), (2, "a", 1_793_577_600_000_000), (3, "b", 2_000)],
        "arrival_seq long, user_name string, ts_ms long")
    rows = kept_window_weights(clicks, 5_000, 5_000, 0, ["user_name"]).collect()
    assert {(r.user_name, r.window_start_ms, r.weight) for r in rows} == {
        ("a", 0, 1), ("a", 1_793_577_600_000_000, 1)}


def test_labels_reach_past_32_bits(spark):
    big = spark.range(2**31, 2**31 + 1).select(F.col("id").alias("value"))
    assert {r.value for r in labelled_union(big, big).collect()} == {
        "2147483648integer", "2147483648Long"}


def test_keyed_table_by_uri_keeps_other_keys(spark, scratch):
    table = f"file://{scratch}/counts"
    upsert_by_key(spark, spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, n int"),
                  table, "k", buckets=1)
    upsert_by_key(spark, spark.createDataFrame([("a", 2)], "k string, n int"), table, "k", buckets=1)
    assert {(r.k, r.n) for r in read_keyed_table(spark, table).collect()} == {
        ("a", 2), ("b", 1), ("c", 1)}


def test_written_csv_reads_back(spark, scratch):
    rows = [('say "hi", all', " ./a\\b", 1), ("back\\slash", ' ./"q"', 2), ("plain", "", 3)]
    append_csv(spark.createDataFrame(rows, "user_name string, url string, ts long"), scratch)
    assert sorted(map(tuple, read_written_clicks(spark, scratch).collect())) == sorted(rows)
    lines = spark.read.text(scratch).select(F.col("value").alias("line"))
    parsed = parse_click_lines(lines).where("reason is null")
    assert {(r.user_name, r.ts) for r in parsed.collect()} == {(r[0], r[2]) for r in rows}


def test_file_names_are_plain_text(spark, scratch):
    folder = os.path.join(scratch, "my texts")
    os.mkdir(folder)
    with open(os.path.join(folder, "a+b c%20d.txt"), "w", encoding="utf-8") as out:
        out.write("one\ntwo\n")
    got = read_text_lines(spark, folder).collect()
    assert {(r.file_name, r.line_no) for r in got} == {("a+b c%20d.txt", 1), ("a+b c%20d.txt", 2)}
