"""Visitor reports against plain-Python versions, on small tables and hand-made rows."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave.operators import windows as window_operators
from clickweave.operators.keyed import running_reduce
from clickweave.operators.timers import deadline_chain_reports
from clickweave.operators.visits import reached_steps, with_activity_spans
from clickweave.plans import history, visitors
from clickweave.plans.windows import user_click_pace
from clickweave.sources.tables import click_log
from tests.conftest import data_root

CLICKS = "arrival_seq long, click_id long, user_name string, url string, ts_ms long"


def _save(spark, folder: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, CLICKS).write.parquet(os.path.join(folder, "click_log.parquet"))
    return folder


def _first_copies(spark, data_dir: str) -> list:
    first = {}
    for row in click_log(spark, data_dir).orderBy("arrival_seq").collect():
        first.setdefault(row.click_id, row)
    return list(first.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_abandoned_carts(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want, pending = [], {}
    rows = click_log(spark, data_dir).where(
        "user_name is not null and url is not null and ts_ms is not null")
    for row in rows.orderBy("user_name", "ts_ms", "arrival_seq").collect():
        start = pending.get(row.user_name)
        if start is not None and row.ts_ms > start + 900_000:
            want.append((row.user_name, start, start + 900_000))
            start = pending[row.user_name] = None
        if row.url == "./cart" and start is None:
            pending[row.user_name] = row.ts_ms
        elif row.url == "./orders":
            pending[row.user_name] = None
    want += [(user, t, t + 900_000) for user, t in pending.items() if t is not None]
    got = [tuple(r) for r in visitors.abandoned_carts(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_directory(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    spellings = defaultdict(lambda: defaultdict(list))
    for row in _first_copies(spark, data_dir):
        if row.user_name is not None:
            form = "".join(c for c in unicodedata.normalize("NFD", row.user_name.lower())
                           if unicodedata.category(c) != "Mn").strip(" ")
            spellings[form][row.user_name].append(row.ts_ms)
    want = []
    for form, names in spellings.items():
        times = [t for ts in names.values() for t in ts if t is not None]
        main = min(names, key=lambda n: (-len(names[n]), n))
        want.append((form, main, len(names), sum(map(len, names.values())),
                     min(times, default=None), max(times, default=None)))
    got = [tuple(r) for r in visitors.visitor_directory(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _terms(url: str) -> set[str]:
    query = re.split("[&#]", url.removeprefix("./search?q="), maxsplit=1)[0]
    return {re.sub("(?:%[0-9A-Fa-f]{2})+", lambda m: bytes.fromhex(
        m[0].replace("%", "")).decode("utf-8", "replace"), t) for t in query.split("+") if t}


def test_search_terms(spark, scratch, odd):
    # URLs made up for this test.
    queries = ["a+b+a", "a%20b&a=1", "%C3%A9t%c3%a9#b", "%", "%zz+%4", "%FFa%E2%82", "++", "x" * 50_000,
               "%41" * 20_000, "A+a", ""]
    rows = [(i, i, None if i == 1 else "Ann", f"./search?q={q}", i) for i, q in enumerate(queries)]
    rows += [(50, 0, "Bob", "./search?q=late", 1), (51, 51, "Bob", None, 1),
             (52, 52, "Bob", "./home?q=a", 1), (53, 53, "Bob", "./search?q=a", None)]
    for data_dir in (_save(spark, scratch, rows), odd):
        searches, searchers = defaultdict(int), defaultdict(set)
        for row in _first_copies(spark, data_dir):
            if (row.url or "").startswith("./search?q="):
                for term in _terms(row.url):
                    searches[term] += 1
                    searchers[term] |= {row.user_name} - {None}
        got = {r.term: (r.searches, r.searchers)
               for r in visitors.search_terms(spark, data_dir).collect()}
        assert got == {t: (n, len(searchers[t])) for t, n in searches.items()}


def test_spans_and_steps_at_their_limits(spark):
    rows = [("a", -25), ("a", -15), ("a", -4), ("a", 6), ("a", 17), ("b", 0), (None, 1), ("b", None)]
    spans = with_activity_spans(spark.createDataFrame(rows, "k string, t long"), "k", "t", 10)
    assert sorted(tuple(r)[:3] for r in spans.select("k", "t", "span_start_ms").collect()) == [
        ("a", -25, -25), ("a", -15, -25), ("a", -4, -4), ("a", 6, -4), ("a", 17, 17), ("b", 0, 0)]
    steps = [("a", 75, 0), ("a", 80, 1), ("a", 85, 2),   # across the end of a time block
             ("b", 0, 0), ("b", 0, 1), ("b", 11, 1),     # same time, and too late
             ("c", 0, 0), ("c", 5, 2), ("c", 10, 1), ("c", 11, 2),
             ("d", 0, 0), ("d", 4, 1), ("d", 4, 2), ("d", 10, 2)]
    reached = reached_steps(spark.createDataFrame(steps, "k string, t long, step int"), "k", "t",
                            "step", 2, 10)
    assert sorted((r.k, r.reached) for r in reached.collect()) == [
        ("a", 2), ("b", 0), ("c", 1), ("d", 2)]


def test_blocks_of_a_busy_key_join_up(spark, sf0001, monkeypatch):
    clicks = click_log(spark, sf0001).where("ts_ms is not null")
    values = clicks.select("arrival_seq", F.lit("one").alias("user_name"), F.lit(1).alias("n"),
                           F.col("ts_ms").alias("first"))
    got = running_reduce(values, "user_name", "arrival_seq", ["n", "first"],
                         lambda a, b: (a[0] + b[0], a[1]), rows_per_block=100)
    rows = got.orderBy("arrival_seq").collect()
    assert [r.n for r in rows] == list(range(1, clicks.count() + 1))
    assert {r.first for r in rows} == {clicks.orderBy("arrival_seq").first().ts_ms}

    small = deadline_chain_reports(clicks, "user_name", 10_000, block_ms=7_000)
    whole = deadline_chain_reports(clicks, "user_name", 10_000)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, whole.collect()))

    want = sorted(map(str, user_click_pace(spark, sf0001).collect()))
    monkeypatch.setattr(window_operators, "FOLD_ROWS", 1)
    assert sorted(map(str, user_click_pace(spark, sf0001).collect())) == want


def test_history_is_written_by_source_and_hour(spark, scratch, odd):
    history.load_click_history(spark, odd, f"{scratch}/clicks", f"{scratch}/rejected")
    written = spark.read.parquet(f"{scratch}/clicks")
    wanted = history.click_history(spark, odd)
    columns = wanted.columns
    assert written.select(columns).exceptAll(wanted).isEmpty()
    assert written.count() == wanted.count()
    assert "line" in spark.read.parquet(f"{scratch}/rejected/files").columns
    assert "offset" in spark.read.parquet(f"{scratch}/rejected/broker").columns


def test_empty_log(spark, scratch):
    data_dir = _save(spark, scratch, [])
    for job in (visitors.visitor_sessions, visitors.product_funnel, visitors.visitor_directory,
                visitors.search_terms, visitors.abandoned_carts, visitors.longest_pauses):
        assert job(spark, data_dir).isEmpty()
