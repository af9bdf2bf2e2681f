"""CSV lines and broker records against plain-Python parsers of the same rules."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from clickweave.plans import broker, csv_files, text
from tests.conftest import data_root

INT64 = re.compile(r"^-?[0-9]+$")


def python_fields(line: str) -> list[str] | None:
    """Fields of one CSV line, or None when a quoted field is malformed."""
    if line == "":
        return []
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            if i < n and line[i] != ",":
                return None
            out.append("".join(buf))
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k])
            i = k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


def expected_csv_rows(path):
    rows = []
    for r in pq.read_table(path).to_pylist():
        f = python_fields(r["line"])
        if not f or len(f) != 3:
            continue
        num = f[2].strip(" ")
        if not INT64.match(num) or not -(2 ** 63) <= int(num) < 2 ** 63:
            continue
        rows.append((f[0], f[1], int(num)))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_csv_click_table(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = sorted(tuple(r) for r in csv_files.csv_click_table_copy(spark, data_dir).collect())
    want = expected_csv_rows(os.path.join(data_dir, "click_lines.parquet"))
    assert got == want
    names = [r.user_name for r in csv_files.csv_click_view_filter(spark, data_dir).collect()]
    assert names == ["Ostravel"] * sum(1 for w in want if w[0] == "Ostravel")


def test_python_fields_agrees_with_csv_module():
    for line in ['a, b, 1', '"x, y",z,3', 'a,"b""c",', '', 'solo']:
        assert python_fields(line) == (next(csv.reader(io.StringIO(line))) if line else [])


def records(folder):
    return pq.read_table(os.path.join(data_root(), folder, "broker_records.parquet")).to_pylist()


def web_clicks(folder):
    out = []
    for r in records(folder):
        if r["topic"] != "web-clicks" or r["value"] is None:
            continue
        try:
            s = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        f = python_fields(s)
        if f is not None and len(f) == 2:
            out.append((r, f))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_broker_strings_and_relay(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = sorted((r["partition"], r["offset"],
                   None if r["value"] is None else r["value"].decode("utf-8", "replace"))
                  for r in records(folder) if r["topic"] == "app-notes")
    got = sorted(tuple(r) for r in broker.broker_string_source(spark, data_dir).collect())
    assert got == want
    relay = sorted(bytes(r.value) for r in broker.broker_string_relay(spark, data_dir).collect())
    assert relay == sorted(v.encode("utf-8") for _, _, v in want if v is not None)
    words = {}
    for _, _, v in want:
        if v is None:
            continue
        toks = [""] if v == "" else ([] if v.rstrip(" ") == "" else v.rstrip(" ").split(" "))
        for t in toks:
            words[t] = words.get(t, 0) + 1
    got_words = {r.word: r["count"] for r in text.broker_word_count(spark, data_dir).collect()}
    assert got_words == words


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_broker_click_source_relay_windows_and_ingest(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    clicks = web_clicks(folder)
    want = sorted((r["partition"], r["offset"], f[0], f[1]) for r, f in clicks)
    got = sorted((r.partition, r.offset, r.user_name, r.url)
                 for r in broker.broker_csv_click_source(spark, data_dir).collect())
    assert got == want

    def q(s):
        return '"' + s.replace('"', '""') + '"' if re.search(r'[,"\r\n]', s) else s
    want_values = sorted(",".join([q(f[0]), q(f[1]),
                                   r["timestamp"].strftime("%Y-%m-%d %H:%M:%S.%f")[:23]])
                         for r, f in clicks)
    got_values = sorted(r.value for r in broker.broker_csv_click_relay(spark, data_dir).collect())
    assert got_values == want_values

    windows = {}
    for r, f in clicks:
        ms = int(r["timestamp"].timestamp() * 1000)
        w = ms - ms % 5000
        pv, users = windows.get(w, (0, set()))
        windows[w] = (pv + 1, users | {f[0]})
    got_w = {r.window_start_ms: (r.pv, r.uv, r.users)
             for r in broker.broker_click_window_uv_pv(spark, data_dir).collect()}
    assert got_w == {w: (pv, len(u), sorted(u)) for w, (pv, u) in windows.items()}

    first = {}
    for r, f in clicks:
        ident = (r["partition"], r["key"], r["value"], r["timestamp"])
        if ident not in first or r["offset"] < first[ident][0]["offset"]:
            first[ident] = (r, f)
    want_ingest = sorted((r["partition"], r["offset"], f[0], f[1]) for r, f in first.values())
    got_ingest = sorted((r.partition, r.offset, r.user_name, r.url)
                        for r in broker.click_ingest_dedup(spark, data_dir).collect())
    assert got_ingest == want_ingest
