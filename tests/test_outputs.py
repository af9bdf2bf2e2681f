"""Side outputs written in one pass and read back one by one."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickweave.operators.routing import route_exclusive
from clickweave.plans import projections
from clickweave.sinks.outputs import read_output, write_outputs, write_outputs_stream
from clickweave.streaming.sources import CLICK_SCHEMA, read_parquet_stream
from tests.replay import run_to_end, stage_parquet

OUTPUTS = {"a": ["user_name", "second", "ts_ms"], "b": ["user_name", "second", "ts_ms"],
           "main": ["arrival_seq", "second"]}


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_each_tag_gets_its_own_output(spark, scratch, odd):
    routed = projections.route_side_outputs(spark, odd, "Ostravel", "nobody by this name")
    write_outputs(routed, scratch, OUTPUTS)
    for tag, columns in OUTPUTS.items():
        found = read_output(spark, scratch, tag, columns)
        assert found.columns == columns and rows(found) == rows(
            routed.where(F.col("tag") == tag).select(columns))


def test_all_outputs_come_from_one_scan(spark, scratch, odd):
    """The plan of the write reads the click log once."""
    log = f"{scratch}/plans"
    routed = projections.tee_side_output(spark, odd)
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    write_outputs(routed, log, {"main": ["value"], "side": ["arrival_seq", "value"]})
    assert read_output(spark, log, "main", ["value"]).count() * 2 == routed.count()


def test_streamed_outputs(spark, scratch, odd):
    stage_parquet(pq.read_table(f"{odd}/click_log.parquet"), f"{scratch}/in", "arrival_seq", 2)
    stream = read_parquet_stream(spark, f"{scratch}/in", CLICK_SCHEMA, max_files_per_trigger=1)
    outputs = {"a": ["user_name", "ts_ms"], "main": ["url"]}
    for _ in range(2):  # a restart finds nothing new
        run_to_end(write_outputs_stream(route_exclusive(stream, [("a", "Ostravel")]),
                                        f"{scratch}/out", outputs, f"{scratch}/ck"))
    clicks = spark.read.parquet(f"{odd}/click_log.parquet")
    is_a = F.coalesce(F.col("user_name") == "Ostravel", F.lit(False))
    assert rows(read_output(spark, f"{scratch}/out", "a", outputs["a"])) == rows(
        clicks.where(is_a).select("user_name", "ts_ms"))
    assert rows(read_output(spark, f"{scratch}/out", "main", ["url"])) == rows(
        clicks.where(~is_a).select("url"))
