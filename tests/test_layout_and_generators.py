"""Layout, generators and per-task logic: invariants rather than exact placements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickweave.plans import generate, layout, udf
from clickweave.sources.generate import generate_clicks, parallel_range
from clickweave.sources.tables import click_log
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "odd")


def _count(spark, data_dir):
    return click_log(spark, data_dir).count()


def test_partition_by_key_keeps_users_together(spark, data_dir):
    out = layout.partition_by_key(spark, data_dir, 16)
    assert out.count() == _count(spark, data_dir)
    assert out.groupBy("user_name").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    assert out.agg(F.min("part"), F.max("part")).first() >= (0, 0)


def test_partition_random_is_balanced_and_repeatable(spark, data_dir):
    a = layout.partition_random(spark, data_dir, 4, seed=7)
    b = layout.partition_random(spark, data_dir, 4, seed=7)
    n = _count(spark, data_dir)
    sizes = [r["count"] for r in a.groupBy("part").count().collect()]
    assert len(sizes) == 4 and all(0.9 * n / 4 <= s <= 1.1 * n / 4 for s in sizes)
    joined = a.select("arrival_seq", "part").join(b.select("arrival_seq", F.col("part").alias("p2")),
                                                  "arrival_seq")
    assert joined.where("part != p2").count() == 0
    hot = a.where("user_name = 'Ostravel'").select("part").distinct().count()
    assert hot == 4


def test_partition_round_robin_is_even(spark, data_dir):
    df = click_log(spark, data_dir)
    q = df.rdd.getNumPartitions()
    out = layout.partition_round_robin(spark, data_dir, 4)
    n = df.count()
    sizes = [r["count"] for r in out.groupBy("part").count().collect()]
    assert sum(sizes) == n and all(n / 4 - q <= s <= n / 4 + q for s in sizes)


def test_partition_rescale_keeps_groups(spark, data_dir):
    out = layout.partition_rescale(spark, data_dir, 2, 4)
    assert out.count() == _count(spark, data_dir)
    assert out.where("in_part != pmod(click_id, 2)").count() == 0
    assert out.where("part div 2 != in_part").count() == 0
    sizes = {r.part: r["count"] for r in out.groupBy("part").count().collect()}
    for i in range(2):
        a, b = sizes.get(2 * i, 0), sizes.get(2 * i + 1, 0)
        assert abs(a - b) <= 0.01 * (a + b) + 1


def test_partition_custom_exact(spark, data_dir):
    out = layout.partition_custom(spark, data_dir, 2)
    assert out.where("part != pmod(click_id, 2)").count() == 0
    assert out.count() == _count(spark, data_dir)


def test_parallel_range_runs(spark):
    out = parallel_range(spark, 0, 10_000_000, 8)
    stats = out.groupBy("part").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                    F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    assert [r.part for r in stats] == list(range(8))
    assert stats[0].lo == 0 and stats[-1].hi == 9_999_999
    assert all(stats[i].hi + 1 == stats[i + 1].lo for i in range(7))
    assert max(r.n for r in stats) - min(r.n for r in stats) <= 1
    tiny = parallel_range(spark, 0, 2, 2).collect()
    assert sorted((r.value, r.part) for r in tiny) == [(0, 0), (1, 1)]


def test_generated_clicks_are_uniform_and_repeatable(spark):
    users = spark.createDataFrame([(u,) for u in ["u1", "u2", "u3", "u4", "u1", None]], "user_name string")
    urls = spark.createDataFrame([(u,) for u in ["./a", "./b", "./c", "./d", "./e"]], "url string")
    a = generate_clicks(spark, 50_000, 3, 1000, users, urls, partitions=3)
    b = generate_clicks(spark, 50_000, 3, 1000, users, urls, partitions=7)
    assert a.count() == 50_000
    assert a.exceptAll(b).count() == 0
    for col, k in (("user_name", 4), ("url", 5)):
        shares = [r["count"] / 50_000 for r in a.groupBy(col).count().collect()]
        assert len(shares) == k and all(abs(s - 1 / k) <= 0.1 / k for s in shares)
    assert a.where("ts_ms != 1000 + seq * 1000").count() == 0


def test_click_generate_uses_click_log_values(spark, data_dir):
    out = generate.click_generate(spark, data_dir, n_rows=5000, seed=1, start_ms=0)
    users = click_log(spark, data_dir).select("user_name").where("user_name IS NOT NULL").distinct()
    assert out.join(users, "user_name", "left_anti").count() == 0
    assert out.select("seq").distinct().count() == 5000


def test_rich_map_setup_once_per_task(spark, data_dir):
    out = udf.rich_map(spark, data_dir)
    n = _count(spark, data_dir)
    assert out.count() == n
    tasks = click_log(spark, data_dir).rdd.getNumPartitions()
    assert out.where(f"task_index < 0 OR task_index >= {tasks}").count() == 0
    joined = out.join(click_log(spark, data_dir).select("arrival_seq", F.col("ts_ms").alias("t")),
                      "arrival_seq")
    assert joined.where("NOT (ts_ms <=> t)").count() == 0


def test_rich_map_runs_setup_and_teardown_once_per_task(spark, scratch):
    from clickweave.operators.udfs import rich_map

    def mapped(batch, index):
        return batch.assign(task=index)

    def setup(index):
        with open(os.path.join(scratch, f"open-{index}"), "a") as fh:
            fh.write("x")

    def teardown(index, _resource):
        with open(os.path.join(scratch, f"close-{index}"), "a") as fh:
            fh.write("x")

    df = spark.range(3).repartition(5)  # five tasks, at least two of them empty
    out = rich_map(df, mapped, "id bigint, task int", setup=setup, teardown=teardown)
    assert out.count() == 3
    for i in range(5):
        for kind in ("open", "close"):
            with open(os.path.join(scratch, f"{kind}-{i}")) as fh:
                assert fh.read() == "x"
