"""The blocked running scan equals a plain window, whatever the block size."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickweave.operators.running import keyed_running
from clickweave.operators.scan import count_of, max_of, min_of, sequence_blocks, sum_of


@pytest.mark.parametrize("rows_per_block", [1, 7, 100, 10_000])
@pytest.mark.parametrize("keyed", [True, False])
def test_blocked_scan_equals_window(spark, rows_per_block, keyed):
    rng = random.Random(rows_per_block)
    keys = ["hot", "a", "b", None]
    rows = [(seq * 3 + rng.randint(0, 2), rng.choice(keys) if rng.random() > 0.1 else "hot",
             rng.choice([None, rng.randint(-50, 50)])) for seq in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    key = "k" if keyed else None
    got = keyed_running(df, [count_of("n"), sum_of("s", F.col("v")), max_of("mx", F.col("v")),
                             min_of("mn", F.col("v"))], key, order_col="seq",
                        rows_per_block=rows_per_block)
    w = (Window.partitionBy("k") if keyed else Window.partitionBy()).orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("seq", "k", "v", F.count(F.lit(1)).over(w).alias("n"),
                     F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("mx"),
                     F.min("v").over(w).alias("mn"))
    cols = ["seq", "n", "s", "mx", "mn"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_exclusive_scan_starts_with_null(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "seq bigint, v bigint")
    got = keyed_running(df, [max_of("before", F.col("v"))], None, order_col="seq",
                        inclusive=False, rows_per_block=3)
    values = {r.seq: r.before for r in got.collect()}
    assert values[0] is None
    assert all(values[i] == 10 for i in range(1, 10))


@pytest.mark.parametrize("values, largest", [
    ([*range(20_000), 10**15], 200),                                # one value far behind the rest
    ([-(10**15), *range(5_000), *range(10**12, 10**12 + 15_000)], 1_300),   # a wide gap
    ([i * i for i in range(20_000)], 1_300),                        # ever sparser
    ([5] * 300 + [None] * 10, 300)])
def test_blocks_keep_their_size_and_order(spark, values, largest):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    blocks = rows.select("v", sequence_blocks(rows, "v", 100).alias("b")).collect()
    found = sorted((r.v, r.b) for r in blocks if r.v is not None)
    assert [b for _, b in found] == sorted(b for _, b in found)
    assert max(Counter(b for _, b in found).values()) <= largest
    assert all(r.b is None for r in blocks if r.v is None)
