"""Exact top-k search over 64-bit codes by incremental multi-index hashing.

A code is cut into four segments, each with an index.  Codes that differ from a query in fewer
than 4 (r + 1) bits have a segment within r bits, so searching all segments at radius 0, 1, ... r
finds every one of them.  A query's radius grows until its k-th distance is below that bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENTS, WIDTH = 4, 16
# Codes indexed together in a task, and distinct query codes sent to every task at once.
INDEX_ROWS = 1 << 18
QUERY_ROWS = 1 << 15
CANDIDATES = 1 << 21


def sign_code(vector: Column | str, seed: int = 7) -> Column:
    """64-bit code of a vector column: on which side of 64 fixed random planes it lies.

    Null and empty vectors, and those with a null or a NaN, have no code.
    """
    def code(vectors: pd.Series) -> pd.Series:
        planes: dict[int, np.ndarray] = {}
        out: list[int | None] = []
        for v in vectors:
            values = np.zeros(0) if v is None else np.asarray(v, dtype=np.float64)
            if not len(values) or np.isnan(values).any():
                out.append(None)
                continue
            if len(values) not in planes:
                planes[len(values)] = np.random.default_rng(seed).normal(size=(64, len(values)))
            bits = planes[len(values)] @ values > 0
            out.append(int(np.packbits(bits, bitorder="little").view("<i8")[0]))
        return pd.Series(out, dtype="Int64")

    code.__annotations__ = {"vectors": pd.Series, "return": pd.Series}
    return F.pandas_udf(code, "long")(vector)


def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)],
                    dtype=np.int64)


class CodeIndex:
    """Segment indexes over distinct codes, each with the smallest ids that have it."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, copies: int) -> None:
        order = np.lexsort((ids, codes))
        ids, codes = ids[order], codes[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
        rank = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
        kept = rank < copies
        self.ids = ids[kept]
        self.codes = codes[first]
        self.ends = np.searchsorted(codes[kept], self.codes, "right")
        self.starts = np.searchsorted(codes[kept], self.codes, "left")
        self.order, self.edges = [], []
        for s in range(SEGMENTS):
            value = self._segment(self.codes, s)
            self.order.append(np.argsort(value, kind="stable"))
            self.edges.append(np.append(0, np.cumsum(np.bincount(value, minlength=1 << WIDTH))))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(WIDTH * s) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query position, id, distance) of the k nearest ids of each query, ties by id."""
        best = [np.zeros(0, np.int64)] * 3
        done: list[list[np.ndarray]] = []
        open_ = np.arange(len(queries))
        for radius in range(WIDTH + 1):
            if not len(open_):
                break
            found = [best]
            for s in range(SEGMENTS):
                masks = _masks(radius)
                # Queries and masks go in blocks, so that memory stays bounded.
                step = max(1, CANDIDATES // max(1, len(masks) * ((len(self.codes) >> WIDTH) + 1)))
                for a in range(0, len(open_), step):
                    found.append(self._probe(queries, open_[a:a + step], masks, s, radius, k))
            best = _nearest([np.concatenate(x) for x in zip(*found)], k)
            count = np.bincount(best[0], minlength=len(queries))
            last = np.zeros(len(queries), np.int64)
            np.maximum.at(last, best[0], best[2])
            sure = (count >= k) & (last < SEGMENTS * (radius + 1))
            closed = sure[best[0]]
            done.append([x[closed] for x in best])
            best = [x[~closed] for x in best]
            open_ = open_[~sure[open_]]
        return tuple(np.concatenate(x) for x in zip(*done, best))

    def _probe(self, queries: np.ndarray, chosen: np.ndarray, masks: np.ndarray, s: int,
               radius: int, k: int) -> list[np.ndarray]:
        value = (self._segment(queries[chosen], s)[:, None] ^ masks).ravel()
        start, size = self.edges[s][value], self.edges[s][value + 1] - self.edges[s][value]
        query = np.repeat(np.repeat(chosen, len(masks)), size)
        code = self.order[s][np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
        apart = queries[query] ^ self.codes[code]
        new = np.ones(len(code), bool)
        for other in range(SEGMENTS):
            if other != s:  # found before, at a smaller radius or by an earlier segment
                bits = np.bitwise_count(self._segment(apart, other))
                new &= bits > radius if other < s else bits >= radius
        query, code, distance = query[new], code[new], np.bitwise_count(apart[new]).astype(np.int64)
        size = self.ends[code] - self.starts[code]
        ids = self.ids[np.repeat(self.starts[code] - np.cumsum(size) + size, size)
                       + np.arange(size.sum())]
        return _nearest([np.repeat(query, size), ids, np.repeat(distance, size)], k)


def _nearest(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k rows of each query with the smallest (distance, id)."""
    order = np.lexsort((rows[1], rows[2], rows[0]))
    rows = [x[order] for x in rows]
    first = np.searchsorted(rows[0], rows[0], "left")
    kept = np.arange(len(first)) - first < k
    return [x[kept] for x in rows]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``codes`` nearest to each query: query_id, rank, vec_id, distance.

    Both tables have vec_id and code.  Distance is the number of differing bits, ties go to the
    smaller vec_id, and a row is never its own neighbour.  Rows with a null id or code are left
    out.  Fewer than k other rows give fewer results.  Queries are searched in blocks of bounded
    size, each against all codes.
    """
    spark = codes.sparkSession
    codes = codes.where("vec_id is not null and code is not null").select("vec_id", "code").distinct()
    queries = queries.where("vec_id is not null and code is not null").select(
        F.col("vec_id").alias("query_id"), F.col("code").alias("query_code")).distinct()
    asked = queries.select("query_code").distinct()
    blocks = asked.count() // QUERY_ROWS + 1
    found = None
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("query_code"), F.lit(blocks)) == block)
        rows = _search_block(spark, codes, mine.toPandas()["query_code"].to_numpy(np.int64), k + 1)
        found = rows if found is None else found.unionByName(rows)
    order = Window.partitionBy("query_code").orderBy("distance", "vec_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return (queries.join(found, "query_code").where("vec_id != query_id")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))


def _search_block(spark: SparkSession, codes: DataFrame, asked: np.ndarray, k: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(asked)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= INDEX_ROWS:
                yield answer(pd.concat(held))
                held = []
        if held:
            yield answer(pd.concat(held))

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        index = CodeIndex(rows["vec_id"].to_numpy(np.int64),
                          rows["code"].to_numpy(np.int64).view(np.uint64), k)
        query, ids, distance = index.search(shared.value.view(np.uint64), k)
        return pd.DataFrame({"query_code": shared.value[query], "vec_id": ids,
                             "distance": distance})

    return codes.mapInPandas(search, "query_code long, vec_id long, distance long")
