"""Benchmark decontamination: find benchmark items inside documents, small edits included.

Two texts within e edits share at least len - q + 1 - q * e of their q-grams, and the shared ones
lie on nearby diagonals (position in the document less position in the item).  Shared q-grams are
counted in overlapping bands of diagonals; a band that reaches the bound is checked by a banded
alignment.  Documents without such a band, nearly all, cost one pass of hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 10
# Edits allowed for each character of an item.
EDIT_RATE = 0.08
# Characters of benchmark text indexed at once (about 60 bytes of memory each in a task).
INDEX_CHARS = 4_000_000
PIECE = 1 << 20
FILTER_BITS = 22

SPANS = "array<struct<item_id:long,start:long,end:long,edits:int>>"
_LOWER: list[np.ndarray] = []


def plain_codes(text: str) -> np.ndarray:
    """Code points in lower case, with one code for all white space and no change in length."""
    if not _LOWER:
        table = np.arange(65536, dtype=np.uint32)
        for code in range(65536):
            lower = chr(code).lower()
            table[code] = 32 if chr(code).isspace() else ord(lower) if len(lower) == 1 else code
        _LOWER.append(table)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if len(codes) and codes.max() > 65535:
        return np.where(codes < 65536, _LOWER[0][np.minimum(codes, 65535)], codes)
    return _LOWER[0][codes]


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the q-gram at each position, by joining hashes of halves."""
    base = 0x9E3779B97F4A7C15
    known, size, out, done = codes.astype(np.uint64) + np.uint64(1), 1, None, 0
    left = Q
    while left:
        if left & 1:
            if out is None:
                out, done = known, size
            else:
                n = len(codes) - done - size + 1
                out = out[:n] * np.uint64(pow(base, size, 1 << 64)) + known[done:done + n]
                done += size
        left >>= 1
        if left:
            n = len(codes) - 2 * size + 1
            known = known[:n] * np.uint64(pow(base, size, 1 << 64)) + known[size:size + n]
            size *= 2
    return out ^ (out >> np.uint64(31))


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of ``text``, and where that part ends.

    Only diagonals low to high (text position less item position) are looked at.
    """
    width = high - low + 1
    far = len(item) + width
    steps = np.arange(width)
    cost = np.where((steps + low >= 0) & (steps + low <= len(text)), 0, far)
    padded = np.full(len(item) + width + 1, 0xFFFFFFFF, dtype=np.uint32)
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low:b - low] = text[a:b]
    for i, char in enumerate(item):
        swap = cost + (padded[i:i + width] != char)
        swap[:-1] = np.minimum(swap[:-1], cost[1:] + 1)
        if low + i + 1 < 0 or high + i + 1 > len(text):
            place = steps + low + i + 1
            swap[(place < 0) | (place > len(text))] = far
        cost = np.minimum.accumulate(swap - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), best + low + len(item)


class BenchmarkIndex:
    """Q-grams of benchmark items, and the search of a text for the items."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.codes = [plain_codes(text) for _, text in items]
        sizes = np.array([len(c) for c in self.codes], dtype=np.int64)
        self.edits = np.minimum(edit_rate * sizes, np.maximum(sizes - Q, 0) / Q).astype(np.int64)
        self.least = sizes - Q + 1 - Q * self.edits
        self.short: dict[bytes, list[int]] = {}
        for i, c in enumerate(self.codes):
            if 0 < len(c) < Q:
                self.short.setdefault(c.tobytes(), []).append(i)
        grams = [(qgram_hashes(c), i) for i, c in enumerate(self.codes) if len(c) >= Q]
        hashes = np.concatenate([h for h, _ in grams] or [np.zeros(0, np.uint64)])
        owner = np.concatenate([np.full(len(h), i) for h, i in grams] or [np.zeros(0, np.int64)])
        place = np.concatenate([np.arange(len(h)) for h, _ in grams] or [np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]
        self.longest = int(sizes.max(initial=0))
        self.fewest = int(self.least.min(initial=1 << 30, where=sizes >= Q))
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) of each item found, the best place of each region."""
        text = text or ""
        codes = plain_codes(text)
        if 0 < len(codes) < Q:
            return [(self.ids[i], 0, len(codes), 0) for i in self.short.get(codes.tobytes(), ())]
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        overlap = 2 * self.longest + Q
        for start in range(0, len(codes), PIECE):
            for hit in self._search(codes[start:start + PIECE + overlap]):
                item, begin, end, edits = hit[0], hit[1] + start, hit[2] + start, hit[3]
                found.setdefault((item, end), (item, begin, end, edits))
        out: list[tuple[int, int, int, int]] = []
        for item, begin, end, edits in sorted(found.values(), key=lambda h: (h[0], h[3], h[1])):
            if not any(o[0] == item and begin < o[2] and o[1] < end for o in out):
                out.append((item, begin, end, edits))
        return sorted((self.ids[item], *rest) for item, *rest in out)

    def _search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        if len(codes) < Q or not len(self.hashes):
            return
        grams = qgram_hashes(codes)
        at = np.flatnonzero(self.filter[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        if len(at) < self.fewest:
            return
        first = np.searchsorted(self.hashes, grams[at], "left")
        count = np.searchsorted(self.hashes, grams[at], "right") - first
        pairs = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.owner[pairs], np.repeat(at, count) - self.place[pairs]
        # Bands are twice as wide as they are apart, so each run of e + 1 diagonals lies in one.
        step = self.edits[item] + 1
        band = np.floor_divide(diagonal, step)
        limit = np.int64(1) << 32
        keys, hits = np.unique(np.concatenate((item * limit + band + (limit >> 1),
                                               item * limit + band - 1 + (limit >> 1))),
                               return_counts=True)
        keys = keys[hits >= self.least[keys // limit]]
        seen: dict[int, list[int]] = {}
        for key in keys.tolist():
            i, band_no = key // limit, key % limit - (limit >> 1)
            pattern, budget = self.codes[i], int(self.edits[i])
            low = band_no * (budget + 1) - budget
            high = (band_no + 2) * (budget + 1) - 1 + budget
            if any(low <= d <= high for d in seen.get(i, ())):
                continue  # the next band holds most of the same diagonals
            same = np.unique(diagonal[(item == i) & (diagonal >= low) & (diagonal <= high)])
            exact = next((int(d) for d in same if d >= 0
                          and np.array_equal(codes[d:d + len(pattern)], pattern)), None)
            if exact is not None:
                seen.setdefault(i, []).append(exact)
                yield i, exact, exact + len(pattern), 0
                continue
            edits, end = align(pattern, codes, low, high)
            if edits <= budget:
                # The same alignment backwards gives the start.
                back = codes[:end][::-1]
                _, size = align(pattern[::-1], back, -budget, budget) if budget else (0, len(pattern))
                seen.setdefault(i, []).append(max(0, end - size))
                yield i, max(0, end - size), end, edits


def benchmark_parts(benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> int:
    """Number of parts a benchmark is searched in, so that each index stays within its bound."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    return 1 if total <= index_chars else 2 * total // index_chars + 1


def leak_spans(benchmark: DataFrame, text: Column | str, part: int = 0, parts: int = 1,
               edit_rate: float = EDIT_RATE) -> Column:
    """Array of (item_id, start, end, edits) for a text column: places that repeat an item.

    Null and empty texts and items match nothing.  Items shorter than a q-gram count only where
    they are the whole text.  ``part`` of ``parts`` picks the items searched for.
    """
    rows = (benchmark.where(F.col("text").isNotNull())
            .where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
            .select("item_id", "text").distinct().collect())  # within INDEX_CHARS
    shared = SparkSession.active().sparkContext.broadcast(
        sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])))

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = BenchmarkIndex(shared.value, edit_rate)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "start", "end", "edits"), hit))
                              for hit in index.find(t)] for t in texts], dtype=object)

    search.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(search, SPANS)(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row per place where a document repeats a benchmark item.

    Returns doc_id, item_id, start and end (code points), and edits.  A benchmark above the size
    bound is searched in parts, each with its own pass over the documents.
    """
    parts = benchmark_parts(benchmark)
    found = None
    for part in range(parts):
        spans = leak_spans(benchmark, "text", part, parts, edit_rate)
        rows = docs.select("doc_id", F.explode(spans).alias("leak")).select("doc_id", "leak.*")
        found = rows if found is None else found.unionByName(rows)
    return found
