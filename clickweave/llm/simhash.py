"""SimHash near-duplicates: fingerprints of shingles, joined by walking a binary trie.

Two fingerprints within d differing bits agree on one of d + 1 blocks of bits.  For each block,
the fingerprints are turned so that the block comes first and sent to a bucket by its leading
bits.  In a bucket a binary trie is joined with itself: pairs of nodes go down together, count
their differing bits and end where the count exceeds d.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import component_roots, merge_labels
from clickweave.llm.shared import shared_table

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# Fingerprints that meet in one task, about; fuller buckets are cut into chunks that meet in pairs.
BUCKET_ROWS = 32_768
FRONTIER = 1 << 16
LEAF_PAIRS = 32
SHINGLES_AT_ONCE = 1 << 17


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space and A-Z is lower-cased.  A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(0, len(words) - shingle)
    starts, ends = starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = np.array([digest(line[a:b], SEED) for a, b in
                           zip(starts[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as a bigint."""
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    each.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(each, "long")(text)


class _Trie:
    """Sorted codes as a binary trie: a node is the range of codes that begin alike."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.ones = codes, {}

    def middle(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the codes of each node turn from 0 to 1 at ``depth``."""
        if depth not in self.ones:
            bit = (self.codes >> np.uint64(63 - depth)) & np.uint64(1)
            self.ones[depth] = np.append(0, np.cumsum(bit.astype(np.int64)))
        ones = self.ones[depth]
        return high - (ones[high] - ones[low])


def close_pairs(left: np.ndarray, right: np.ndarray, prefix: int,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted uint64 codes that agree on ``prefix`` bits and differ in few others.

    With ``left is right`` each pair comes once.
    """
    same = left is right
    a_trie = _Trie(left)
    b_trie = a_trie if same else _Trie(right)
    heads = np.intersect1d(left >> np.uint64(64 - prefix), right >> np.uint64(64 - prefix))
    shifted = [codes >> np.uint64(64 - prefix) for codes in (left, right)]
    edges = [np.searchsorted(s, heads, side) for s in shifted for side in ("left", "right")]
    stack = [(prefix, np.stack([*edges, np.zeros(len(heads), np.int64)]))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, half:]), (depth, nodes[:, :half])]
            continue
        a_size, b_size = nodes[1] - nodes[0], nodes[3] - nodes[2]
        leaf = a_size * b_size <= LEAF_PAIRS
        if leaf.any():
            a0, b0, width = nodes[0, leaf], nodes[2, leaf], b_size[leaf]
            count = a_size[leaf] * width
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            i = np.repeat(a0, count) + step // np.repeat(width, count)
            j = np.repeat(b0, count) + step % np.repeat(width, count)
            near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
            if same:
                near &= i < j
            if near.any():
                yield i[near], j[near]
        a0, a1, b0, b1, bits = nodes[:, ~leaf]
        if not len(a0):
            continue
        a_mid, b_mid = a_trie.middle(depth, a0, a1), b_trie.middle(depth, b0, b1)
        # A node paired with itself meets its two halves once.
        mirrored = (a0 == b0) if same else np.zeros(len(a0), bool)
        below = np.concatenate([np.stack(x) for x in (
            (a0, a_mid, b0, b_mid, bits), (a_mid, a1, b_mid, b1, bits),
            (a0, a_mid, b_mid, b1, bits + 1),
            (a_mid, a1, b0, b_mid, np.where(mirrored, max_bits + 1, bits + 1)))], axis=1)
        kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        stack.append((depth + 1, below[:, kept]))


def near_links(codes: DataFrame, max_bits: int = MAX_BITS,
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` differing bits.

    Not every close pair gets a link of its own, but close codes are always connected, and each
    bucket returns fewer links than it has codes.
    """
    blocks = max_bits + 1
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    narrow = min(b - a for a, b in zip(cuts, cuts[1:]))
    total = codes.count()
    lead = min(narrow, max(3, math.ceil(math.log2(max(1, total / bucket_rows)))))
    turned = F.array(*(F.struct(
        F.lit(i).alias("block"),
        (F.shiftleft("code", a).bitwiseOR(F.shiftrightunsigned("code", 64 - a)) if a
         else F.col("code")).alias("turned")) for i, a in enumerate(cuts[:-1])))
    rows = codes.select("code", F.explode(turned).alias("x")).select(
        "code", "x.*", F.shiftrightunsigned("x.turned", 64 - lead).alias("head"))
    # One row per bucket, at most (max_bits + 1) * 2 ** narrow.
    sizes = rows.groupBy("block", "head").agg(
        F.ceil(F.count("*") / (2 * bucket_rows)).cast("int").alias("chunks"))
    rows = (rows.join(F.broadcast(sizes), ["block", "head"])
            .withColumn("chunk", F.pmod(F.hash("code"), F.col("chunks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("block", "head", F.least("chunk", "other").alias("low"),
                    F.greatest("chunk", "other").alias("high"), "chunk", "turned", "code"))
    widths = [b - a for a, b in zip(cuts, cuts[1:])]

    def join(key: tuple, bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.assign(turned=bucket["turned"].to_numpy().view(np.uint64))
        bucket = bucket.sort_values(["chunk", "turned"])
        turned, chunk = bucket["turned"].to_numpy(), bucket["chunk"].to_numpy()
        split = int(np.searchsorted(chunk, key[2], "right"))
        sides = (turned, turned) if key[2] == key[3] else (turned[:split], turned[split:])
        shift = 0 if key[2] == key[3] else split
        labels = np.arange(len(turned))
        for i, j in close_pairs(*sides, widths[key[0]], max_bits):
            labels = merge_labels(labels, i, j + shift)
        tied = np.flatnonzero(labels != np.arange(len(labels)))
        code = bucket["code"].to_numpy()
        return pd.DataFrame({"a": code[tied], "b": code[labels[tied]]})

    return rows.groupBy("block", "head", "low", "high").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document: doc_id, fingerprint (hex) and component_id.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked, and
    ``component_id`` is the smallest doc_id that links reach.  Equal texts meet as one fingerprint,
    so a large group of copies costs no more than one document.  Null and empty texts share
    fingerprint 0.  Rows that repeat a doc_id keep a row each; a null doc_id belongs to its group
    but never names it.
    """
    prints = shared_table(docs.select("doc_id", fingerprint("text", shingle).alias("code")),
                          "fingerprints")
    codes = shared_table(prints.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    roots = component_roots(near_links(codes.select("code"), max_bits))
    tied = roots.union(roots.select("root", "root").distinct()).join(
        codes.withColumnRenamed("code", "node"), "node")
    groups = tied.groupBy("root").agg(F.min("first").alias("group"))
    named = tied.join(groups, "root").select(F.col("node").alias("code"), "group")
    named = codes.join(named, "code", "left").select(
        "code", F.coalesce("group", "first").alias("component_id"))
    return prints.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
