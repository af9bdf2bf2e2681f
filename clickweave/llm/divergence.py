"""How sources of a language differ in their words: every pair of sources, and each against its language.

A source's share of a term is its smoothed part of the source's words, in billionths.  The
divergence of two sources is the sum of the differences of their shares over all terms of the
language, which would need every source's whole vocabulary side by side.  Instead the work is cut
into a cube: a cell holds one block of sources, another block of sources and one block of terms.
Each source's slice of a term block is copied to the cells of its row and column, a cell adds up
the differences that it sees, and the parts of a pair are summed along the term axis.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.shared import shared_table

UNIT = 1_000_000_000
# Added to each count, so that a term which a source lacks still has a share.
SMOOTHING = 5
LEAST_DOCS = 30
TOP_TERMS = 50
# Sources and terms along one side of a cell: at most 2 * 32 * 8192 shares.
BLOCK_SOURCES = 32
BLOCK_TERMS = 8192
# Counts that a task holds before it hands them on.
HELD_COUNTS = 400_000
PIECE = 4_000_000

# ASCII letters and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20
                   for b in range(256))
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                    ("n", pa.int64()), ("n_docs", pa.int64())])


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, a long text in several lists."""
    data, start = text.encode("utf-8").translate(TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            holders = docs[lang, source]
            names = list(terms)
            yield pa.record_batch([
                pa.array([lang] * len(names)), pa.array([source] * len(names)),
                pa.array(names, pa.binary()).cast(pa.string()), pa.array(list(terms.values())),
                pa.array([holders[t] for t in names])], schema=COUNTS)
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            seen = set()
            for terms in _terms(text):
                counts[lang, source].update(terms)
                seen.update(terms)
            if seen:
                docs[lang, source].update(seen)
        if sum(map(len, counts.values())) > HELD_COUNTS:
            yield from counted()
    yield from counted()


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Counts of the terms that at least ``least_docs`` documents of their language hold.

    ``docs`` has lang, source and text without nulls.  The result has lang, source, term, n (in the
    source) and lang_n (in the language), a row for each source that has the term.
    """
    counts = docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, n long, n_docs long")
    # Tasks have summed their documents, so a frequent term is a row for each task and source.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    everywhere = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_n", F.sum("n").over(everywhere))
            .withColumn("n_docs", F.sum("n_docs").over(everywhere))
            .where(F.col("n_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n"))


def share(n: Column | str, total: str, terms: str) -> Column:
    """1 + floor of UNIT * (n + SMOOTHING) / (total + SMOOTHING * terms), exact at any size."""
    n = F.col(n) if isinstance(n, str) else n
    over = F.greatest(F.col(total) + SMOOTHING * F.col(terms), F.lit(1))
    return 1 + F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * UNIT, over)


def _cell(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of two blocks over one block of terms.

    Rows without a term name each source of the cell and its share of a term it lacks.
    """
    lang, n_terms, left, right, part = key
    named = rows["term"].isna()
    sources = rows[named].sort_values("source", ignore_index=True)
    absent = sources["share"].to_numpy()
    rows = rows[~named]
    column, terms = pd.factorize(rows["term"])
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(rows["source"]), column] = rows["share"]
    name, block = sources["source"].to_numpy(), sources["block"].to_numpy()
    # The first cell of a pair adds the terms that neither source has, each cell takes out its own.
    lacking = (n_terms if part == 0 else 0) - len(terms)
    found = []
    for i in np.flatnonzero(block == left):
        others = np.flatnonzero(block == right)
        others = others[others > i] if left == right else others
        apart = np.abs(shares[others] - shares[i]).sum(axis=1)
        found.append(pd.DataFrame({"lang": lang, "source": name[i], "item": name[others],
                                   "value": apart + lacking * np.abs(absent[others] - absent[i])}))
    return pd.concat(found or [pd.DataFrame(columns=["lang", "source", "item", "value"])])


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language, both ways round."""
    part = F.pmod(F.xxhash64("term"), F.col("parts")).cast("int")
    slices = shares.select("lang", "n_terms", "source", "block", "blocks", part.alias("part"),
                           "term", "share")
    absent = groups.select("lang", "n_terms", "source", "block", "blocks",
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.lit(None).cast("string").alias("term"),
                           share(F.lit(0), "total", "n_terms").alias("share"))
    cells = slices.union(absent).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("lang", "n_terms", F.least("block", "other").alias("left"),
                         F.greatest("block", "other").alias("right"), "part", "source", "block",
                         "term", "share")
    parts = cells.groupBy("lang", "n_terms", "left", "right", "part").applyInPandas(
        _cell, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"),
                                                        F.col("source").alias("item")))
    return pairs.select("lang", F.explode(both).alias("pair"), "value").select(
        "lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS,
                      block_sources: int = BLOCK_SOURCES,
                      block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Differences in wording between sources: lang, source, part, item, value and rank.

    Part ``pair`` has a row for each other source of the language, ``term`` the ``top_terms`` terms
    that the source uses more than its language does.  Ranks follow falling values, then items in
    byte order.  Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.
    Null lang, source and text count as empty; a source without terms still has its pairs, all 0
    in a language without kept terms.  Repeated rows count each time, texts of any length count
    whole, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = shared_table(kept_terms(docs, least_docs), "terms")
    langs = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left")
    blocks = F.ceil(F.col("sources") / block_sources).cast("int")
    parts = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / block_terms)).cast("int")
    # A row for each source.  As a written table its size is known to the joins below.
    groups = shared_table(groups.join(langs, "lang").na.fill(0, ["total", "n_terms", "lang_total"])
                          .withColumn("blocks", blocks).withColumn("parts", parts)
                          .withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
                          .drop("sources"), "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "n_terms"))
    terms = shares.select("lang", "source", F.col("term").alias("item"),
                          (F.col("share") - share("lang_n", "lang_total", "n_terms")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    return ranked(_pairs(groups, shares), "pair").union(
        ranked(terms.where("value > 0"), "term").where(F.col("rank") <= top_terms))
