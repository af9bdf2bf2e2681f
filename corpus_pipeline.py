"""Cleaning of a document table for training, stage by stage.

Each stage gets all documents that the one before kept, and its result is written and read again,
so that a lost machine costs one stage at most.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import byte_bpe, decontaminate, jobs, quality, secret_scan, simhash
from clickweave.llm.shared import shared_table, tokenizer_file
from clickweave.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the labelled neighbours reject."""
    model = jobs.fitted_quality(spark, data_dir)
    return docs.where(quality.quality_score(model, "text") >= jobs.GOOD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows are told apart by a key of their own, so different texts may share a doc_id or have none;
    a row without a doc_id stays only if no copy of it has one.
    """
    rows = shared_table(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(name.alias("doc_id"), "text"))
    copies = groups.where("doc_id._row != component_id._row").select("doc_id._row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    parts = decontaminate.benchmark_parts(benchmark)
    for part in range(parts):
        if part:  # so that a task holds one part of the benchmark at a time
            docs = shared_table(docs, "checked")
        docs = docs.where(F.size(decontaminate.leak_spans(benchmark, "text", part, parts)) == 0)
    return docs


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; n_chars follows."""
    ranks = Path(tokenizer_file(jobs.RANKS)).read_bytes()
    found = docs.withColumn("_spans", secret_scan.secret_spans(ranks, "text"))
    found = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("_spans")))
    return found.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text"))
                            .otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, source, lang, n_tokens and ids."""
    ranks = byte_bpe.read_ranks(Path(tokenizer_file(jobs.RANKS)).read_bytes())
    codec = byte_bpe.fit_codec(docs, ranks)
    ids = codec.encode(docs.select("doc_id", "source", "lang", "text"), ids="text")
    return ids.select("doc_id", "source", "lang", F.size("text").cast("long").alias("n_tokens"),
                      F.col("text").alias("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = shared_table(stage(spark, docs, data_dir), "stage")
    return docs
