"""Jobs over a folder of text tables: documents, labels, benchmark and embeddings.

Each job reads the whole tables and returns one digest, score or result row per document, so
that runs can be compared.  The operators in this package give the texts, spans and files.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (byte_bpe, decontaminate, divergence, hamming_search, language, quality,
                            records, secret_scan, simhash, token_counts)
from clickweave.llm.shared import shared_folder, tokenizer_file
from clickweave.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
# A document is kept or predicted good from this quality score on.
GOOD = 0.3
HELD_OUT = 5
NEIGHBOURS = 10
QUERY_EVERY = 100


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that models never learn from; a null id is among them."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % HELD_OUT == 0


def fitted_quality(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality model of a folder's labels, without the held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 is good)."""
    model = fitted_quality(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: doc_id, start, n_tokens, ids_crc32."""
    folder = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    return records.token_record_report(
        read_table(spark, data_dir, "documents"),
        Path(tokenizer_file(TOKENIZER)).read_text(encoding="utf-8"), END_ID, folder)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document: doc_id, line, start, end, n_tokens."""
    return token_counts.line_token_counts(
        read_table(spark, data_dir, "documents"),
        Path(tokenizer_file(TOKENIZER)).read_text(encoding="utf-8"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.predicted_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where a document repeats a benchmark item: doc_id, item_id, start, end, edits."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans.

    A span is written kind:start:end in code points, end exclusive; spans are joined by commas.
    """
    ranks = Path(tokenizer_file(RANKS)).read_bytes()
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", secret_scan.secret_spans(ranks, "text").alias("spans"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every vector whose id 100 divides."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_EVERY == 0),
                                        NEIGHBOURS)


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = read_table(spark, data_dir, "documents")
    ranks = byte_bpe.read_ranks(Path(tokenizer_file(RANKS)).read_bytes())
    return byte_bpe.token_digests(docs, byte_bpe.fit_codec(docs, ranks))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in wording between the sources of each language: lang, source, part, item, value, rank."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
