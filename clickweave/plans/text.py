"""Word counts and tokenising over text lines (``word_lines`` stands for text files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.words import running_word_count, tokens, word_count
from clickweave.sources.broker import APP_NOTES, topic_strings
from clickweave.sources.tables import broker_records, word_lines


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its file and position, exactly as stored.

    For files on disk, ``clickweave.sources.text_files.read_text_lines`` yields the
    same three columns.
    """
    return word_lines(spark, data_dir).select("file_name", "line_no",
                                              F.col("line").alias("value"))


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line, with its 0-based position."""
    return tokens(word_lines(spark, data_dir)).select("file_name", "line_no", "pos", "token")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each token occurs over all lines."""
    words = tokens(word_lines(spark, data_dir), token_col="word", keep=[])
    return word_count(words).select("word", "count")


def bounded_word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence in reading order, the occurrences of its word so far."""
    words = tokens(word_lines(spark, data_dir), token_col="word")
    return running_word_count(words).select("file_name", "line_no", "pos", "word", "count")


def stream_word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final result of the streaming running word count, which equals the bounded one.

    ``clickweave.streaming.jobs.running_word_count_stream`` is the streaming job.
    """
    return bounded_word_count_running(spark, data_dir)


def broker_word_count(spark: SparkSession, data_dir: str, topic: str = APP_NOTES) -> DataFrame:
    """Word counts over a topic's free-text values (one line per value)."""
    notes = topic_strings(broker_records(spark, data_dir), topic).where(F.col("value").isNotNull())
    words = tokens(notes, line_col="value", keep=[], token_col="word")
    return word_count(words).select("word", "count")


_TOKENS = """
WITH l AS (SELECT file_name, line_no, line,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM word_lines),
t AS (SELECT file_name, line_no, CAST(p - 1 AS INTEGER) AS pos, toks[p] AS token
      FROM l, range(1, len(toks) + 1) r(p))
"""
TEXT_FILE_LINES_SQL = "SELECT file_name, line_no, line AS value FROM word_lines"
FLAT_MAP_TOKENS_SQL = _TOKENS + "SELECT file_name, line_no, pos, token FROM t"
BATCH_WORD_COUNT_SQL = _TOKENS + "SELECT token AS word, count(*) AS count FROM t GROUP BY token"
BOUNDED_WORD_COUNT_RUNNING_SQL = _TOKENS + """
SELECT file_name, line_no, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY file_name, line_no, pos) AS count
FROM t
"""
STREAM_WORD_COUNT_RUNNING_SQL = BOUNDED_WORD_COUNT_RUNNING_SQL
