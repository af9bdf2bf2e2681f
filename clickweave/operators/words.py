"""Tokenising lines and counting words, final and running.

Tokens come from ``space_split_tokens`` (single-space split with Java's rule
for trailing empty tokens).  The final count is a grouped count with partial
aggregation, so a very frequent word is summed on the map side.  The running
count orders occurrences by (file_name, line_no, pos) and is computed in blocks
of lines, so a frequent word is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import space_split_tokens
from clickweave.operators.scan import count_of, running

LINES_PER_BLOCK = 50_000


def tokens(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
           token_col: str = "token") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and the token."""
    keep = keep if keep is not None else ["file_name", "line_no"]
    return lines.select(*keep, F.posexplode(space_split_tokens(line_col)).alias("pos", token_col))


def word_count(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct word (the empty token is a word too)."""
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(words: DataFrame, word_col: str = "word",
                       lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """For each occurrence, the occurrences of its word at or before it in reading order.

    Reading order is file_name (by code point), then line_no, then pos.
    """
    blocks = [F.col("file_name"), F.expr(f"line_no div {lines_per_block}")]
    return running(words, [count_of("count")], ["file_name", "line_no", "pos"], blocks,
                   [word_col])
