"""Token counts per field or section, from one encoding of the whole record.

Encoding parts on their own gives other tokens at their borders than training sees.  Here a
record is encoded once; each token's character span is joined with the section spans, and a token
that crosses a border belongs to the section that holds most of its characters, the earlier one
if they hold the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.encoder import WordEncoder, text_groups, worker_encoder

GROUP_CHARS = 1_000_000


def piece_lengths(encoder: WordEncoder) -> np.ndarray:
    """Bytes that each token id stands for (a byte-level vocabulary writes one character a byte)."""
    lengths = np.zeros(encoder.tokenizer.get_vocab_size(), dtype=np.int64)
    for piece, token in encoder.tokenizer.get_vocab().items():
        lengths[token] = len(piece)
    return lengths


def token_spans(text: str, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end character of each token; one that holds part of a character covers all of it."""
    ends = np.cumsum(lengths[ids])
    starts = ends - lengths[ids]
    if len(text) == (ends[-1] if len(ends) else 0):
        return starts, ends
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1] + 1


def count_by_section(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section; section i covers characters borders[i] to borders[i + 1]."""
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends, side="left") - 1
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        inside = np.arange(first[i], last[i] + 1)
        held = np.minimum(ends[i], borders[inside + 1]) - np.maximum(starts[i], borders[inside])
        owner[i] = inside[np.argmax(held)]
    return np.bincount(owner, minlength=len(borders) - 1)


def section_token_counts(tokenizer_json: str, text: Column | str, borders: Column) -> Column:
    """Array with the token count of each section of a text column.

    ``borders`` holds ascending character positions from 0 to the text's length.  The counts add
    up to the tokens of the whole text.  A null text has no sections.
    """
    shared = SparkSession.active().sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        encoder = worker_encoder(shared.value)
        lengths = piece_lengths(encoder)
        for texts, cuts in batches:
            given = [t or "" for t in texts]
            out: list[list[int]] = []
            for a, b in text_groups([len(t) for t in given], GROUP_CHARS):
                for i, data in enumerate(encoder.encode(given[a:b]), a):
                    if cuts.iloc[i] is None or len(cuts.iloc[i]) < 2:
                        out.append([])
                        continue
                    spans = token_spans(given[i], np.frombuffer(data, encoder.dtype), lengths)
                    out.append(count_by_section(*spans, np.asarray(cuts.iloc[i])).tolist())
            yield pd.Series(out, dtype=object)

    count.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]],
                             "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "array<long>")(text, borders)


def line_borders(text: Column | str) -> Column:
    """Borders of a text's lines; a line keeps its newline.  Null for a null text."""
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else sorted(
            {0, len(t), *(m.end() for m in re.finditer("\n", t))}) for t in texts], dtype=object)

    find.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(find, "array<int>")(text)


def line_token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per line of each document: doc_id, line (from 0), start, end and n_tokens.

    Null and empty texts have no lines and give no rows; rows that repeat a doc_id are counted
    each on their own.
    """
    cut = docs.select("doc_id", "text", line_borders("text").alias("borders"))
    counted = cut.select("doc_id", "borders", F.posexplode(
        section_token_counts(tokenizer_json, "text", F.col("borders"))).alias("line", "n_tokens"))
    return counted.select("doc_id", "line", F.get("borders", F.col("line")).alias("start"),
                          F.get("borders", F.col("line") + 1).alias("end"), "n_tokens")


def field_token_counts(records: DataFrame, tokenizer_json: str, fields: list[str],
                       separator: str = "\n") -> DataFrame:
    """Add ``field_tokens``, a map from field to token count, to ``records``.

    A record is its fields joined by ``separator``, which counts to the field before it.  Null
    fields count as empty.
    """
    values = [F.coalesce(F.col(f"`{f}`").cast("string"), F.lit("")) for f in fields]
    parts = [v if i == len(fields) - 1 else F.concat(v, F.lit(separator))
             for i, v in enumerate(values)]
    ends = [sum((F.length(p) for p in parts[1:i]), F.length(parts[0])) for i in range(1, len(parts) + 1)]
    counts = section_token_counts(tokenizer_json, F.concat(*parts), F.array(F.lit(0), *ends))
    return records.withColumn("field_tokens", F.map_from_arrays(
        F.array(*map(F.lit, fields)), counts))
