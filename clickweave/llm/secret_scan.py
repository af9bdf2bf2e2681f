"""Secret scans: known forms of credentials, and random strings that a tokenizer reads badly.

A vocabulary learned from ordinary text splits random strings into very short tokens.  Long runs
of key characters with few characters per token are therefore reported too, unless they are
digests or identifiers made of words and numbers.  Letters of one case count as words only if the
tokenizer reads them well.  The parts of a run are judged as well as the whole, so that words in
front of a random string don't hide it.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Credential forms by kind, with the group whose length counts and its least length.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))
RANDOM = "random"

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Hex digests of the usual lengths (128 to 512 bits) and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
                    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12})")
# Words or numbers, joined by separators: snake_case, kebab-case, paths, dates.
IDENTIFIER = re.compile(r"[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
                        r"(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*")
CHARS_PER_TOKEN = 2.0

# A part of a run: a digest, or what stands up to the next separator; then letters of one case.
PART = re.compile(rf"(?<![A-Za-z0-9])(?P<digest>{DIGEST.pattern})(?![A-Za-z0-9])|[A-Za-z0-9]+")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Long ordinary words, compounds included, have more letters per token than this in lower case;
# 99% of random strings of 20 letters have fewer.
LETTERS_PER_TOKEN = 2.1
# Shorter words are too short to tell, and so are numbers.
SHORT_WORD = 4
LEAST_RANDOM = 20
# Repeated marks such as xxxx have fewer different characters than this.
LEAST_DIFFERENT = 8
# Characters above the limit, in a row, that separate one random string from the next.
ORDINARY_GAP = 12
# Characters encoded together, so that the time stays in proportion to a part's length.
PIECE = 4096

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Encoding of a rank file's content: a base64 token and its rank on each line."""
    table = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def excess(part: str, encoding: tiktoken.Encoding) -> float:
    """Characters that the part lacks for its number of tokens; ordinary parts are below zero."""
    word = WORD.fullmatch(part)
    text = part.lower() if word else part
    tokens = sum(len(encoding.encode_ordinary(text[i:i + PIECE]))
                 for i in range(0, len(text), PIECE))
    lacking = (LETTERS_PER_TOKEN if word else CHARS_PER_TOKEN) * tokens - len(part)
    return min(lacking, 0) if part.isdigit() or word and len(part) < SHORT_WORD else lacking


def random_parts(run: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Stretches of a run's parts that lack characters together; ordinary parts around them are left."""
    parts = [(m.start(), m.end(), -math.inf if m["digest"] else excess(m.group(), encoding))
             for m in PART.finditer(run)]
    found, first = [], 0
    while first < len(parts):
        last, total, most = first, 0.0, 0.0
        for i in range(first, len(parts)):
            total += parts[i][2]
            if total > 0 and total >= most:
                last, most = i, total
            elif total <= max(0, most - ORDINARY_GAP):
                break
        start, end = parts[first][0], parts[last][1]
        if (most > 0 and end - start >= LEAST_RANDOM
                and len(set(run[start:end].lower())) >= LEAST_DIFFERENT):
            found.append((start, end))
        first = last + 1
    return found


def random_strings(run: str, encoding: tiktoken.Encoding,
                   known: frozenset[str]) -> list[tuple[int, int]]:
    """Random strings of a run of key characters: all of it, or some of its parts."""
    if len(run) < LEAST_RANDOM or run in known or DIGEST.fullmatch(run):
        return []
    if (not IDENTIFIER.fullmatch(run)
            and len(run) < CHARS_PER_TOKEN * len(encoding.encode_ordinary(run))):
        return [(0, len(run))]
    return [(start, end) for start, end in random_parts(run, encoding)
            if run[start:end] not in known]


def uncovered(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of a span outside the sorted spans ``taken``."""
    for first, last in taken:
        if first >= end:
            break
        if last > start:
            if first > start:
                yield start, first
            start = last
    if start < end:
        yield start, end


def find_secrets(text: str | None, encoding: tiktoken.Encoding,
                 known: frozenset[str] = frozenset()) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start and then by kind.

    Matches of one kind don't overlap.  Random strings are added where no other span lies;
    strings in ``known``, such as published test keys, never count as random.
    """
    text = text or ""
    found = [(m.start(), order, m.end(), kind) for order, (kind, form, group, least)
             in enumerate(KINDS) for m in form.finditer(text) if len(m.group(group)) >= least]
    taken = sorted((start, end) for start, _, end, _ in found)
    for m in CANDIDATE.finditer(text):
        if m.group() in known:
            continue
        for start, end in uncovered(m.start(), m.end(), taken):
            found += [(start + first, len(KINDS), start + last, RANDOM)
                      for first, last in random_strings(text[start:end], encoding, known)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def secret_spans(ranks: bytes, text: Column | str, known: frozenset[str] = frozenset()) -> Column:
    """Array of (kind, start, end) for a text column; null and empty texts give an empty array."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(shared.value)
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e}
                              for k, s, e in find_secrets(t, encoding, known)] for t in texts])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scan, "array<struct<kind:string,start:long,end:long>>")(text)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap share one mark."""
    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        joined = F.when(span["start"] >= done["at"], F.concat(kept, F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["text"], joined).alias("text"),
                        F.greatest(done["at"], span["end"]).cast("int").alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, cut, lambda d: F.concat(d["text"], F.substring(
            text, d["at"] + 1, F.length(text)))))
