"""Language identification with one filter for all languages.

A filter slot holds one bit per language.  Looking an n-gram up in a few slots and combining them
with AND gives the set of languages that know it, so a text is read once however many languages
there are.  Counts per language, less the hits expected by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
# Documents of each language that the filters are fitted on, about.
SAMPLE = 2000
# An n-gram belongs to a language if it makes up at least this share of the language's n-grams,
# so a language has at most 1 / SHARE of them.
SHARE = 2e-5
SIZES = (3, 4)
SLOTS = 1 << 20
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
PIECE = 1 << 20

_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case code point of each letter, 0 for everything else."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_hashes(text: str) -> np.ndarray:
    """Hashes of the n-grams of lower-cased letters; runs of other characters count as one gap."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = np.concatenate(([0], _LETTERS[0][codes], [0])).astype(np.uint64)
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    out = []
    for size in SIZES:
        if len(letters) < size or len(letters) < 3:
            continue
        value = np.full(len(letters) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            value = value * np.uint64(0x100000001B3) + letters[i:len(letters) - size + 1 + i]
        out.append(value ^ (value >> np.uint64(29)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes * np.uint64(p)) >> np.uint64(44)).astype(np.int64) for p in PROBES]


@dataclass(frozen=True)
class LanguageModel:
    """Language names, the filter (bytes of language bits per slot) and chance of a false hit."""

    names: list[str]
    bits: np.ndarray
    chance: np.ndarray

    def counts(self, text: str) -> tuple[np.ndarray, int]:
        """How many n-grams of the text each language knows, and the number of n-grams."""
        known, total = np.zeros(self.bits.shape[1] * 8), 0
        for start in range(0, len(text), PIECE):
            hashes = ngram_hashes(text[start:start + PIECE])
            first, *rest = _slots(hashes)
            for k in range(self.bits.shape[1]):
                found = self.bits[first, k]
                for slot in rest:
                    found = found & self.bits[slot, k]
                seen = np.bincount(found, minlength=256)
                known[8 * k:8 * k + 8] += seen @ _BITS
            total += len(hashes)
        return known[:len(self.names)], total

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language and the corrected share of n-grams it knows; ties go to the first name."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        known, total = self.counts(text)
        share = (known / total - self.chance) / (1 - self.chance)
        best = int(np.argmax(share))
        return self.names[best], float(np.clip(share[best], 0, 1))


_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` documents of each language in ``docs`` (text, lang).

    Rows with a null text or language are left out.  The driver receives one row per language and
    frequent n-gram.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 1), np.uint8), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in names
                           for x in (name, min(1.0, sample / sizes[name]))])
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(part < share[F.col("lang")])

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), 256):
                    found = [ngram_hashes(t[i:i + PIECE]) for t in texts.iloc[start:start + 256]
                             for i in range(0, len(t), PIECE)]
                    gram, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]),
                                        return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": n})

    counts = (chosen.mapInPandas(grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg((F.sum("n") * SHARE).alias("least"))
    rows = counts.join(F.broadcast(totals), "lang").where("n >= least").select("lang", "gram")
    kept = rows.toPandas()
    bits = np.zeros((SLOTS, (len(names) + 7) // 8), dtype=np.uint8)
    for i, name in enumerate(names):
        for slot in _slots(kept.loc[kept["lang"] == name, "gram"].to_numpy(np.int64).view(np.uint64)):
            bits[slot, i // 8] |= np.uint8(1 << i % 8)
    filled = np.array([(bits[:, i // 8] >> (i % 8) & 1).mean() for i in range(len(names))])
    return LanguageModel(names, bits, np.minimum(filled ** len(PROBES), 0.99))


def predicted_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct (lang, score) of a text column; texts that are null or have no letter are ``und``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "lang string, score double")(text)
