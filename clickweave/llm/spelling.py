"""Spelling variants: words one letter apart, each tied to its most frequent form.

Words are compared by asymmetric chunks.  The longer word of a pair (or each, if equally long)
gives two disjoint halves; the other gives its positional grams.  One inserted, deleted or
replaced letter leaves one half whole, and moves it by one place at most, so two near words meet on
a half.  Of all grams, only those a half can meet are sent: the length of both words tells the
shift.  Where words meet, the rest of them is compared letter by letter through a table of words
with one letter left out, so that many words with one half in common need no comparison of pairs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.shared import shared_table

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
HELD_COUNTS = 500_000

# Latin-1 letters, as the range from U+00C0 on, and a-z; A-Z is lower-cased, the rest separates words.
LETTERS = bytes(b if b >= 0xC0 else ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha()
                else 0x20 for b in range(256))
COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()),
                  ("best", pa.string())])


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: word and n.

    Words are runs of Latin letters (ASCII and U+00C0 to U+00FF).  A null text has none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_letters]
            counts.clear()
            return pa.record_batch([pa.array([w for w, _ in long], pa.string()),
                                    pa.array([n for _, n in long], pa.int64())], schema=COUNTS)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                # One byte for each character; those outside Latin-1 become question marks.
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > HELD_COUNTS:
                    yield counted()
        yield counted()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class _Near:
    """Near words of each word: how many, and the most frequent (the smallest of equals)."""

    def __init__(self) -> None:
        self.count, self.best = Counter(), {}

    def add(self, word: str, count: int, n: int, other: str) -> None:
        self.count[word] += count
        self.best[word] = min(self.best.get(word, (0, "")), (-n, other))


def near_words(length: int, first_half: bool, words: list[tuple[str, int]]) -> _Near:
    """Near pairs among words that share one half of ``length`` letters.

    The words have ``length`` letters or one fewer.  Only edits outside the shared half count, so
    that words which share both halves but for one letter are found once.
    """
    near, half = _Near(), length // 2
    edited = range(half, length) if first_half else range(half)
    short = {w: n for w, n in words if len(w) < length}
    alike = defaultdict(list)
    for word, n in words:
        if len(word) < length:
            continue
        for i in edited:
            rest = word[:i] + word[i + 1:]
            alike[i, rest].append((-n, word))
            # Of equal letters in a row, leaving out any gives one word: take the first.
            if rest in short and (i == 0 or word[i] != word[i - 1]):
                near.add(word, 1, short[rest], rest)
                near.add(rest, 1, n, word)
    for group in alike.values():
        if len(group) > 1:
            first, second = sorted(group)[:2]
            for entry in group:
                n, other = second if entry == first else first
                near.add(entry[1], len(group) - 1, -n, other)
    return near


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows (length, first_half, chunk, word, n) that are sorted by the first three."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    out = []

    def found() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*out)], schema=NEAR)

    for (length, first_half, _), met in groupby(rows, itemgetter(0, 1, 2)):
        words = [row[3:] for row in met]
        if len(words) > 1:
            near = near_words(length, first_half, words)
            out += [(w, c, -near.best[w][0], near.best[w][1]) for w, c in near.count.items()]
        if len(out) > 50_000:
            yield found()
            out.clear()
    if out:
        yield found()


def near_forms(words: DataFrame) -> DataFrame:
    """For each word with near words: word, n_near, and the most frequent of them as best, best_n."""
    size = F.length("word")

    def chunk(length: int, first_half: bool, start, letters) -> F.Column:
        return F.struct((size + length).alias("length"), F.lit(first_half).alias("first_half"),
                        F.substring("word", start, letters).alias("chunk"))

    half, longer = F.floor(size / 2).cast("int"), F.floor((size + 1) / 2).cast("int")
    chunks = F.array(
        chunk(0, True, F.lit(1), half), chunk(0, False, half + 1, size),
        # As the shorter word of a pair: the second half lies one place further left.
        chunk(1, True, F.lit(1), longer), chunk(1, False, longer, size))
    keys = ["length", "first_half", "chunk"]
    met = words.select(F.explode(chunks).alias("c"), "word", "n").select("c.*", "word", "n")
    met = met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _meet, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.n")).alias("best_n"), "b.best")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) rows to the last form of each word: word and root.

    Each round doubles the steps taken.  A form is at least FORM_RATIO times as frequent as its
    word, so chains are short and never closed.
    """
    roots = shared_table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")),
                         "forms")
    while roots.where("open").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = shared_table(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("open")), "forms")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """Group the words of ``text`` by spelling: word, form, root, n, n_near and form_n.

    Two words are near if one inserted, deleted or replaced letter tells them apart.  ``form`` is
    the most frequent near word, the smallest of equals, if it occurs FORM_RATIO times as often as
    the word; else it is null, as is ``form_n``.  ``root`` is the last form that forms lead to.
    Null and empty texts have no words, texts of any length count whole, repeated rows count each
    time, and an empty table gives no rows.
    """
    words = shared_table(word_counts(docs, least_letters, least_count), "words")
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    found = shared_table(words.join(near_forms(words), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "variants")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
