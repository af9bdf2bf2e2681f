"""Byte-level BPE as Spark expressions: words are merged by rank, ids decode to their bytes.

The words of a text are encoded on their own.  Tokens and frequent words of the corpus are looked up
in a table, which is small by construction and goes to every task.  All other words are merged where
they stand, by the same expression that encoded the frequent ones.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from clickweave.llm.shared import shared_table

# How the ranks' tokenizer splits a text; (?U) gives \s its Unicode meaning.
SPLIT = r"""(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A frequent word makes up at least one in so many words, so there are never more of them.
FREQUENT = 1 << 24
PAIR_BUCKETS = 1 << 14
PIECE_ROWS = 2000
# Rows of more tokens join all equal pairs at once.
LONG_ROW = 256
# Longer rare words are first cut where no token reaches across.
LONG_WORD = 64
# Tokens are written as characters from here on, without the surrogates.
FIRST_CHAR = 0x100
SURROGATES = range(0xD800, 0xE000)
NO_TOKEN = chr(0x10FFFF)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and hand it to an expression that needs it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def last_merges(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """The two tokens that each longer token is finally joined from, with its id.

    Merging the bytes of a token by rank always ends with the same two parts, in any text around
    them, so no other pair ever gives this token.
    """
    pairs = {}
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, i = min((ranks.get(a + b, rank), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            pairs[ranks[parts[0]], ranks[parts[1]]] = rank
    return pairs


def _char(token: int) -> str:
    """The character that stands for a token in a row of tokens; their order is that of the ids."""
    code = FIRST_CHAR + token
    return chr(code if code < SURROGATES.start else code + len(SURROGATES))


def _token(char: Column) -> Column:
    """The token that a character stands for."""
    return F.ascii(char) - F.when(char < chr(SURROGATES.stop), FIRST_CHAR).otherwise(
        FIRST_CHAR + len(SURROGATES))


def pair_table(ranks: dict[bytes, int]) -> str:
    """Buckets of token pairs, each followed by a dot and the token that it forms.

    Spark writes a literal into every description of a plan, many times over, so this is kept short.
    """
    buckets = [NO_TOKEN] * PAIR_BUCKETS  # what a search for any other pair finds
    for (a, b), token in last_merges(ranks).items():
        pair = _char(a) + _char(b)
        buckets[xxhash.xxh64_intdigest(pair.encode(), 42) % PAIR_BUCKETS] += f"{pair}.{_char(token)}"
    return " ".join(buckets)


def merged_ids(word: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids, as an array of int, of a word that isn't a token itself.

    The word is a row of tokens, one character each, beside a row with the token that each one
    would form with the next.  Each step of the fold joins the pair with the lowest rank and looks
    up its two new neighbours only, until no pair has a rank.
    """
    table = F.split(F.lit(pair_table(ranks)), " ")
    octets = "".join(map(chr, range(256)))
    row = F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), octets,
                      "".join(_char(ranks[bytes([i])]) for i in range(256)))
    # The dots join with nothing, so that each pair has a neighbour on either side.
    return _let(table, lambda by_slot: _fold_merges(F.concat(F.lit("."), row, F.lit(".")), by_slot))


def _fold_merges(row: Column, table: Column) -> Column:
    none = F.lit(NO_TOKEN)

    def joined(pair: Column) -> Column:
        slot = F.xxhash64(pair).bitwiseAND(F.lit(PAIR_BUCKETS - 1)).cast("int")
        found = F.call_function("substring_index", F.get(table, slot),
                                F.concat(pair, F.lit(".")), F.lit(-1))
        return F.coalesce(F.left(found, F.lit(1)), none)

    def state(tokens: Column) -> Column:
        pairs = _let(F.split(tokens, ""), lambda chars: F.transform(
            chars, lambda char, i: joined(F.concat(char, F.get(chars, i + 1)))))
        return F.struct(tokens.alias("row"), F.array_join(pairs, "").alias("pairs"))

    def step(now: Column, _: Column) -> Column:
        tokens, pairs = now["row"], now["pairs"]

        def join_one(best: Column, i: Column) -> Column:
            left = joined(F.concat(F.substring(tokens, i - 1, F.lit(1)), best))
            right = joined(F.concat(best, F.substring(tokens, i + 2, F.lit(1))))
            return F.struct(F.overlay(tokens, best, i, F.lit(2)).alias("row"),
                            F.overlay(pairs, F.concat(left, right), i - 1, F.lit(3)).alias("pairs"))

        def join(best: Column) -> Column:
            # Long rows, such as a ruled line, join all equal pairs in one step.
            place = F.instr(pairs, best)
            done = F.struct(tokens.alias("row"), F.lit("").alias("pairs"))
            return F.when(best == none, done).when(
                F.length(tokens) > LONG_ROW,
                _let(F.replace(tokens, F.substring(tokens, place, F.lit(2)), best), state)
            ).otherwise(_let(place, lambda i: join_one(best, i)))

        return F.when(pairs == "", now).otherwise(_let(F.array_min(F.split(pairs, "")), join))

    return F.aggregate(
        F.sequence(F.lit(1), F.length(row)), _let(row, state), step,
        lambda end: F.transform(F.split(F.btrim(end["row"], F.lit(".")), ""), _token))


def _independent_parts(word: str, ranks: dict[bytes, int], longest: int) -> list[str]:
    """Cut a word at each character that no token in it reaches across, so parts merge alone."""
    code = word.encode()
    parts, start, reach = [], 0, 0
    for i in range(len(code)):
        if i >= reach and start < i and code[i] & 0xC0 != 0x80:
            parts.append(code[start:i].decode())
            start = i
        reach = max(reach, next((i + size for size in range(longest, 1, -1)
                                 if code[i:i + size] in ranks), 0))
    return [*parts, code[start:].decode()]


@dataclass(frozen=True)
class BpeCodec:
    """Ranks, and the tokens and frequent words of a corpus with their ids."""

    ranks: dict[bytes, int]
    words: pa.Array
    ids: pa.ListArray

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """Add column ``ids``, the token ids of column ``text``, to ``docs``.

        Null and empty texts have no ids.  A column that already has the new name is replaced.
        Texts of any length are encoded whole; one row's words and ids must fit in a task.
        """
        words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPLIT), F.lit(0))
        docs = docs.withColumn("_words", words).drop(ids)  # which may be ``text`` itself
        shared = docs.sparkSession.sparkContext.broadcast(
            (self.words, self.ids, self.ranks))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Replace the words by runs of ids, and the rare words between the runs."""
            for batch in _pieces(batches):
                runs, rare = _runs_and_rare(_from_zero(batch["_words"]), *shared.value)
                yield (batch.drop_columns(["_words"]).append_column("_runs", runs)
                       .append_column("_rare", rare))

        kept = [f for f in docs.schema.fields if f.name != "_words"]
        found = docs.mapInArrow(look_up, StructType([
            *kept, StructField("_runs", ArrayType(ArrayType(IntegerType()))),
            StructField("_rare", ArrayType(StringType()))]))
        # The last run has no word after it.
        joined = F.flatten(F.zip_with("_runs", "_rare", lambda run, word: F.when(
            word.isNull(), run).otherwise(F.concat(run, merged_ids(word, self.ranks)))))
        return found.withColumn(ids, joined).drop("_runs", "_rare")

    def decode(self, ids: Column | str) -> Column:
        """Bytes that an array of token ids stands for; null for a null array."""
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            pieces[rank] = token
        shared = SparkSession.active().sparkContext.broadcast(pa.array(pieces, pa.binary()))

        def join(batch: pa.Array) -> pa.Array:
            absent = batch.is_null()
            batch = _from_zero(batch.fill_null([]) if batch.null_count else batch)
            found = shared.value.take(batch.values)
            # The pieces lie one after another, so a text is a slice of them.
            ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)[
                batch.offsets.to_numpy()].astype(np.int32)
            out = pa.BinaryArray.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(ends), found.buffers()[2]])
            return pc.if_else(absent, pa.scalar(None, pa.binary()), out)

        join.__annotations__ = {"batch": pa.Array, "return": pa.Array}
        return F.arrow_udf(join, "binary")(ids)


def _runs_and_rare(lists: pa.ListArray, known: pa.Array, of_known: pa.ListArray,
                   ranks: dict[bytes, int]) -> tuple[pa.ListArray, pa.ListArray]:
    """Ids of the known words of each row, in runs, and the other words, one between two runs."""
    place = pc.index_in(lists.values, value_set=known)
    missing = pc.is_null(place).to_numpy(zero_copy_only=False)
    rare = lists.values.filter(pa.array(missing))
    parts = missing.astype(np.int64)  # rare parts of each word
    if (pc.max(pc.binary_length(rare)).as_py() or 0) > LONG_WORD:
        longest = max(map(len, ranks))
        cut = [_independent_parts(w, ranks, longest) if len(w) > LONG_WORD else [w]
               for w in rare.to_pylist()]
        parts[missing] = [len(p) for p in cut]
        rare = pa.array([part for p in cut for part in p], pa.string())
    found = of_known.take(place.drop_null())
    sizes = np.zeros(len(missing), dtype=np.int64)
    sizes[~missing] = np.diff(found.offsets.to_numpy())
    ids_before = np.append(0, np.cumsum(sizes))
    rare_before = np.append(0, np.cumsum(parts))
    rows = lists.offsets.to_numpy()
    # A run ends before each rare part and at the end of each row.
    ends = np.insert(np.repeat(ids_before[:-1], parts), rare_before[rows[1:]], ids_before[rows[1:]])
    runs = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), found.flatten())
    return (pa.ListArray.from_arrays(
                pa.array(rare_before[rows] + np.arange(len(rows)), pa.int32()), runs),
            pa.ListArray.from_arrays(pa.array(rare_before[rows], pa.int32()), rare))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, since a text's words and ids take several times its size."""
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(start, PIECE_ROWS)
            pa.default_memory_pool().release_unused()


def _from_zero(lists: pa.ListArray) -> pa.ListArray:
    """The same lists with offsets from 0, however the batch was cut."""
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()),
                                    lists.values.slice(offsets[0], offsets[-1] - offsets[0]))


def fit_codec(docs: DataFrame, ranks: dict[bytes, int], frequent: int = FREQUENT) -> BpeCodec:
    """A codec for the texts of ``docs``: encodes the words that make up 1 / ``frequent`` of them.

    Any text can be encoded with it; the words only decide what is looked up rather than merged.
    """
    words = docs.select(F.explode(F.regexp_extract_all(
        "text", F.lit(SPLIT), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = shared_table(words, "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    known = words.where(F.col("n") > total / frequent).where(F.octet_length("word") <= 64)
    table = known.select("word", merged_ids(F.col("word"), ranks).alias("ids")).toArrow()
    tokens = {}
    for token, rank in ranks.items():
        with suppress(UnicodeDecodeError):  # a part of a character is never a word
            tokens[token.decode()] = rank
    names = pa.array(tokens, pa.string())
    words = table["word"].combine_chunks().cast(pa.string())
    other = pc.invert(pc.is_in(words, value_set=names))
    single = pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1), pa.int32()),
                                      pa.array(tokens.values(), pa.int32()))
    ids = table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return BpeCodec(ranks, pa.concat_arrays([names, words.filter(other)]),
                    pa.concat_arrays([single, ids.filter(other)]))


def token_digests(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Count and digests of each document's ids, and of the bytes they decode to."""
    # The ids take the texts' place, so that texts don't travel on.
    ids = codec.encode(docs.select("doc_id", "text"), ids="text").withColumnRenamed("text", "ids")
    both = ids.withColumn("decoded", codec.decode("ids"))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
