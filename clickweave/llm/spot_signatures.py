"""Document fingerprints from spot signatures: short chains of content words after common words.

Common words are spread evenly over running text, while navigation, tables and legal lines have
few.  So the content words that follow them make a fingerprint of what a page says.  The start of
the text counts as a common word too.  All steps are built-in functions, so texts stay inside the
JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "be", "by",
    "as", "this", "are", "at", "from",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "des", "für", "ein",
    "ist", "nicht", "dem", "im", "als", "eine",
    "de", "la", "le", "et", "les", "en", "un", "du", "une", "que", "pour", "est", "qui", "par",
    "dans", "sur", "au", "pas", "avec",
    "el", "y", "los", "se", "del", "las", "por", "no", "con", "su", "una", "es", "para", "al", "lo")
CHAIN = 2
# Fingerprints less alike than this count as unlike, and most of them are never compared.
LEAST_LIKENESS = 0.05
SEPARATORS = r"[^\p{L}\p{M}\p{N}.|]++"


def signatures(text: Column | str, common: tuple[str, ...] = COMMON_WORDS,
               chain: int = CHAIN) -> Column:
    """The distinct signatures of a text as ascending numbers.

    A signature is the checksum of ``chain`` words (fewer at the end) that follow a common word, the
    first of them a content word.  A full stop, a bar and a word said twice count as common words.
    Letter case, spaces and other punctuation don't count.  A null text is empty.  A text without
    content words, such as an empty one, has one signature: its own checksum.  Time grows with the
    length of a text, and no text is cut.
    """
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    common = [*common, "|", ".", ""]
    words = F.split(F.regexp_replace(F.concat(F.lit(". "), F.lower(text)), SEPARATORS, " "), " ")

    def chains(words: Column) -> Column:
        def following(word: Column, i: Column) -> Column:
            after = F.get(words, i + 1)
            anchor = word.isin(common) | F.endswith(word, F.lit(".")) | (word == F.get(words, i - 1))
            return F.when(anchor & ~after.isin(common) & (after != word),
                          F.crc32(F.array_join(F.slice(words, i + 2, chain), " ")))

        return F.array_compact(F.transform(words, following))

    # The outer arrays name the words and the chains, so that each is made once.
    found = F.transform(F.transform(F.array(words), chains), lambda c: F.when(
        F.size(c) > 0, c).otherwise(F.array(F.crc32(text))))
    return F.sort_array(F.array_distinct(found[0]))


def fingerprint(signatures: Column | str) -> Column:
    """Signatures as one string of hexadecimal numbers; equal sets give equal strings."""
    return F.array_join(F.transform(signatures, F.hex), " ")


def length_part(signatures: Column | str, least: float = LEAST_LIKENESS) -> Column:
    """The partition of a signature set by its size.

    Sets from partitions that don't touch differ in size by more than the factor 1 / ``least``, so
    they can't be alike.
    """
    return F.floor(F.log(F.size(signatures)) / -math.log(least)).cast("int")


def likeness(left: Column | str, right: Column | str, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two signature sets, 0 where it is below ``least``.

    The smaller size over the larger one is an upper bound, so sets of distant length partitions
    and of too different sizes are never compared.
    """
    apart = F.abs(length_part(left, least) - length_part(right, least)) > 1
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    alike = shared / (F.size(left) + F.size(right) - shared)
    return (F.when(apart | (small < least * large), 0.0).when(alike < least, 0.0)
            .otherwise(alike))
