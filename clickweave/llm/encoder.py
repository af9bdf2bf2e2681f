"""Encoding of whole texts with the tokenizers library, one distinct word at a time.

A byte-level tokenizer never joins bytes across a word's border, so a text's ids are the ids of
its words in a row.  Most words of a corpus repeat; they are encoded once per task.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from tokenizers import Tokenizer

# A run of visible characters with the space before it, or white space as the tokenizer cuts it.
WORD = re.compile(r" ?\S+|\s+(?!\S)|\s")
# Words kept at most: some 120 MB.  Together with the new words of a few texts they stay below two
# thirds of 2**20, from where on Python would take twice the memory for the table.
CACHED_WORDS = 650_000
# Longer words are encoded each time.
CACHED_LENGTH = 64


class WordEncoder:
    """Token ids of texts, as little-endian bytes of ``dtype``, for a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.words: dict[str, bytes] = {}

    def _add(self, words: list[str]) -> dict[str, bytes]:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, dtype=self.dtype).tobytes()
        owner = np.array(encoded.word_ids, dtype=np.int64)
        cuts = (np.searchsorted(owner, np.arange(len(words) + 1)) * self.dtype.itemsize).tolist()
        return {word: ids[a:b] for word, a, b in zip(words, cuts, cuts[1:])}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; an empty text has none."""
        split = [WORD.findall(text) for text in texts]
        new = set().union(*split).difference(self.words)
        extra = self._add(list(new)) if new else {}
        full = len(self.words) + len(new) > CACHED_WORDS
        self.words.update(extra)
        out = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in extra:
            if full or len(word) > CACHED_LENGTH:
                del self.words[word]
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which later tasks find with its words."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def id_type(vocabulary: int) -> np.dtype:
    """Two bytes an id where the vocabulary allows it, else four."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def text_groups(sizes: list[int], limit: int) -> list[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` characters, one text at least in each."""
    runs, start, total = [], 0, 0
    for i, size in enumerate(sizes):
        if total + size > limit and i > start:
            runs.append((start, i))
            start, total = i, 0
        total += size
    return [*runs, (start, len(sizes))] if sizes else []
