"""Token ids of whole texts, each distinct word tokenized once by the tokenizers library.

A byte-level tokenizer cuts a text into words and merges bytes within each word
only. So the library's model is asked for words that a worker has not
seen lately, and a text's ids are those of its words joined.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import regex
from tokenizers import Tokenizer

from .bpe import LATIN_PATTERN, SEGMENT_CHARS, WORD_PATTERN, byte_symbols

KEPT_WORDS = 500_000  # of each worker
KEPT_CHARS = 40  # longer words are not worth keeping


class WordTokens(dict):
    """Word -> its ids as 32-bit integers in native byte order.

    With ``special``, the strings of special tokens in a text become those tokens; otherwise they are plain text.
    Up to ``kept`` words are remembered.
    """

    def __init__(self, spec: str, special: bool, kept: int = KEPT_WORDS):
        super().__init__()
        self.kept = kept
        tokenizer = Tokenizer.from_str(spec)
        self.model, self.symbols = tokenizer.model, byte_symbols()
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()} if special else {}
        self.special = {t: struct.pack("=I", i) for t, i in added.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words, self.latin_words, self.cut = regex.compile(WORD_PATTERN), re.compile(LATIN_PATTERN), regex.compile(r"\S(?=\s)")

    def __missing__(self, word: str) -> bytes:
        found = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))]
        ids = struct.pack(f"={len(found)}I", *found)
        if self.kept and len(word) <= KEPT_CHARS:
            if len(self) >= self.kept:
                self.clear()
            self[word] = ids
        return ids

    def _segments(self, text: str) -> Iterator[str]:
        """Pieces of a text, cut before white space, whose words do not depend on each other."""
        start = 0
        while len(text) - start > SEGMENT_CHARS and (m := self.cut.search(text, start + SEGMENT_CHARS)):
            yield text[start : m.start() + 1]
            start = m.start() + 1
        yield text[start:]

    def ids(self, text: str) -> bytes:
        """All ids of a text, packed."""
        if self.at_special and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.at_special.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if len(text) <= SEGMENT_CHARS:
            return self._segment(text)
        return b"".join(map(self._segment, self._segments(text)))

    def _segment(self, segment: str) -> bytes:
        pattern = self.latin_words
        if not segment.isascii():
            try:
                segment.encode("latin-1")
            except UnicodeEncodeError:
                pattern = self.words
        return b"".join(map(self.__getitem__, pattern.findall(segment)))


@lru_cache(maxsize=1)
def word_tokens(spec: str) -> WordTokens:
    """One per worker, kept from task to task."""
    return WordTokens(spec, special=True)
