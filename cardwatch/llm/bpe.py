"""Byte-pair encoding and decoding of whole texts as streams.

A text is cut into words by the byte-level split pattern, and each word runs
through a transducer that holds only a bounded tail of it: the merge list
tells how many bytes of lookahead settle a token (:func:`sufficient_lookahead`),
so tokens further back than that are emitted at once. Decoding is a state
machine from bytes to text that keeps at most one unfinished character. Words
that were seen lately are answered from a cache of bounded size.

Null texts count as empty: no tokens, empty decoded text. Texts of any length,
repeated rows and empty tables need no special care; columns that are not asked
for are ignored.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers cut a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same pattern for text within Latin-1, with its letters, numbers and white space spelt out: twice as fast.
_L, _N, _S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_PATTERN = f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
SEGMENT_CHARS = 1 << 16  # a text is split into words this many characters at a time
CACHED_WORDS = 600_000  # words per Python worker
CACHED_WORD_CHARS = 40  # longer words are not worth keeping
NO_MERGE = 1 << 62
ID_BITS = 24


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that settle it, whatever text follows.

    Compare two texts that agree on a prefix and apply the merges in order to
    both. Left of some common boundary their tokens agree. Merge ``(u, v)`` can
    push that boundary left only by joining the ``u`` before it to a ``v`` that
    starts with what the previous push joined; each push costs ``len(u)``
    bytes. The longest such chain of merges, in list order, bounds the damage.
    """
    longest: dict[bytes, int] = {}
    for u, v in merges:
        before = max((longest.get(v[:i], 0) for i in range(1, len(v) + 1)), default=0)
        longest[u] = max(longest.get(u, 0), before + len(u))
    return max(longest.values(), default=0)


class _Words(dict):
    """Word -> token ids; computes what is missing and stays below its bound."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.encode(word.encode("utf-8", "surrogatepass")))
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder for one byte-level BPE vocabulary (JSON text of a tokenizer file)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        symbols = byte_symbols()
        byte_of = {s: b for b, s in symbols.items()}
        vocab: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes: dict[int, bytes] = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if t not in special}
        self.token_bytes |= {i: t.encode() for t, i in special.items()}
        self.first = [vocab[symbols[b]] for b in range(256)]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: pair of ids -> rank and resulting id, packed so that the smallest value is the first merge
        self.merge = {vocab[a] << ID_BITS | vocab[b]: rank << ID_BITS | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        made = [vocab[a + b] for a, b in pairs]
        if len(set(made)) != len(made):
            raise ValueError("the merge list makes a token twice, so merges cannot be applied in list order")
        self.lookahead = sufficient_lookahead([(self.token_bytes[vocab[a]], self.token_bytes[vocab[b]]) for a, b in pairs])
        self.window = max(256, 2 * self.lookahead)
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.split, self.split_latin = regex.compile(WORD_PATTERN), re.compile(LATIN_PATTERN)
        self.cut = regex.compile(r"\S(?=\s)")
        self.words = _Words(self.encode_bytes)

    def _merged(self, data: bytes) -> list[int]:
        ids = [self.first[b] for b in data]
        merge = self.merge
        ranks = [merge.get(a << ID_BITS | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            new = ids[i] = best & ((1 << ID_BITS) - 1)
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merge.get(ids[i - 1] << ID_BITS | new, NO_MERGE)
            if i < len(ranks):
                ranks[i] = merge.get(new << ID_BITS | ids[i + 1], NO_MERGE)
        return ids

    def encode_bytes(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, each as soon as ``lookahead`` bytes behind it settle it."""
        start, window = 0, self.window + self.lookahead
        while len(word) - start > window:
            settled = start + self.window
            for i in self._merged(word[start : start + window]):
                end = start + len(self.token_bytes[i])
                if end > settled:
                    break
                yield i
                start = end
        yield from self._merged(word[start:] if start else word)

    def _segments(self, text: str) -> Iterator[str]:
        """Pieces of a text that can be split into words apart from each other: cut before white space."""
        start = 0
        while len(text) - start > SEGMENT_CHARS and (m := self.cut.search(text, start + SEGMENT_CHARS)):
            yield text[start : m.start() + 1]
            start = m.start() + 1
        yield text[start:] if start else text

    def split_words(self, segment: str) -> list[str]:
        try:
            segment.encode("latin-1")
        except UnicodeEncodeError:
            return self.split.findall(segment)
        return self.split_latin.findall(segment)

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """Token ids of a text, in lists of bounded length (a very long word makes a longer one)."""
        parts = [text or ""]
        if self.special_split and any(s in parts[0] for s in self.special):
            parts = self.special_split.split(parts[0])
        for part in parts:
            if part in self.special:
                yield [self.special[part]]
            elif part:
                for segment in self._segments(part):
                    yield list(chain.from_iterable(map(self.words.__getitem__, self.split_words(segment))))

    def decoder(self):
        """A state machine: takes lists of ids, gives the text that is complete so far.

        Bytes that cannot continue a character become U+FFFD. Call it with
        ``final=True`` for the last list.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.token_bytes.__getitem__
        return lambda ids, final=False: utf8.decode(b"".join(map(token, ids)), final)


@lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def read_vocabulary(path: str) -> str:
    """Text of a tokenizer file, read where the job is started and sent with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _shared(df: DataFrame, path: str):
    return df.sparkSession.sparkContext.broadcast(read_vocabulary(path))  # a vocabulary file: a few MB


def tokenize(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``token_ids`` (array of int), ``n_tokens`` and ``decoded_sha256`` (digest of the ids decoded again) of every text."""
    spec = _shared(df, path)

    def run(batches):
        codec = _codec(spec.value)
        for b in batches:
            for i in range(0, b.num_rows, 256):
                part, ids, digests = b.slice(i, 256), [], []
                for t in part.column(1):
                    own, text_hash, decode = [], hashlib.sha256(), codec.decoder()
                    for some in codec.encode(t.as_py()):
                        own.extend(some)
                        text_hash.update(decode(some).encode())
                    text_hash.update(decode([], final=True).encode())
                    ids.append(np.array(own, np.int32))
                    digests.append(text_hash.hexdigest())
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(np.diff(ends)), pa.array(digests)], names=[key, "token_ids", "n_tokens", "decoded_sha256"])

    kind = df.select(key).schema[0].dataType.simpleString()
    return df.select(key, F.col(text).cast("string").alias("text")).mapInArrow(run, f"`{key}` {kind}, token_ids array<int>, n_tokens long, decoded_sha256 string")


def decode_ids(df: DataFrame, path: str, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """``key``, ``text`` of every list of token ids; null lists give empty text."""
    spec = _shared(df, path)

    def run(batches):
        codec = _codec(spec.value)
        for b in batches:
            for i in range(0, b.num_rows, 256):
                part = b.slice(i, 256)
                texts = [codec.decoder()(x.as_py() or [], final=True) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    kind = df.select(key).schema[0].dataType.simpleString()
    return df.select(key, F.col(ids).alias("token_ids")).mapInArrow(run, f"`{key}` {kind}, text string")


def round_trip_digests(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text in one stream and keep only digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas)
    and ``decoded_sha256`` (decoded text in UTF-8). Neither the ids nor the
    decoded text of a document are ever held whole.
    """
    spec = _shared(df, path)

    def digest(codec: Codec, numbers: dict[int, str], value: str | None) -> tuple[int, str, str]:
        n, ids_hash, text_hash, decode = 0, hashlib.sha256(), hashlib.sha256(), codec.decoder()
        for ids in codec.encode(value):
            ids_hash.update((("," if n else "") + ",".join(map(numbers.__getitem__, ids))).encode())
            text_hash.update(decode(ids).encode())
            n += len(ids)
        text_hash.update(decode([], final=True).encode())
        return n, ids_hash.hexdigest(), text_hash.hexdigest()

    def run(batches):
        codec = _codec(spec.value)
        numbers = {i: str(i) for i in codec.token_bytes}
        for b in batches:
            rows = [digest(codec, numbers, t.as_py()) for t in b.column(1)]
            n, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = df.select(key).schema[0].dataType.simpleString()
    return df.select(key, F.col(text).cast("string").alias("text")).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
