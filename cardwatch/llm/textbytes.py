"""Whole batches of texts as flat byte arrays: word positions and hashes without a loop per word.

Words are runs of bytes other than the six ASCII white space characters
(space, tab to carriage return), so a word never depends on the locale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are handled together up to this size; a longer one alone
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so they have inverses modulo 2**64


@lru_cache(maxsize=8)
def _powers(base: int, log2n: int) -> np.ndarray:
    steps = np.full(1 << log2n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    return _powers(base % (1 << 64), max(10, int(n - 1).bit_length() if n > 1 else 10))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span: a polynomial in ``base``, the same wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64, copy=False) * powers(base, len(values)), out=sums[1:])
    shift = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """Some whole texts side by side.

    ``data``: their UTF-8 bytes; ``doc_starts``: where each begins, and the end;
    ``starts``, ``ends``: byte span of every word; ``first``: for each text its
    first word, and the number of words at the end.
    """

    def __init__(self, data: np.ndarray, doc_starts: np.ndarray):
        self.data, self.doc_starts = data, doc_starts
        inside = np.ones(len(data) + 1, bool)
        inside[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
        inside[-1] = False
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[doc_starts[:-1]] = inside[doc_starts[:-1]]
        begins[-1] = False
        stops = inside[:-1] & (~inside[1:])
        last = doc_starts[1:] - 1
        last = last[last >= 0]
        stops[last] = inside[last]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, doc_starts)

    def __len__(self) -> int:
        return len(self.doc_starts) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BYTE_BASE)

    def windows(self, hashes: np.ndarray, size: int, base: int = WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` consecutive words of one text."""
        n = self.n_words
        at = np.arange(len(self.starts))
        left = np.repeat(self.first[1:], n) - at
        at = at[left >= size]
        return at, span_hashes(hashes, at, at + size, base)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.doc_starts])


def slices(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive rows of a text column as :class:`Texts` of about SLICE_BYTES: first row, row after, texts. Null: empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, end, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
