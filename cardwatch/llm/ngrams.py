"""Hashed character n-gram counts of whole texts, a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1 << 20  # texts are handled together up to this size; a longer one alone
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def profiles(column: pa.Array, bits: int, letters_only: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For consecutive rows of a text column: first row, counts (rows x 2**bits) of 2- and 3-grams, has-a-letter flags.

    Text is lower-cased; with ``letters_only`` every other character counts as a space. Null: no n-grams.
    """
    texts, row = [], 0
    size = 0
    for i in range(len(column) + 1):
        text = (column[i].as_py() or "").lower() if i < len(column) else ""
        if texts and (i == len(column) or size + len(text) > SLICE_CHARS or len(texts) == 1024):
            yield row, *_count(texts, bits, letters_only)
            texts, size, row = [], 0, i
        if i < len(column):
            texts.append(text)
            size += len(text)


def _count(texts: list[str], bits: int, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    letter = _letters()[codes]
    so_far = np.concatenate(([0], np.cumsum(letter)))
    with_letter = np.diff(so_far[np.concatenate(([0], ends))]) > 0
    if letters_only:
        codes = np.where(letter, codes, np.uint32(32))
    a, b, c = (codes * np.uint32(f) for f in FACTORS)
    shift = np.uint32(32 - bits)
    two = a[:-1] + b[1:]
    three = (two[:-1] + c[2:]) * np.uint32(FACTORS[0]) >> shift
    two = two * np.uint32(FACTORS[0]) >> shift
    counts, start = np.zeros((len(texts), 1 << bits), np.float32), 0
    for i, end in enumerate(ends):
        if end - start >= 2:
            counts[i] = np.bincount(two[start : end - 1], minlength=1 << bits)
            counts[i] += np.bincount(three[start : max(start, end - 2)], minlength=1 << bits)
        start = end
    return counts, with_letter
