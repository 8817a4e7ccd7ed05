"""Whole texts as sequences of distinct chunks, so that costly work is done once for each chunk.

A chunk is a word with the spaces before it, or several where a cut between
them might change their tokens. Tokenizers that never join a space to what
stands before it give a text the tokens of its chunks, one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # texts are handled together up to this size; a longer one alone
KEPT_CHUNKS = 300_000  # of each worker
KEPT_BYTES = 64  # longer chunks are not worth keeping


class Chunks:
    """Some texts: ``first`` chunk of each and the number of chunks at the end, ``codes`` of all chunks, ``distinct`` chunks by code."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        # A cut stands before a space that follows a printable ASCII character or a two-byte letter: neither is white space.
        spaces = np.flatnonzero(data == 32)
        one, two = data[spaces - 1], data[spaces - 2]
        plain = (one > 0x20) & (one < 0x7F) | (one >= 0x80) & (two >= 0xC3) & (two <= 0xDF)
        begins = np.zeros(len(data) + 1, bool)
        begins[spaces[plain]] = True
        begins[ends] = True
        starts = np.flatnonzero(begins)
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        self.first, self.codes, self.distinct = np.searchsorted(starts, ends), found.indices.to_numpy(), found.dictionary.to_pylist()

    def __len__(self) -> int:
        return len(self.first) - 1


def chunked(column: pa.Array) -> Iterator[tuple[int, int, Chunks]]:
    """Consecutive rows of a text column as :class:`Chunks`: first row, row after, chunks. Null: none."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = min(len(column), max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1))
        yield row, end, Chunks(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Known(dict):
    """What ``work`` makes of each chunk; remembers short ones, up to a bound, and then only those of the latest texts."""

    def __init__(self, work: Callable[[list[bytes]], list]):
        super().__init__()
        self.work = work

    def of(self, chunks: list[bytes]) -> list:
        new = [c for c in chunks if c not in self]
        made = dict(zip(new, self.work(new)))
        found = [made[c] if c in made else self[c] for c in chunks]
        if len(self) + len(new) > KEPT_CHUNKS:
            self.clear()
            if len(chunks) <= KEPT_CHUNKS:
                made = dict(zip(chunks, found))
        if len(made) <= KEPT_CHUNKS:
            self.update((c, x) for c, x in made.items() if len(c) <= KEPT_BYTES)
        return found


def running(values: np.ndarray) -> np.ndarray:
    """0 and the sums up to each value."""
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
