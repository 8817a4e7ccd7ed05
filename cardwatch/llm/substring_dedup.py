"""Remove passages that an earlier document already has.

A window is a fixed number of consecutive words of one document. Every word
covered by a window whose words also start somewhere in a document with a
smaller id is removed; windows are judged on the input.

How it runs: documents are dealt into blocks by id. Each block counts its
windows in a count-min sketch, of which it sends only the cells that it uses.
The sketches are merged, cell range by cell range, and tell each block which of
its windows may occur more than once: collisions can only add windows, never
lose one. Only those windows are then grouped by a 96-bit hash of their words
to find the smallest document of each. Replies are one bit per cell or window,
in the order in which the block sent them, so no table of repeated windows is
ever broadcast or gathered. The blocks themselves are shuffled once and read
three times.

Null and blank texts have no words and come back empty. Rows without an id
count as later than all others. Rows that repeat an id are one document for
the comparison: they do not remove each other's words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import WORD_BASE, Texts, slices

BLOCK_BYTES = 16 << 20  # text that one task handles together
CELLS_PER_WINDOW = 4
SKETCH_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # a multiplier for each row of the sketch
CHECK_BASE = 0xA0761D6478BD642F  # of the second window hash
LAST_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Layout:
    """Sizes shared by all tasks: window length in words, bits of a cell number, leading bits that name its shard."""

    window: int
    cell_bits: int
    shard_bits: int


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, each with its lowest bytes first, then the next ones."""
    planes = b"".join(a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(blob: bytes, *kinds: type) -> list[np.ndarray]:
    size = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b"", np.uint8)
    widths = [np.dtype(k).itemsize for k in kinds]
    n, out, at = size // sum(widths), [], 0
    for kind, w in zip(kinds, widths):
        out.append(np.ascontiguousarray(planes[at : at + n * w].reshape(w, n).T).view(kind).reshape(n))
        at += n * w
    return out


def _in_order(docs: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a block, always in the same order."""
    docs = docs.take(pc.sort_indices(docs, sort_keys=[("id", "ascending"), ("text", "ascending")]))
    ids = pc.fill_null(docs["id"], LAST_ID).to_numpy()
    return ids, docs["text"].cast(pa.large_string()).combine_chunks()


def _windows(texts: pa.Array, size: int, second: bool):
    """Hashes of all windows of a block, the row each belongs to, and second hashes if wanted."""
    found = []
    for row, _, part in slices(texts):
        words = part.word_hashes()
        at, h = part.windows(words, size)
        rows = (row + np.searchsorted(part.first, at, "right") - 1).astype(np.int32)
        found.append((h, rows, part.windows(words, size, CHECK_BASE)[1].astype(np.uint32)) if second else (h, rows))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, k) for k in (np.uint64, np.int32, np.uint32)[: 2 + second]]


def _cells(hashes: np.ndarray, row: int, layout: Layout) -> np.ndarray:
    return (hashes * np.uint64(SKETCH_ROWS[row])) >> np.uint64(64 - layout.cell_bits)


def _by_shard(values: np.ndarray, bits: int, shard_bits: int) -> list[tuple[int, int, int]]:
    """(shard, start, end) of sorted values by their leading bits."""
    edges = np.searchsorted(values, np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(bits - shard_bits))
    return [(s, a, b) for s, (a, b) in enumerate(zip(edges, [*edges[1:], len(values)])) if a < b]


def _sketch(layout: Layout):
    """A block's part of the sketch: the cells it uses and which of them it uses twice or more."""

    def run(docs: pa.Table) -> pa.Table:
        block = docs["block"][0].as_py()
        (hashes, _), out = _windows(_in_order(docs)[1], layout.window, False), []
        for r in range(len(SKETCH_ROWS)):
            cells = np.sort(_cells(hashes, r, layout))
            new = np.flatnonzero(np.diff(cells, prepend=np.uint64(1 << 63)))
            twice = np.diff(new, append=len(cells)) > 1
            cells = cells[new]
            for s, a, b in _by_shard(cells, layout.cell_bits, layout.shard_bits):
                steps = np.diff(cells[a:b], prepend=np.uint64(s << (layout.cell_bits - layout.shard_bits))).astype(np.uint32)
                out.append((s, r, block, _pack(steps), np.packbits(twice[a:b]).tobytes()))
        return _table(out, "shard int, row int, block int, cells binary, twice binary")

    return run


def _merge_sketches(layout: Layout):
    """Add up one range of cells over all blocks; tell each block which of its cells hold two windows or more."""

    def run(parts: pa.Table) -> pa.Table:
        counts, sent = np.zeros(1 << (layout.cell_bits - layout.shard_bits), np.uint8), []
        for blob, twice in zip(parts["cells"], parts["twice"]):
            cells = np.cumsum(_unpack(blob.as_py(), np.uint32)[0], dtype=np.int64)
            more = np.unpackbits(np.frombuffer(twice.as_py(), np.uint8), count=len(cells))
            counts[cells] = np.minimum(counts[cells] + 1 + more, 2)
        for blob in parts["cells"]:
            cells = np.cumsum(_unpack(blob.as_py(), np.uint32)[0], dtype=np.int64)
            sent.append(np.packbits(counts[cells] > 1).tobytes())
        columns = {c: parts[c] for c in ("block", "shard", "row")}
        return pa.table(columns | {"bits": pa.array(sent, pa.binary())}).select(["block", "shard", "row", "bits"])

    return run


def _candidates(layout: Layout):
    """The windows of a block that the merged sketch estimates at two or more, with their first document here."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _table([], "shard int, block int, windows binary, chosen binary")
        block, (ids, texts) = docs["block"][0].as_py(), _in_order(docs)
        hashes, rows, check = _windows(texts, layout.window, True)
        bits = {(r["row"], r["shard"]): r["bits"] for r in replies.to_pylist()}
        chosen = np.ones(len(hashes), bool)
        for r in range(len(SKETCH_ROWS)):
            own = _cells(hashes, r, layout)
            order = np.argsort(own)
            new = np.diff(own[order], prepend=np.uint64(1 << 63)) != 0
            cells = own[order][new]
            repeated = [np.unpackbits(np.frombuffer(bits[r, s], np.uint8), count=b - a) for s, a, b in _by_shard(cells, layout.cell_bits, layout.shard_bits)]
            if repeated:
                chosen[order] &= np.concatenate(repeated).astype(bool)[np.cumsum(new) - 1]
        first = _first_documents(hashes[chosen], check[chosen], ids[rows[chosen]])
        out = [(s, block, _pack(*(x[a:b] for x in first)), None) for s, a, b in _by_shard(first[0], 64, layout.shard_bits)]
        if len(hashes):
            out.append((block % (1 << layout.shard_bits), block, None, np.packbits(chosen).tobytes()))
        return _table(out, "shard int, block int, windows binary, chosen binary")

    return run


def _first_documents(hashes: np.ndarray, check: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Distinct windows in order, with the smallest id of each."""
    order = np.lexsort((ids, check, hashes))
    hashes, check, ids = hashes[order], check[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1])
    return [hashes[new], check[new], ids[new]]


def _earlier_elsewhere(parts: pa.Table) -> pa.Table:
    """For each block's windows: does a document of another block with a smaller id have it?"""
    out, sent = [], []
    for part in parts.to_pylist():
        if part["windows"] is None:
            out.append((part["block"], -1, part["chosen"]))
        else:
            sent.append((part["block"], part["shard"], _unpack(part["windows"], np.uint64, np.uint32, np.int64)))
    if sent:
        hashes, check, ids = (np.concatenate([x[2][k] for x in sent]) for k in range(3))
        order = np.lexsort((ids, check, hashes))
        h, c = hashes[order], check[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
        smallest = np.empty(len(h), np.int64)
        smallest[order] = ids[order][new][np.cumsum(new) - 1]
        earlier, at = smallest < ids, 0
        for block, shard, (own, _, _) in sent:
            out.append((block, shard, np.packbits(earlier[at : at + len(own)]).tobytes()))
            at += len(own)
    return _table(out, "block int, shard int, bits binary")


def _removal(layout: Layout):
    """Drop the covered words of a block's documents."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _table([], "id long, n_words long, n_removed long, kept_text string")
        (ids, texts), bits = _in_order(docs), {r["shard"]: np.frombuffer(r["bits"], np.uint8) for r in replies.to_pylist()}
        hashes, rows, check = _windows(texts, layout.window, True)
        gone = np.zeros(len(hashes), bool)
        if len(hashes):
            chosen = np.flatnonzero(np.unpackbits(bits[-1], count=len(hashes)))
            hashes, check, own = hashes[chosen], check[chosen], ids[rows[chosen]]
            first = _first_documents(hashes, check, own)
            elsewhere = [np.unpackbits(bits[s], count=b - a) for s, a, b in _by_shard(first[0], 64, layout.shard_bits)]
            if elsewhere:
                order = np.lexsort((own, check, hashes))
                h, c = hashes[order], check[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
                group = np.cumsum(new) - 1
                gone[chosen[order]] = np.concatenate(elsewhere).astype(bool)[group] | (first[2][group] < own[order])
        out, at = [], 0
        for _, _, part in slices(texts):
            starts = _window_starts(part, layout.window)
            out.append(_without(part, starts[gone[at : at + len(starts)]], layout.window))
            at += len(starts)
        n_words, n_removed, kept = zip(*out)
        sorted_ids = docs["id"].take(pc.sort_indices(docs["id"]))
        return pa.table({"id": sorted_ids, "n_words": np.concatenate(n_words), "n_removed": np.concatenate(n_removed), "kept_text": pa.array([t for x in kept for t in x], pa.string())})

    return run


def _window_starts(part: Texts, size: int) -> np.ndarray:
    at = np.arange(len(part.starts))
    return at[np.repeat(part.first[1:], part.n_words) - at >= size]


def _without(part: Texts, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words, removed words and remaining text (words joined by one space) of each document."""
    n = len(part.starts)
    depth = np.zeros(n + 1, np.int64)
    depth[windows] += 1
    depth[windows + size] -= 1
    kept = np.cumsum(depth)[:n] == 0
    before = np.concatenate(([0], np.cumsum(kept)))
    n_kept = before[part.first[1:]] - before[part.first[:-1]]
    later = kept & (before[:-1] > np.repeat(before[part.first[:-1]], part.n_words))  # not the first kept word of its text
    edge = np.zeros(len(part.data) + 1, np.int8)
    edge[part.starts[kept]] += 1
    np.subtract.at(edge, part.ends[kept], 1)
    take = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data, spaces = part.data.copy(), part.starts[later] - 1
    take[spaces], data[spaces] = True, 32
    ends = np.concatenate(([0], np.cumsum(part.count(take))))
    data = data[take].tobytes()
    return part.n_words, part.n_words - n_kept, [data[a:b].decode() for a, b in zip(ends, ends[1:])]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [pa.field(*(f(x) for f, x in zip((str, kinds.get), c.split(" ")))) for c in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by one space) of every document.

    ``key`` is an integer. ``block_bytes`` bounds the text that a task holds at
    once; a longer document is a block's only large one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # one number
    n_blocks = max(size // block_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard_bits = max(1, (n_blocks - 1).bit_length() - 1)
    # about six bytes to a word; another average only changes how often cells collide
    layout = Layout(window, min(60, max(shard_bits + 10, (CELLS_PER_WINDOW * size // 6).bit_length())), shard_bits)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    blocks = docs.groupBy("block")
    sketches = blocks.applyInArrow(_sketch(layout), "shard int, row int, block int, cells binary, twice binary")
    replies = sketches.groupBy("shard", "row").applyInArrow(_merge_sketches(layout), "block int, shard int, row int, bits binary")
    windows = blocks.cogroup(replies.groupBy("block")).applyInArrow(_candidates(layout), "shard int, block int, windows binary, chosen binary")
    earlier = windows.groupBy("shard").applyInArrow(_earlier_elsewhere, "block int, shard int, bits binary")
    kept = blocks.cogroup(earlier.groupBy("block")).applyInArrow(_removal(layout), "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", key)
