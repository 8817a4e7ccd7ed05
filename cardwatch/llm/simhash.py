"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has a bit set where more than half of the hashes of the text's
word shingles have it set. Equal fingerprints are merged first. Two
fingerprints within ``radius`` bits agree in at least two of ``radius + 2``
blocks of bits, so every pair of blocks sorts them into buckets that miss no
link. Within a bucket, bits are stored as vertical planes: one operation on a
64-bit word updates the distance of a fingerprint to 64 others, carry-save
counters hold the distances, and words in which all 64 exceed the radius are
abandoned. A crowded bucket is cut into tiles that are compared pair by pair in
separate tasks. Only links that join something new leave a task.

Null, empty and blank texts have the fingerprint zero and are linked like any
other. A text with fewer words than a shingle is one shingle. Rows without an
id get a fingerprint but never name a component, unless no row of it has an id.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .components import components

SEED = 42
TILE = 2048  # fingerprints of a crowded bucket that one task compares with as many others
ROWS_AT_ONCE = 1 << 15
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, size: int) -> int:
    """SimHash of a text's shingles of ``size`` words, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data, ends = b" ".join(words), list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[: max(0, len(words) - size)])]
    spans = map(data.__getitem__, map(slice, starts, ends[min(size, len(words)) - 1 :]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, spans, repeat(SEED)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), ROWS_AT_ONCE):
        counts += np.unpackbits(hashes[i : i + ROWS_AT_ONCE].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (64 bits as a signed long) of every document."""

    def run(batches):
        for b in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    return docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias("text")).mapInArrow(run, f"`{key}` long, fingerprint long")


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows of bits: row b has bit b of every value, 64 values to a word."""
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _exceed(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the pairs whose counter is above the radius."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def close_pairs(values: np.ndarray, ends: np.ndarray, radius: int):
    """Yield arrays (i, j), i < j < ends[i], of values at most ``radius`` bits apart.

    ``values`` lie bucket by bucket; ``ends[i]`` is the end of i's bucket.
    """
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    planes, rows = _planes(padded), np.arange(len(values))
    for step in range(len(planes[0])):
        rows = rows[ends[rows] > 64 * (rows // 64 + step)]
        if not len(rows):
            return
        word = rows // 64 + step
        low, high = np.clip(rows + 1 - 64 * word, 0, 64), np.clip(ends[rows] - 64 * word, 0, 64)
        up_to = lambda n: np.where(n == 64, ALL, (np.uint64(1) << (n % 64).astype(np.uint64)) - np.uint64(1))
        over = ~(up_to(high) & ~up_to(low))
        i, counters = rows, [np.zeros(len(rows), np.uint64) for _ in range(radius.bit_length())]
        for b in range(64):
            if b % 8 == 0:
                alive = np.flatnonzero((over | _exceed(counters, radius)) != ALL)
                if not len(alive):
                    break
                if len(alive) < len(i):
                    i, word, over, counters = i[alive], word[alive], over[alive], [c[alive] for c in counters]
            carry = planes[b][word] ^ ((values[i] >> np.uint64(b) & np.uint64(1)) * ALL)
            for c in counters:
                c ^= carry
                carry &= ~c
            over |= carry
        else:
            near = ~(over | _exceed(counters, radius))
            hit = np.flatnonzero(near)
            at, bit = np.nonzero(np.unpackbits(near[hit].view(np.uint8), bitorder="little").reshape(-1, 64))
            yield i[hit[at]], 64 * word[hit[at]] + bit


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows the same, smallest label."""
    while True:
        a, b = label[i], label[j]
        new = a != b
        if not new.any():
            return
        i, j, a, b = i[new], j[new], a[new], b[new]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _bucket_links(radius: int):
    """Links within the buckets of a partition that is sorted by bucket."""

    def links(values: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.append(buckets[1:] != buckets[:-1], True))
        ends = np.repeat(new + 1, np.diff(new, prepend=-1))
        label = np.arange(len(values))
        for i, j in close_pairs(values, ends, radius):
            _join(label, i, j)
        linked = np.flatnonzero(label != np.arange(len(values)))
        return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[label[linked]].view(np.int64))], names=["a", "b"])

    def run(batches):
        values, buckets = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            values = np.concatenate((values, batch.column(0).to_numpy().view(np.uint64)))
            buckets = np.concatenate((buckets, batch.column(1).to_numpy()))
            last = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if last >= ROWS_AT_ONCE // 2:  # all but the last bucket, which may go on
                yield links(values[:last], buckets[:last])
                values, buckets = values[last:], buckets[last:]
        if len(values):
            yield links(values, buckets)

    return run


def _bucket_keys(radius: int) -> list:
    """For each pair of bit blocks, an expression for the bits of both."""
    n = radius + 2
    edges = [64 * k // n for k in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [F.xxhash64(F.lit(k), F.col("a").bitwiseAND(F.lit(signed(x | y)))) for k, (x, y) in enumerate(combinations(masks, 2))]


def links(values: DataFrame, radius: int) -> DataFrame:
    """``values`` (a: distinct fingerprints) -> links (a, b) that connect all within ``radius`` bits."""
    keyed = values.select("a", F.explode(F.array(*_bucket_keys(radius))).alias("bucket"))
    shared = keyed.groupBy("bucket").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("a"), tiles).cast("int")
    keyed = (
        keyed.join(shared, "bucket")
        .select("a", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
        .select("a", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links reach, of every document."""
    if not 1 <= radius <= 30:
        raise ValueError("radius must lie between 1 and 30 bits")
    marked = cut_lineage(fingerprints(docs, shingle, key, text))
    groups = marked.groupBy(F.col("fingerprint").alias("a")).agg(F.min(key).alias("first"))
    roots = components(links(groups.select("a"), radius))
    rooted = groups.join(roots, "a", "left").select("a", "first", F.coalesce("b", "a").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(F.col("a").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
