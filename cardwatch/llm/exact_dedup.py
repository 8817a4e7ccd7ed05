"""Exact duplicates of new documents, within their batch and against a snapshot.

A snapshot is the documents that are already there. Its distinct SHA-256
digests are kept in buckets, each with a static binary-fuse filter of one byte
a digest. New documents are first grouped among themselves; the filters then
screen their digests, and only what passes is looked up in the exact buckets.
Wherever two or more texts share a digest, their bytes are compared as well.

The document with the largest id stays. Null texts count as empty and equal
empty ones. Rows that repeat id and text are kept or dropped together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .textbytes import mix

BUCKET_DIGESTS = 200_000  # digests in a bucket, on average
ARITY = 3


class FuseFilter:
    """A static set of 64-bit keys that answers "maybe" to 1 in 256 others and never "no" to its own.

    Every key has a slot in three neighbouring segments of a byte array, and the
    exclusive or of the three bytes is its fingerprint.
    """

    def __init__(self, seed: int, segment_bits: int, slots: np.ndarray):
        self.seed, self.segment_bits, self.slots = seed, segment_bits, slots

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment_bits: int, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints and the three slots of every key."""
        h = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
        starts = (n_slots >> segment_bits) - ARITY + 1
        segment = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
        within = mix(h)
        mask = np.uint64((1 << segment_bits) - 1)
        slots = [((segment + np.uint64(k)) << np.uint64(segment_bits)) | (within >> np.uint64(20 * k) & mask) for k in range(ARITY)]
        return (h & np.uint64(255)).astype(np.uint8), np.stack(slots).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel off keys that have a slot to themselves, round by round, then fill the slots in reverse."""
        keys = np.unique(keys)
        n = max(2, len(keys))
        segment_bits = min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        n_slots = (max(1, math.ceil(room / (1 << segment_bits))) + ARITY - 1) << segment_bits
        for seed in range(1000):
            marks, places = cls._places(keys, seed, segment_bits, n_slots)
            count = np.bincount(places.ravel(), minlength=n_slots)
            owner = np.zeros(n_slots, np.int64)  # exclusive or of the numbers of the keys in a slot
            np.bitwise_xor.at(owner, places, np.arange(len(keys)))
            rounds, left, alone = [], len(keys), np.flatnonzero(count == 1)
            while len(alone):
                who, first = np.unique(owner[alone], return_index=True)
                rounds.append((who, alone[first]))
                left -= len(who)
                touched = places[:, who]
                np.subtract.at(count, touched, 1)
                np.bitwise_xor.at(owner, touched, who)
                touched = np.unique(touched)
                alone = touched[count[touched] == 1]
            if not left:
                slots = np.zeros(n_slots, np.uint8)
                for who, own in reversed(rounds):
                    slots[own] = 0
                    slots[own] = marks[who] ^ np.bitwise_xor.reduce(slots[places[:, who]], axis=0)
                return cls(seed, segment_bits, slots)
        raise ValueError("no seed places these keys")

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        marks, places = self._places(keys, self.seed, self.segment_bits, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == marks


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 8 bytes of hexadecimal digests."""
    return np.array([int(d[:16], 16) for d in digests.to_pylist()], np.uint64)


def text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _bucket(digest: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def _groups(digests: DataFrame) -> DataFrame:
    """One row per digest: largest id and number of rows."""
    return digests.groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))


class Snapshot:
    """The distinct digests of documents that are already there, in buckets with a filter each."""

    def __init__(self, digests: DataFrame):
        self.groups = cut_lineage(_groups(digests))
        self.buckets = self.groups.count() // BUCKET_DIGESTS + 1

        def build(rows: pa.Table) -> pa.Table:
            f = FuseFilter.build(_keys(rows["digest"]))
            return pa.table({"bucket": rows["bucket"][:1], "seed": pa.array([f.seed], pa.int32()), "segment_bits": pa.array([f.segment_bits], pa.int32()), "slots": pa.array([f.slots.tobytes()], pa.binary())})

        keyed = self.groups.select("digest", _bucket("digest", self.buckets).alias("bucket"))
        self.filters = cut_lineage(keyed.groupBy("bucket").applyInArrow(build, "bucket int, seed int, segment_bits int, slots binary"))

    def screen(self, digests: DataFrame) -> DataFrame:
        """The digests that the snapshot may contain: all that it does, and about one in 256 of the others."""

        def run(rows: pa.Table, filters: pa.Table) -> pa.Table:
            if not rows.num_rows or not filters.num_rows:
                return rows.select(["digest"]).slice(0, 0)
            f = filters.to_pylist()[0]
            found = FuseFilter(f["seed"], f["segment_bits"], np.frombuffer(f["slots"], np.uint8)).may_contain(_keys(rows["digest"]))
            return rows.select(["digest"]).filter(pa.array(found))

        keyed = digests.select("digest", _bucket("digest", self.buckets).alias("bucket"))
        return keyed.groupBy("bucket").cogroup(self.filters.groupBy("bucket")).applyInArrow(run, "digest string")


def duplicates(existing: DataFrame, new: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every existing and new document.

    ``key`` is an integer. Fails if two different texts should ever share a SHA-256 digest.
    """
    old, new = (d.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")) for d in (existing, new))
    digest = text_digest(F.col("text")).alias("digest")
    marked = cut_lineage(old.select("id", digest, F.lit(False).alias("new")).union(new.select("id", digest, F.lit(True).alias("new"))))
    snapshot = Snapshot(marked.where("NOT new"))
    batch = cut_lineage(_groups(marked.where("new")))
    known = snapshot.groups.join(snapshot.screen(batch), "digest", "left_semi")
    # groups of the snapshot and the batch, with those of the snapshot counted into the batch's where they meet
    merged = batch.union(known).groupBy("digest").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    groups = cut_lineage(merged.union(snapshot.groups.join(known, "digest", "left_anti")))

    shared = marked.join(groups.where("n > 1"), "digest", "left_semi").select("id").distinct()
    texts = old.union(new).join(shared, "id", "left_semi")
    differ = texts.groupBy(digest).agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b")
    if differ.count():
        raise ValueError("different texts share a SHA-256 digest")
    return marked.join(groups, "digest").select(
        F.col("id").alias(key), F.col("last").alias("keep_id"), F.col("n").alias("group_size"), F.col("id").eqNullSafe(F.col("last")).alias("kept"), F.col("digest").alias("text_sha256")
    )
