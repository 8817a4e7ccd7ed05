"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

How a corpus is written: the texts are dealt out in the order of their ids,
tokenized once and stored as blocks of plain ids. Counting each id over all blocks
gives a length-limited Huffman code, of which only the code lengths are stored, since
canonical codes follow from them. Then every block is packed by itself. A block
holds whole documents and can be read alone: it has the bit offset of
every ``STEP``-th token, from which a reader decodes all stretches side by side
with one table lookup a token.

A folder has two parquet tables: ``code`` (id, length) and ``blocks``, with a folder
for each ``part`` of the documents' order; within one, ``first`` orders the blocks.
They go through Spark's own writers, so a lost executor costs its tasks only, and any
store that Spark reaches will do.

Null texts count as empty: they hold just the end token. Rows without an id come
first; rows that share an id are ordered by a hash of their texts. An empty table
gives an empty folder that can be read. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import read_vocabulary
from .chunks import running
from .tables import stored
from .wordtokens import word_tokens

MAX_BITS = 18  # of a code; at most 25, so that a code and its offset in a byte fit in 32 bits
STEP = 256  # tokens between two checkpoints
BLOCK_TOKENS = 1 << 20  # a longer document has a block to itself


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code: the shortest total for these counts with no code over ``limit`` (package-merge). No count, no code."""
    used = np.flatnonzero(counts)
    lengths, n = np.zeros(len(counts), np.int64), len(used)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    if n < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves, packages, levels = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate((leaves, packages))
        order = np.argsort(items, kind="stable")
        levels.append(order < n)
        pairs = items[order][: len(items) // 2 * 2]
        packages = pairs[::2] + pairs[1::2]
    take = 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """Canonical code of given lengths: shorter codes first, equal ones in the order of the ids."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        self.lengths, self.bits = lengths, int(lengths.max(initial=1))
        sizes = 1 << (self.bits - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = running(sizes)[:-1] >> (self.bits - lengths[order])
        #: what the next ``bits`` bits begin with: an id, and in the low byte its code's length
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[: sizes.sum()] = np.repeat(order.astype(np.uint32) << np.uint32(8) | lengths[order].astype(np.uint32), sizes)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offset of every STEP-th token, and the bits."""
        lengths = self.lengths[ids]
        if len(ids) and not lengths.all():
            raise ValueError("an id has no code")
        at = running(lengths)
        start, word = at[:-1], at[:-1] >> 5
        value = self.codes[ids] << (64 - (start & 31) - lengths).astype(np.uint64)
        # Bits of different tokens never meet, so adding them joins them; sums below 2**32 are exact as floats.
        words = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), (at[-1] >> 5) + 2)
        words += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), len(words))
        return start[::STEP], words.astype(">u4").tobytes()[: (at[-1] + 7) // 8]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        data = np.frombuffer(bits + bytes(STEP * self.bits // 8 + 8), np.uint8).astype(np.uint32)
        word = data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]
        at, out, last = checkpoints.astype(np.int64), np.empty((STEP, len(checkpoints)), np.uint32), len(word) - 1
        for k in range(min(STEP, n)):
            found = self.table[word[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.bits)]
            out[k] = found >> np.uint32(8)
            at += found & np.uint32(255)
        return out.T.ravel()[:n]


BLOCK_COLUMNS = "part int, first long, n_tokens long, doc_tokens array<int>"


def _tokenize(spec, end_id: int, width: str):
    """Documents in order -> blocks of their plain ids; ``first`` is the number of ids before a block in its part."""

    def run(batches):
        words, end = word_tokens(spec.value), np.uint32(end_id).tobytes()
        part, first, keys, held = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            ids, sizes = np.frombuffer(b"".join(held), np.uint32), np.array([len(x) // 4 for x in held], np.int32)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.concat_arrays(keys), pa.array(sizes))]
            values = [lists[0], pa.array([part], pa.int32()), pa.array([first]), pa.array([len(ids)]), lists[1], pa.array([ids.astype(width).tobytes()])]
            return pa.RecordBatch.from_arrays(values, names=["keys", *(c.split(" ")[0] for c in BLOCK_COLUMNS.split(", ")), "ids"])

        size = 0
        for b in batches:
            for i, text in enumerate(b.column(1)):
                ids = words.ids(text.as_py() or "") + end
                if held and size + len(ids) > 4 * BLOCK_TOKENS:
                    yield block()
                    first, size = first + size // 4, 0
                    keys.clear(), held.clear()
                keys.append(b.column(0).slice(i, 1))
                held.append(ids)
                size += len(ids)
        if held:
            yield block()

    return run


def _count(size: int, width: str):
    def run(batches):
        counts = np.zeros(size, np.int64)
        for b in batches:
            for ids in b.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["id", "n"])

    return run


def _encode(lengths, width: str):
    """Blocks of plain ids -> blocks of code."""

    def run(batches):
        code = Code(lengths.value)
        for b in batches:
            for i in range(b.num_rows):
                checkpoints, bits = code.encode(np.frombuffer(b.column(b.num_columns - 1)[i].as_buffer(), width))
                offsets = pa.ListArray.from_arrays(pa.array([0, len(checkpoints)], pa.int32()), pa.array(checkpoints))
                yield pa.RecordBatch.from_arrays([*b.slice(i, 1).columns[:-1], offsets, pa.array([bits])], names=[*b.schema.names[:-1], "checkpoints", "bits"])

    return run


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> None:
    """Tokenize every text, put ``end_id`` behind it and write all ids to ``folder``, in ascending order of ``key``."""
    context, spec = docs.sparkSession.sparkContext, read_vocabulary(vocabulary)
    size = max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1)
    width = "<u2" if size <= 1 << 16 else "<u4"
    order = ["key", "tie", "row"]  # ties too are dealt out, so that rows without an id do not meet in one task
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).withColumns({"tie": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    docs = docs.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")
    columns = f"keys array<{docs.schema['key'].dataType.simpleString()}>, {BLOCK_COLUMNS}"
    plain = stored(docs.mapInArrow(_tokenize(context.broadcast(spec), end_id, width), f"{columns}, ids binary"), "token_ids")  # the vocabulary file has a few MB

    counts = np.zeros(size, np.int64)
    for r in plain.select("ids").mapInArrow(_count(size, width), "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():  # at most one row for each id of the vocabulary
        counts[r.id] = r.n
    lengths = code_lengths(counts, max_bits)
    used = np.flatnonzero(lengths)
    docs.sparkSession.createDataFrame(pa.table({"id": used.astype(np.int32), "length": lengths[used].astype(np.int32)})).coalesce(1).write.parquet(f"{folder}/code")
    blocks = plain.mapInArrow(_encode(context.broadcast(lengths), width), f"{columns}, checkpoints array<long>, bits binary").sortWithinPartitions("part", "first")
    (blocks.write.partitionBy("part") if len(used) else blocks.write).parquet(f"{folder}/blocks")


def _read(spark: SparkSession, folder: str, key: str, schema: str, finish: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and what ``finish`` makes of the ids of a block and the borders between its documents."""
    blocks, context = spark.read.parquet(f"{folder}/blocks"), spark.sparkContext
    code = spark.read.parquet(f"{folder}/code").toPandas()  # at most one row for each id of the vocabulary
    lengths = np.zeros(code["id"].max() + 1 if len(code) else 1, np.int64)
    lengths[code["id"]] = code["length"]
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row for each file
    before = dict(zip((p.part for p in parts), running(np.array([p.n for p in parts], np.int64)).tolist()))
    shared = context.broadcast((lengths, before))

    def run(batches):
        code, before = Code(shared.value[0]), shared.value[1]
        for b in batches:
            for i in range(b.num_rows):
                row = {c: b.column(c)[i] for c in b.schema.names}
                sizes = row["doc_tokens"].values.to_numpy()
                ids = code.decode(row["bits"].as_py(), row["checkpoints"].values.to_numpy(), row["n_tokens"].as_py())
                borders = running(sizes)
                start = borders[:-1] + row["first"].as_py() + before[row["part"].as_py()]
                yield pa.RecordBatch.from_arrays([row["keys"].values, pa.array(start), pa.array(sizes.astype(np.int64)), finish(ids, borders)], names=[key, "start", "n_tokens", schema.split(" ")[0]])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"`{key}` {kind}, start long, n_tokens long, {schema}")


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (number of ids before it), ``n_tokens`` and ``token_ids`` of every document in a folder, end token included."""
    return _read(spark, folder, key, "token_ids array<int>", lambda ids, borders: pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids.astype(np.int32))))


def read_checksums(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """As :func:`read_tokens`, but in place of the ids their CRC-32 as little-endian 32-bit integers: ``ids_crc32``."""
    return _read(spark, folder, key, "ids_crc32 long", lambda ids, borders: pa.array([zlib.crc32(ids[a:b].astype("<u4", copy=False).data) for a, b in zip(borders, borders[1:])], pa.int64()))
