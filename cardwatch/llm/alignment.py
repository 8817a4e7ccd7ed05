"""Align the tokens that two tokenizers give the same text.

Both id lists are put against the bytes that they cover. Byte offsets where a
token of either ends cut the lists into groups, and the two tokens that end
there are linked. The offsets come from intersecting the key sets of two
dictionaries, from cumulative end to index. This is done for each distinct
chunk of text (see :mod:`.chunks`), as groups never reach over a chunk's end.

How often each pair of ids is linked in the whole corpus is counted in two
steps: each block of documents counts its own distinct pairs, and Spark adds
these up. Blocks then get back the totals of their own pairs only, so no table
of all pairs is ever sent to every task.

Null and empty texts have no tokens, and neither has a text whose tokens do not
spell it (such as one with U+2581, which the second tokenizer uses for a space).
Ids may be null or repeated, the table may be empty, other columns are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .bpe import byte_symbols, read_vocabulary
from .chunks import Known, chunked, running
from .tables import BLOCKS_PER_FILE, BlockNumbers, stored
from .wordtokens import WordTokens

BLOCK_BYTES = 4 << 20  # of text, about
SPACE = "▁"  # stands for a space in pieces


def groups_of(a_sizes: list[int], b_sizes: list[int]) -> list[tuple[int, int]]:
    """How many tokens of both lists lie before each common end, for token sizes in bytes."""
    a = {end: i for i, end in enumerate(accumulate(a_sizes), 1)}
    b = {end: i for i, end in enumerate(accumulate(b_sizes), 1)}
    return [(a[end], b[end]) for end in sorted(a.keys() & b.keys())]


class Aligner:
    """Aligns chunks that begin with a space."""

    def __init__(self, bytes_spec: str, pieces_model: bytes):
        self.a = WordTokens(bytes_spec, special=False, kept=0)  # results are kept for whole chunks
        self.b = SentencePieceProcessor(model_proto=pieces_model)
        byte_of = {s: b for b, s in byte_symbols().items()}
        self.a_bytes = {i: bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t, i in Tokenizer.from_str(bytes_spec).get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces of this model reach over a space, so texts cannot be cut at spaces")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.lone_space = self.b.encode("a ")[len(self.b.encode("a")) :]
        self.known = Known(self.align)

    def align(self, chunks: list[bytes]) -> list[tuple | None]:
        """For each chunk: tokens of both, groups, groups as text, linked ids (``a << 32 | b``, packed); None if its tokens do not spell it."""
        texts = [c.decode() for c in chunks]
        a_lists = [np.frombuffer(self.a.ids(t), np.uint32).tolist() for t in texts]
        b_lists = self.b.encode([t[1:] for t in texts], num_threads=1)  # it adds the first space itself
        return [self.one(*x) for x in zip(chunks, a_lists, b_lists)]

    def one(self, chunk: bytes, a: list[int], b: list[int]) -> tuple | None:
        b = b or self.lone_space
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_bytes) != chunk or b"".join(b_bytes) != chunk:
            return None
        text, links, i, j = [], [], 0, 0
        for i_end, j_end in groups_of([len(x) for x in a_bytes], [len(x) for x in b_bytes]):
            x, y = a[i_end - 1], b[j_end - 1]
            if i_end - i == 1 == j_end - j:  # as most groups
                text.append(f"{x}|{y}")
            else:
                text.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
            links.append(x << 32 | y)
            i, j = i_end, j_end
        return len(a), len(b), len(links), ";".join(text), struct.pack(f"={len(links)}q", *links)


@lru_cache(maxsize=1)
def _aligner(bytes_spec: str, pieces_model: bytes) -> Aligner:
    return Aligner(bytes_spec, pieces_model)


NOTHING = (0, 0, 0, "", b"")
STATS = ["n_a", "n_b", "n_groups"]


class Block:
    """Aligned documents, and the linked pairs of their distinct chunks."""

    def __init__(self):
        self.keys, self.rows, self.codes, self.chunks, self.size = [], [], [], {}, 0

    def add(self, keys: pa.Array, part, found: list[tuple | None]) -> None:
        unspelt = np.array([x is None for x in found], bool)[part.codes]
        found = [x or NOTHING for x in found]
        sums = [running(np.array([x[k] for x in found], np.int64)[part.codes])[part.first] for k in range(3)]
        bad = np.diff(running(unspelt)[part.first]) > 0
        texts = np.array([x[3] for x in found], object)[part.codes]
        own = np.array([self.chunks.setdefault(c, (len(self.chunks), x[4]))[0] for c, x in zip(part.distinct, found)], np.int64)[part.codes]
        for i, (a, b) in enumerate(zip(part.first, part.first[1:])):
            if a == b or bad[i]:
                self.rows.append((0, 0, 0, "", 0))
            else:
                self.rows.append((*(int(s[i + 1] - s[i]) for s in sums), hashlib.sha256(";".join(texts[a:b]).encode()).hexdigest(), b - a))
                self.codes.append(own[a:b])
        self.keys.append(keys)
        self.size += sum(map(len, part.distinct)) + 4 * len(part.codes)

    def batch(self, number: int) -> pa.RecordBatch:
        codes = np.concatenate(self.codes) if self.codes else np.zeros(0, np.int64)
        links = [x for _, x in self.chunks.values()]
        ends = running(np.fromiter(map(len, links), np.int64, len(links)) // 8)
        pairs, at = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
        times = np.bincount(codes, minlength=len(links))
        linked = np.bincount(at, np.repeat(times, np.diff(ends)), len(pairs)).astype(np.int64)  # exact: far below 2**53
        columns = [*map(list, zip(*self.rows))]
        lists = [pa.concat_arrays(self.keys), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3]), pa.array(columns[4], pa.int32())]
        lists += [pa.array(codes.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(pairs), pa.array(linked)]
        names = ["keys", *STATS, "groups_sha256", "n_chunks", "codes", "ends", "links", "pairs", "times"]
        return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)], names=["block", *names])


BLOCK_COLUMNS = "n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, n_chunks array<int>, codes array<int>, ends array<int>, links array<int>, pairs array<long>, times array<long>"


def _aligned(spec, model):
    def run(batches):
        aligner, numbers, block = _aligner(spec.value, model.value), BlockNumbers(), Block()
        for b in batches:
            for row, after, part in chunked(b.column(1)):
                block.add(b.column(0).slice(row, after - row), part, aligner.known.of(part.distinct))
                if block.size > BLOCK_BYTES:
                    yield block.batch(numbers())
                    block = Block()
        if block.rows:
            yield block.batch(numbers())

    return run


def _summed(key: str):
    """Put the corpus-wide counts of a block's pairs on its documents."""

    def run(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        out = []
        for b in blocks.to_batches():
            for i in range(b.num_rows):
                row = {c: b.column(c)[i].values for c in b.schema.names if c != "block"}
                codes, ends, links = (row[c].to_numpy() for c in ("codes", "ends", "links"))
                borders = running(row["n_chunks"].to_numpy())
                values = {"n_links": row["n_groups"]}
                for name in ("n_best", "count_sum"):
                    of_pair = np.zeros(ends[-1], np.int64)
                    of_pair[totals["at"].to_numpy()] = totals[name].to_numpy()
                    of_chunk = np.diff(running(of_pair[links])[ends])
                    values[name] = pa.array(np.diff(running(of_chunk[codes])[borders]))
                out.append(pa.table({key: row["keys"]} | {c: row[c] for c in STATS} | values | {"groups_sha256": row["groups_sha256"]}))
        return pa.concat_tables(out)

    return run


def align(docs: DataFrame, bytes_vocabulary: str, pieces_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a sentence-piece model (B) match on every text, a space before it.

    Returns ``key``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that are the commonest of their B id in the corpus, ties
    included), ``count_sum`` (corpus-wide count of each link's pair, added up)
    and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``, or ''.
    """
    context = docs.sparkSession.sparkContext
    with open(pieces_model, "rb") as f:
        model = context.broadcast(f.read())  # vocabulary files: a few MB
    spec = context.broadcast(read_vocabulary(bytes_vocabulary))
    value = F.col(text).cast("string")
    docs = docs.select(F.col(key).alias("key"), F.when(value != "", F.concat(F.lit(" "), value)).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    blocks = stored(docs.mapInArrow(_aligned(spec, model), f"block long, keys array<{kind}>, {BLOCK_COLUMNS}"), "alignment", BLOCKS_PER_FILE)
    totals = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    totals = stored(totals.withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))), "alignment")
    best = totals.groupBy("b").agg(F.max("n").alias("most"))
    totals = totals.join(best, "b").select("pair", F.col("n").alias("count_sum"), (F.col("n") == F.col("most")).cast("long").alias("n_best"))
    own = blocks.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("at", "pair")).join(totals, "pair").select("of_block", "at", "n_best", "count_sum")
    schema = f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.drop("pairs", "times").groupBy("block").cogroup(own.groupBy("of_block")).applyInArrow(_summed(key), schema)
