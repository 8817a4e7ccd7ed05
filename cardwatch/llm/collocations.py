"""Mine word pairs and longer phrases that occur together more often than their parts suggest.

Words get numbers by how frequent they are in the corpus. Neighbours are then
pairs of numbers, and the plane of all pairs is cut into square tiles. A block of
documents counts a tile that it hits often in a dense array, addressed directly
by the pair; the pairs of all other tiles are sorted and counted as coordinates.
Spark adds up what the blocks found. Each block then numbers its frequent pairs by
frequency in their turn and pairs them with the word behind them, which gives
phrases of three words, and so on.

A phrase can only be frequent if all its parts are, so words and pairs below the
wanted count are left out of later steps without changing any result. Blocks
get back the numbers of their own words, and which of their own pairs are frequent,
only: no task or driver holds a whole vocabulary.

Null texts are empty and null groups count as ``und``. Repeated rows count each
time. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .chunks import running
from .tables import BLOCKS_PER_FILE, BlockNumbers, numbered, stored

BLOCK_BYTES = 4 << 20  # of text
HELD_BYTES = 4 * BLOCK_BYTES  # of text that waits for its group's block to fill, in one task
TILE_BITS = 10  # a tile has 2**10 x 2**10 pairs
DENSE = 16  # a tile is counted densely if it is hit at least once for every so many of its cells
ID_BITS = 31  # of a word's or phrase's number

WORD_BREAKS, PIECE_BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"


def words_of(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Codes of all words of some texts (-1 between two pieces), and the distinct words by code."""
    kinds, lower = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    kinds[list(WORD_BREAKS)], kinds[list(PIECE_BREAKS)] = 1, 2
    lower[65:91] += 32
    kind = kinds[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]  # by position, the end too
    split = borders[(borders > 0) & (borders < len(data))]
    split = split[inside[split] & inside[split + 1]]  # a text that begins where the last one ends with a word
    starts[split] = ends[split] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(running(ends - starts)), pa.py_buffer(lower[data[inside[1:-1]]])]).dictionary_encode()
    breaks = running(kind == 2)[starts] + np.searchsorted(borders, starts, "right")
    new_piece = np.flatnonzero(np.diff(breaks)) + 1
    return np.insert(found.indices.to_numpy().astype(np.int64), new_piece, -1), found.dictionary.cast(pa.large_string())


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs: dense counts in busy tiles, sorted coordinates elsewhere."""
    tile = (left >> TILE_BITS) << ID_BITS | right >> TILE_BITS
    tiles, of, hits = np.unique(tile, return_inverse=True, return_counts=True)
    found, rest = [], np.ones(len(left), bool)
    for t in np.flatnonzero(hits >= (1 << 2 * TILE_BITS) // DENSE):  # their number is bounded by the block's size
        own = of == t
        rest &= ~own
        low = (1 << TILE_BITS) - 1
        counts = np.bincount((left[own] & low) << TILE_BITS | right[own] & low)
        cells = np.flatnonzero(counts)
        base_left, base_right = tiles[t] >> ID_BITS << TILE_BITS, (tiles[t] & (1 << ID_BITS) - 1) << TILE_BITS
        found.append((base_left + (cells >> TILE_BITS), base_right + (cells & low), counts[cells]))
    pairs, counts = np.unique(left[rest] << ID_BITS | right[rest], return_counts=True)
    found.append((pairs >> ID_BITS, pairs & (1 << ID_BITS) - 1, counts))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def _read_blocks(docs):
    """Texts -> blocks of one group's words, with each block's own numbers for its distinct words."""
    numbers, held, sizes = BlockNumbers(), {}, {}

    def block(group):
        texts = pa.concat_arrays(held.pop(group))
        sizes.pop(group)
        _, borders, data = texts.buffers()
        borders = np.frombuffer(borders, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[borders[0] : borders[-1]] if borders[-1] > borders[0] else np.zeros(0, np.uint8)
        codes, words = words_of(data, borders - borders[0])
        counts = np.bincount(codes[codes >= 0], minlength=len(words))
        lists = [pa.array(codes.astype(np.int32)), words.cast(pa.string()), pa.array(counts)]
        return pa.RecordBatch.from_arrays([pa.array([numbers()]), pa.array([group]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)], names=["block", "lang", "codes", "words", "counts"])

    for b in docs:
        codes = b.column(0).dictionary_encode()
        for c, group in enumerate(codes.dictionary.to_pylist()):
            texts = b.column(1).filter(pa.compute.equal(codes.indices, c)).cast(pa.large_string())
            for at in range(0, len(texts), 1024):
                part = texts.slice(at, 1024)
                held.setdefault(group, []).append(part)
                sizes[group] = sizes.get(group, 0) + (pa.compute.sum(pa.compute.binary_length(part)).as_py() or 0)
                if sizes[group] > BLOCK_BYTES:
                    yield block(group)
                elif sum(sizes.values()) > HELD_BYTES:
                    yield block(max(sizes, key=sizes.get))
    for group in list(held):
        yield block(group)


def _parts(size: int) -> list[str]:
    """Columns with the numbers of a phrase's words."""
    return [f"w{i}" for i in range(1, size + 1)]


def _step_schema(size: int) -> str:
    return ", ".join(["block long", *(f"{c} array<int>" for c in ("phrases", "words", "lefts", *_parts(size + 1))), "times array<long>"])


def _step(size: int, last: bool):
    """Count a block's frequent phrases of ``size`` words with the word behind each.

    ``words`` has the number of each word, or for the first step the block's own
    code; ``known`` then has these numbers by code. For later steps, ``phrases`` has
    the block's number of the phrase of ``size - 1`` words that starts at each word,
    the phrases counted last are listed as ``w1``, ... and as number (``lefts``) and
    last word, and ``known`` has the places of the frequent ones. Number 0 is none.
    """

    def run(blocks: pa.Table, known: pa.Table) -> pa.Table:
        column = lambda c: blocks[c].chunk(0)[0].values.to_numpy().astype(np.int64)
        words, at, n = column("words"), known["at"].to_numpy(), known["n"].to_numpy()
        if size == 1:
            ids = np.zeros(max(words.max(initial=0), 0) + 2, np.int64)
            ids[at] = n
            found = words = ids[words]  # code -1, between pieces, reads the last number: none
        else:
            before = [column(c) for c in _parts(size)]
            at = at[np.argsort(-n, kind="stable")]
            found = _places(column("phrases")[:-1] << ID_BITS | words[size - 1 :], (column("lefts") << ID_BITS | before[-1])[at])
        left, right = found[:-1], words[size:]
        both = (left > 0) & (found[1:] > 0) & (right > 0)
        lefts, rights, times = count_pairs(left[both], right[both])
        parts = [lefts] if size == 1 else [c[at[lefts - 1]] for c in before]
        kept = [words[:0]] * 3 if last else [found, words, lefts]
        lists = [pa.array(x.astype(np.int32)) for x in (*kept, *parts, rights)] + [pa.array(times)]
        names = ["block", "phrases", "words", "lefts", *_parts(size + 1), "times"]
        return pa.table([blocks["block"], *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)], names=names)

    return run


def _places(pairs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each pair among the known ones, from 1; 0 for others."""
    if not len(known):
        return np.zeros(len(pairs), np.int64)
    order = np.argsort(known)
    known = known[order]
    at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    return np.where(known[at] == pairs, order[at] + 1, 0)


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words found ``least`` times or more, and each group's number of words.

    First table: ``lang``, ``phrase`` (joined by spaces), ``size`` in words, ``n``. Second: ``lang``, ``n``.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blocks = stored(docs.mapInArrow(_read_blocks, "block long, lang string, codes array<int>, words array<string>, counts array<long>"), "phrases", BLOCKS_PER_FILE)
    seen = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    counts = stored(seen.groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("n")), "phrases")
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = _numbered(counts.where(F.col("n") >= least))
    found = [words.withColumnRenamed("id", "w1")]
    own = blocks.select(F.col("block").alias("of_block"), "lang", F.posexplode("words").alias("at", "phrase"))
    known = own.join(words, ["lang", "phrase"]).select("of_block", "at", F.col("id").cast("long").alias("n"))
    state = blocks.select("block", F.col("codes").alias("words"))
    for size in range(1, longest):
        last, parts = size == longest - 1, _parts(size + 1)
        state = stored(state.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_step(size, last), _step_schema(size)), "phrases", BLOCKS_PER_FILE)
        pairs = state.select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip(*parts, "times")).alias("at", "p")).select("of_block", "at", "p.*")
        if not last:  # the blocks that have a phrase are asked for again: one shuffle gives both them and the sums
            pairs = stored(pairs.withColumn("n", F.sum("times").over(W.partitionBy(*parts))).where(F.col("n") >= least), "phrases")
            known = pairs.select("of_block", "at", "n")
        counts = pairs.groupBy(*parts).agg(F.sum("times").alias("n")).where(F.col("n") >= least)
        counts = counts.join(found[-1].select(*parts[:-1], "lang", "phrase"), parts[:-1]).join(words.select(F.col("id").alias(parts[-1]), F.col("phrase").alias("word")), parts[-1])
        found.append(stored(counts.select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n", *parts), "phrases"))
        state = state.drop("times")
    tables = [t.select("lang", "phrase", F.lit(k).alias("size"), "n") for k, t in enumerate(found, 1)]
    for t in tables[1:]:
        tables[0] = tables[0].unionByName(t)
    return tables[0], sizes


def _numbered(counts: DataFrame) -> DataFrame:
    """Numbers from 1 by falling frequency; all groups share one sequence."""
    table = stored(numbered(counts, "phrases", F.desc("n"), "lang", "phrase").withColumn("id", F.col("id").cast("int")), "phrases")
    if table.count() >> ID_BITS:
        raise ValueError(f"over {(1 << ID_BITS) - 1} frequent words: ask for a higher least count")
    return table


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each group by how much their parts belong together.

    A phrase found ``a`` times is cut in two parts, found ``l`` and ``r`` times;
    its score is ``a * a / (l * r)`` in millionths, rounded down, at the cut where
    that is lowest (the first such). A phrase is left out if a longer one makes
    up ``covered`` percent of its occurrences or more. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the group), ``score``.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, lang, text)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    longer = phrases.where("size > 1")
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = longer.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < covered * F.col("n"), F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}  # products of up to 38 digits
    cuts = cuts.withColumn("p", F.lit(1000000).cast("decimal(7,0)") * (exact["a"] * exact["a"])).withColumn("q", exact["l"] * exact["r"]).withColumn("score", F.expr("p div q"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top).join(sizes, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
