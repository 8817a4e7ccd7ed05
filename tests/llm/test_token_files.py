"""Token files give back exactly the ids that the tokenizers library makes, and their code is a shortest one."""

import heapq
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import token_files as TF

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        a = heapq.heappop(heap) + heapq.heappop(heap)
        cost += a
        heapq.heappush(heap, a)
    return cost


def test_code_lengths():
    rnd = np.random.default_rng(4)
    for n in (2, 3, 50, 300):
        counts = rnd.zipf(1.4, n).clip(max=10**9)
        lengths = TF.code_lengths(counts, 25)
        assert (0.5**lengths).sum() == 1
        if lengths.max() < 25:
            assert (lengths * counts).sum() == huffman_cost(counts.tolist())
    counts = 2 ** np.arange(12)
    assert TF.code_lengths(counts, 11).max() == 11
    lengths = TF.code_lengths(counts, 5)  # a shorter limit: still a whole code
    assert lengths.max() == 5 and (0.5**lengths).sum() == 1
    assert TF.code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0] and TF.code_lengths(np.zeros(3, int)).sum() == 0
    with pytest.raises(ValueError):
        TF.code_lengths(np.ones(9), 3)


def test_code_round_trip():
    rnd = np.random.default_rng(5)
    for n in (0, 1, 255, 256, 257, 9000):
        ids = rnd.zipf(1.3, n).clip(max=5000).astype(np.int64)
        code = TF.Code(TF.code_lengths(np.bincount(ids, minlength=5001)))
        checkpoints, bits = code.encode(ids)
        assert code.decode(bits, checkpoints, n).tolist() == ids.tolist()


def expected(docs):
    """Rows in order with the ids that the library gives for each whole text."""
    library, start = Tokenizer.from_file(PATH), 0
    for d in sorted(docs, key=lambda d: (d.doc_id is not None, d.doc_id)):
        ids = library.encode(d.text or "", add_special_tokens=False).ids + [2]
        yield d.doc_id, start, ids
        start += len(ids)


def test_tables(spark, odd_docs, no_docs, scratch, monkeypatch):
    monkeypatch.setattr(TF, "BLOCK_TOKENS", 700)
    # made-up texts: special tokens, runs of white space of every kind before and after words
    more = ["a<|endoftext|> b  <|endoftext|>", "x \n  y  z　  w   v\x85  u", "it's 12 o'clock  's 't", " lead", "trail  ", "ж  ж ж", "\x1c  a\x7f  b"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string")).union(odd_docs.selectExpr("CAST(NULL AS LONG)", "'no id'").limit(1))
    TF.write_tokens(docs.withColumn("key", docs.text), PATH, f"{scratch}/tokens", end_id=2)
    rows = sorted(TF.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.token_ids) for r in rows] == list(expected(docs.collect()))
    assert all(r.n_tokens == len(r.token_ids) for r in rows)
    sums = {r.start: r.ids_crc32 for r in TF.read_checksums(spark, f"{scratch}/tokens").collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in rows}
    TF.write_tokens(no_docs, PATH, f"{scratch}/none", end_id=2)
    assert TF.read_tokens(spark, f"{scratch}/none").count() == 0


def test_repeated_ids(spark, scratch):
    docs = spark.createDataFrame([(i % 2 or None, f"text {i % 3}") for i in range(60)], "doc_id long, text string")
    TF.write_tokens(docs, PATH, f"{scratch}/tokens", end_id=2)
    rows = sorted(TF.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] * 30 + [1] * 30
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    library = Tokenizer.from_file(PATH)
    assert sorted(library.decode(r.token_ids[:-1]) for r in rows) == sorted(r.text for r in docs.collect())
