"""Alignment equals a plain reading of its definition on whole texts."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardwatch.llm import alignment
from cardwatch.llm.bpe import byte_symbols

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute_force(docs):
    a_model, b_model = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a_model.encode_special_tokens = True
    byte_of = {s: b for b, s in byte_symbols().items()}
    found = []
    for key, text in docs:
        whole, a, b = " " + (text or ""), [], []
        if text:
            a, b = a_model.encode(whole, add_special_tokens=False).ids, b_model.encode(text)
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == whole.encode():
            a, b = [], []
        ends = [{len(b"".join(x[: i + 1])): i + 1 for i in range(len(ids))} for ids, x in ((a, a_bytes), (b, b_bytes))]
        cuts = [(0, 0)] + [(ends[0][e], ends[1][e]) for e in sorted(set(ends[0]) & set(ends[1]))]
        groups = [(a[i:i2], b[j:j2]) for (i, j), (i2, j2) in zip(cuts, cuts[1:])]
        found.append((key, len(a), len(b), groups))
    counts = Counter((a[-1], b[-1]) for *_, groups in found for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for key, n_a, n_b, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield key, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else ""


@pytest.fixture(scope="module")
def texts(spark):
    # made-up texts: white space of all kinds, U+2581, special tokens as plain text, rare characters
    odd = [None, "", " ", "a ", " a", "  two  spaces ", "x \n  y  z　  w   v\x85  u", "a<|endoftext|> <s> b", "has ▁ in it", "it's 12,345.67 – naïve café ☃ 😀 ж  ж", "\0 nul", "same text here", "same text here", "x" * 900, "word\tand\r\n\r\n  more"]
    return spark.createDataFrame([(i if i % 5 else None, t) for i, t in enumerate(odd * 3)], "doc_id long, text string")


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_against_definition(texts, monkeypatch):
    expected = in_order(brute_force([(r.doc_id, r.text) for r in texts.collect()]))
    found = alignment.align(texts.withColumn("n_a", texts.text).withColumn("block", texts.text).repartition(4), A_PATH, B_PATH)
    assert in_order(found.collect()) == expected


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.where("length(text) < 20000")  # the plain reading takes too long for others
    found = alignment.align(docs, A_PATH, B_PATH).collect()
    assert in_order(found) == in_order(brute_force([(r.doc_id, r.text) for r in docs.collect()]))


def test_no_rows(no_docs):
    assert alignment.align(no_docs, A_PATH, B_PATH).count() == 0


def test_groups():
    assert alignment.groups_of([2, 1, 3], [3, 1, 2]) == [(2, 1), (3, 3)]
    assert alignment.groups_of([], []) == []
