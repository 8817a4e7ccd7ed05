"""Tokens and decoded text equal those of the tokenizers library; long words stream with bounded memory."""

import hashlib
import os
import random
from itertools import chain

import pytest
from tokenizers import Tokenizer

from cardwatch.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_vocabulary(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_and_odd_texts(codec, library):
    rnd = random.Random(5)
    signs = [chr(c) for c in range(0x2100)] + list(" \n\t' \u0085\x1c") * 200 + list("thesingandvlm'") * 100
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 40))) for _ in range(1500)]
    texts += ["a" * 5000, " " * 3000 + "x", "ab" * 3000, "<|endoftext|>a<|endoftext|><|endof", "word " * 40000]
    texts += ["".join(rnd.choice("thesingaio") for _ in range(4000)) for _ in range(5)]
    for text in texts:
        ids = list(chain.from_iterable(codec.encode(text)))
        assert ids == library.encode(text, add_special_tokens=False).ids
        decode = codec.decoder()
        assert "".join(decode([i]) for i in ids) + decode([], final=True) == text


def test_lookahead_of_a_chain():
    # "c d" may take c from "b c", which may have taken b from "a b": each step looks further back
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    assert bpe.sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert bpe.sufficient_lookahead([]) == 0


def test_invalid_bytes_decode_to_replacement(codec, library):
    ids = [codec.first[0xC3], codec.first[0x28]]
    assert codec.decoder()(ids, final=True) == library.decode(ids, skip_special_tokens=False)


def test_tables(spark, odd_docs, no_docs, library):
    rows = {r.doc_id: r for r in bpe.round_trip_digests(odd_docs, PATH).collect()}
    tokens = {r.doc_id: r for r in bpe.tokenize(odd_docs, PATH).collect()}
    texts = {r.doc_id: r.text for r in bpe.decode_ids(bpe.tokenize(odd_docs, PATH), PATH).collect()}
    for d in odd_docs.collect():
        ids, r = library.encode(d.text or "", add_special_tokens=False).ids, rows[d.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == tokens[d.doc_id].decoded_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()
        assert tokens[d.doc_id].token_ids == ids and texts[d.doc_id] == (d.text or "")
    assert bpe.round_trip_digests(no_docs, PATH).count() == bpe.tokenize(no_docs, PATH).count() == 0
