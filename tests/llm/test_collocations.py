"""Collocations equal a plain reading of their definition."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import collocations as C
from cardwatch.llm.tables import stored


def brute_force(docs, least, top, longest=3):
    counts, out = {}, []
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, longest + 1):
                own.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n, rows = sum(v for p, v in f.items() if len(p) == 1), []
        candidates = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        for p, a in candidates.items():
            within = [v for q, v in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * v >= 50 * a for v in within):
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def found(docs, **options):
    return sorted(tuple(r) for r in C.collocations(docs, **options).collect())


@pytest.fixture(scope="module")
def texts(spark):
    rnd = random.Random(3)
    words = ["New", "york", "city", "the", "é", "ÉT", "a-b", "x\x0by", "of", "　", "1"]
    signs = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", " ! "]
    rows = [("".join(rnd.choice(words[: rnd.randint(2, 11)]) + rnd.choice(signs) for _ in range(rnd.randint(0, 60))), rnd.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("New York", "en"), ("city", "en"), (" . ", "xx"), ("new york city " * 300, "en")]  # made up for the test
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.mark.parametrize("tile_bits,block_bytes", [(10, 1 << 24), (1, 900)])
def test_against_definition(texts, monkeypatch, tile_bits, block_bytes):
    monkeypatch.setattr(C, "TILE_BITS", tile_bits)
    monkeypatch.setattr(C, "BLOCK_BYTES", block_bytes)
    rows = [tuple(r) for r in texts.collect()]
    docs = texts.withColumn("phrase", texts.text).withColumn("n", texts.lang).repartition(3)
    assert found(docs, top=15) == brute_force(rows, 10, 15)
    if tile_bits == 1:
        assert found(docs, least=3, longest=5, top=5000) == brute_force(rows, 3, 5000, longest=5)


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found(docs) == brute_force([(r.text, r.lang) for r in docs.collect()], 10, 2000)


def test_tiles_count_every_pair():
    rnd = np.random.default_rng(1)
    left, right = rnd.zipf(1.2, 200_000).clip(max=2**31 - 1), rnd.zipf(1.2, 200_000).clip(max=2**31 - 1)
    pairs = zip(*(x.tolist() for x in C.count_pairs(left, right)))
    assert {(a, b): n for a, b, n in pairs} == Counter(zip(left.tolist(), right.tolist()))


def test_no_rows(no_docs):
    assert found(no_docs) == []


def test_text_held_by_a_task_is_bounded(monkeypatch):
    monkeypatch.setattr(C, "BlockNumbers", lambda: lambda: 0)
    text, given, done = "some words " * 20_000, 0, 0
    batches = []

    def docs():
        nonlocal given
        for i in range(150):
            given += len(text)
            batches.append(given - done)
            yield pa.RecordBatch.from_arrays([pa.array([f"l{i % 50}"]), pa.array([text])], names=["lang", "text"])

    for block in C._read_blocks(docs()):
        done += sum(block["counts"][0].as_py()) * len("some words ") // 2
    assert max(batches) < 20 << 20 and done == given


def test_blocks_get_files_of_few_rows(spark):
    table = stored(spark.range(20).coalesce(1), "blocks", 8)
    assert sorted(r["count"] for r in table.groupBy(F.input_file_name()).count().collect()) == [4, 8, 8]
