"""Passage removal, exact and near duplicates against brute force over small made-up corpora."""

import hashlib
import random

import numpy as np
import xxhash

from cardwatch.llm import exact_dedup, simhash, substring_dedup
from cardwatch.llm.components import components


def corpus(spark, seed=1):
    """Texts that share passages, with whole copies and small edits."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rnd.choice(words) for _ in range(90)]
    texts = [[rnd.choice(words) for _ in range(rnd.randint(0, 200))] for _ in range(60)]
    for k in range(0, 60, 4):
        a = rnd.randint(0, 30)
        texts[k][10:10] = passage[a : a + rnd.randint(40, 60)]
    texts += [list(t) for t in texts[:10]]
    texts += [t[:-1] + ["edited"] for t in texts[:10] if t]
    rows = [(i, " ".join(t) if i % 5 else "\n ".join(t)) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def without_repeats(rows, size):
    first, out = {}, {}
    docs = sorted((i, (t or "").encode().split()) for i, t in rows)
    for i, w in docs:
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    for i, w in docs:
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_repeated_passages(spark, odd_docs, no_docs):
    for docs, size in ((corpus(spark), 50), (corpus(spark, 2), 7), (odd_docs, 50)):
        for block in (1 << 24, 2000):
            found = substring_dedup.remove_repeated_passages(docs, size, block_bytes=block).collect()
            assert {r[0]: tuple(r[1:]) for r in found} == without_repeats([(r.doc_id, r.text) for r in docs.collect()], size)
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0


def test_fuse_filter_knows_all_its_keys():
    rnd = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 1000, 30000):
        keys = rnd.integers(0, 1 << 63, n, dtype=np.uint64)
        f = exact_dedup.FuseFilter.build(keys)
        assert f.may_contain(keys).all()
        assert f.may_contain(rnd.integers(0, 1 << 63, 20000, dtype=np.uint64)).mean() < 0.01


def test_exact_duplicates(spark, odd_docs, no_docs):
    for docs in (corpus(spark), odd_docs):
        groups = {}
        for r in docs.collect():
            groups.setdefault(r.text or "", []).append(r.doc_id)
        due = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
        for old, new in ((docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")), (docs.limit(0), docs), (docs, docs.limit(0))):
            assert {tuple(r) for r in exact_dedup.duplicates(old, new).collect()} == due
    assert exact_dedup.duplicates(no_docs, no_docs).count() == 0


def test_close_pairs_equal_brute_force():
    rnd = np.random.default_rng(3)
    base = rnd.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = [np.uint64(1) << rnd.integers(0, 64, 900).astype(np.uint64) for _ in range(3)]
    values = np.unique(rnd.choice(base, 900) ^ flips[0] ^ flips[1] ^ flips[2])
    rnd.shuffle(values)
    for ends in (np.full(len(values), len(values)), (np.arange(len(values)) // 7 + 1) * 7):
        ends = np.minimum(ends, len(values))
        for radius in (1, 4, 7):
            found = {p for i, j in simhash.close_pairs(values, ends, radius) for p in zip(i.tolist(), j.tolist())}
            apart = np.bitwise_count(values[:, None] ^ values[None, :])
            at = np.arange(len(values))
            assert found == set(zip(*(x.tolist() for x in np.nonzero((apart <= radius) & (at[:, None] < at) & (at < ends[:, None])))))


def test_near_duplicates(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)  # so that crowded buckets occur
    for docs in (corpus(spark), odd_docs):
        prints = {}
        for r in docs.collect():
            w = (r.text or "").encode().lower().split()
            h = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
            prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        group = {i: i for i in prints}
        for _ in prints:
            group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        found = {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(docs).collect()}
        assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(2, 61)} | {(101, 100)}
