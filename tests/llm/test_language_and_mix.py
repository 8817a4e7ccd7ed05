"""Held-out accuracy of language identification; targets and totals of the source mix."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from cardwatch.llm import jobs, language_id, mixing


def test_held_out_accuracy(spark, mid_dir):
    found = jobs.document_languages(spark, mid_dir).join(jobs.documents(spark, mid_dir).select("doc_id", "lang"), "doc_id")
    right = found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(odd_docs, no_docs):
    for learnt in (odd_docs, no_docs):
        rows = {r.doc_id: r for r in language_id.identify(odd_docs, language_id.fit(learnt)).collect()}
        for d in odd_docs.collect():
            lettered = any(map(str.isalpha, d.text or ""))
            assert rows[d.doc_id].lang_pred == ("en" if lettered and learnt is odd_docs else "und")
            assert 0 <= rows[d.doc_id].score <= 1 and (lettered or rows[d.doc_id].rejected)
    assert language_id.identify(no_docs, language_id.fit(odd_docs)).count() == 0


def test_rejects_languages_not_learnt(spark, mid_dir):
    docs = jobs.documents(spark, mid_dir).where("lang IS NOT NULL")
    rejected = lambda found: found.agg(F.avg(F.col("rejected").cast("int"))).first()[0]
    model = language_id.fit(docs.where(~jobs.held_out() & (F.col("lang") != "fr")))
    assert rejected(language_id.identify(docs.where("lang = 'fr'"), model)) > 0.5
    assert rejected(language_id.identify(docs.where(jobs.held_out() & (F.col("lang") != "fr")), model)) < 0.03
    short = docs.where(jobs.held_out() & (F.col("lang") != "fr") & (F.length("text") > 140)).withColumn("text", F.substring("text", 100, 40))
    assert rejected(language_id.identify(short, model)) < 0.03
    other = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
    ]
    texts = spark.createDataFrame([*enumerate(other)], "doc_id long, text string")
    assert rejected(language_id.identify(texts, model)) == 1


def test_languages_of_copied_texts(spark):
    """Every labelled language is learnt, also from many copies of few texts."""
    few = [(f"{a} {b}", lang) for lang, a, b in (("en", "the house", "is old"), ("de", "das Haus", "ist alt"), ("fr", "la maison", "est vieille"), ("es", "la casa", "es vieja"))]
    docs = spark.createDataFrame(few, "text string, lang string").join(spark.range(2000)).select("text", "lang")
    model = language_id.fit(docs, sample=2)
    assert model.languages == ["de", "en", "es", "fr"]


def targets(sizes):
    """Share by weight; what stops at three times its source is shared again."""
    names = sorted(k for k in sizes if k is not None) + [k for k in sizes if k is None]
    weight, total, done, free = {k: i % 3 + 1 for i, k in enumerate(names)}, sum(sizes.values()), {}, set(names)
    while free:
        level = (total - sum(done.values())) / sum(weight[k] for k in free)
        over = {k for k in free if level * weight[k] > 3 * sizes[k]}
        done |= {k: 3 * sizes[k] for k in over} if over else {k: level * weight[k] for k in free}
        free -= over or free
    return done


def test_source_mix(spark, data_root, odd_docs, no_docs):
    for docs in (odd_docs, jobs.documents(spark, os.path.join(data_root, "sf0.001"))):
        source = {r.doc_id: r.source for r in docs.collect()}
        size = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
        totals, taken = defaultdict(int), defaultdict(int)
        for i, s in source.items():
            totals[s] += size[i]
        due, mixed = targets(totals), mixing.mix_sources(docs).collect()
        for r in mixed:
            s = source[r.doc_id]
            assert (r["size"], r.source_size) == (size[r.doc_id], totals[s]) and abs(r.target - due[s]) < 0.01
            assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"] + r.extra_words
            taken[s] += r.taken
        assert len(mixed) == len(source) and all(abs(taken[s] - due[s]) <= 1.5 for s in due)
        assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(2)).collect())
    assert mixing.mix_sources(no_docs).count() == 0


def test_mix_of_rows_without_an_id_or_with_a_shared_one(spark):
    """Their sources meet their targets like any other."""
    rows = [(None, "w " * (1 + i % 9), "none") for i in range(400)] + [(i // 3, "w " * (1 + i % 9), "shared") for i in range(400)] + [(1000 + i, "w " * 5, "plain") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"part": F.lit("clash"), "taken": F.lit(1)})
    mixed = mixing.mix_sources(docs)
    assert mixed.where("doc_id IS NULL").count() == 400 and mixed.count() == len(rows)
    due = targets({s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("none", "shared", "plain")})
    taken = {round(r.target): r.n for r in mixed.groupBy("target").agg(F.sum("taken").alias("n")).collect()}
    assert all(abs(taken[round(t)] - t) <= 3 for t in due.values())


def test_held_out_is_never_null(spark):
    assert [r[0] for r in spark.createDataFrame([(None,)], "doc_id long").select(jobs.held_out()).collect()] == [False]


def test_copies_follow_their_expectation(spark):
    """Each document is taken as often as its share says, whatever its size."""
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "a" if i < 300 else "b") for i in range(900)], "doc_id long, text string, source string")
    runs = [mixing.mix_sources(docs, seed=s).agg(F.avg(F.when(F.col("doc_id") < 300, F.col("taken") / F.col("size")))).first()[0] for s in (1, 2)]
    assert all(abs(r - 1.0) < 0.1 for r in runs)


def test_first_words(spark):
    df = spark.createDataFrame([("  a\nbc  d ", 2), ("a", 1), ("a b", 0)], "t string, n int")
    assert [r[0] for r in df.select(mixing.first_words(F.col("t"), F.col("n"))).collect()] == ["  a\nbc", "a", ""]
