"""Text statistics against plain Python, verdicts against labelled documents, personal data against re."""

import re
import time
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import jobs, pii, quality_classifier, quality_rules, secret_scan


def statistics(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    threes = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if threes[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again), failed


def test_line_quality(spark, mid_dir, odd_docs, no_docs):
    docs, labels = jobs.documents(spark, mid_dir), jobs.read_table(spark, mid_dir, "labels")
    field = quality_rules.fit(docs, labels)
    for some in (docs, odd_docs):
        texts = {r.doc_id: r.text for r in some.select("doc_id", "text").collect()}
        for r in quality_rules.judge(some, field).collect():
            assert tuple(r[1:7]) == statistics(texts[r.doc_id])
            assert not (r.base_failed and r.kept)
    judged = quality_rules.judge(docs, field).where("NOT base_failed").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    untrained = quality_rules.fit(no_docs, labels.limit(0))
    assert quality_rules.judge(docs, untrained).where("kept = base_failed").count() == 0
    assert quality_rules.judge(no_docs, field).count() == 0


def test_line_quality_of_unseen_documents(spark, mid_dir):
    docs, labels = jobs.documents(spark, mid_dir), jobs.read_table(spark, mid_dir, "labels")
    seen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    field = quality_rules.fit(docs, labels.where(seen))
    judged = quality_rules.judge(docs.where(~seen), field).where("NOT base_failed").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_best_labels_of_lines():
    """The path found is the best of all possible ones."""
    rng = np.random.default_rng(5)
    for n in (1, 2, 5, 9):
        field = quality_rules.Field(rng.normal(size=3), rng.normal(size=(2, 2)))
        x = rng.normal(size=(n, 3))
        worth = lambda path: sum((x[i] @ field.emission) * y for i, y in enumerate(path)) + sum(field.transition[a, b] for a, b in zip(path, path[1:]))
        assert tuple(field.viterbi(x).astype(int)) == max(product((0, 1), repeat=n), key=worth)


def test_the_field_learns_from_the_end_of_long_texts(spark):
    # made-up texts that differ only after 70 lines: some go on with sentences, some with signs
    start = "a plain line with some words in it\n" * 70
    texts = [(i, start + ("and more words of the same kind here\n" if i % 2 else "## $$ %% || && <<\n") * 400, i % 2) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    field = quality_rules.fit(docs.drop("quality"), docs.drop("text"))
    share = {r.doc_id: r.content_share for r in quality_rules.judge(docs.drop("quality"), field).collect()}
    assert all((x > 0.9) if i % 2 else (x < 0.5) for i, x in share.items())


def test_quality_scores(spark, mid_dir, odd_docs, no_docs):
    docs = jobs.documents(spark, mid_dir)
    model = quality_classifier.fit(docs)
    scored = quality_classifier.score(docs, model).join(jobs.read_table(spark, mid_dir, "labels"), "doc_id").toPandas()
    assert scored[scored.quality == 1].kept.mean() > 0.97
    assert scored[scored.quality == 1].score.mean() > scored[scored.quality == 0].score.mean() + 0.2
    odd = {r.doc_id: r for r in quality_classifier.score(odd_docs, quality_classifier.fit(odd_docs)).collect()}
    assert len(odd) == 10 and odd[0].score == odd[1].score == odd[2].score == 0
    assert quality_classifier.score(no_docs, quality_classifier.fit(no_docs)).count() == 0


def test_quality_of_a_table_of_copies(spark):
    """The scorer learns from the distinct texts, however many copies each has."""
    # made-up texts: plain sentences and strings of signs
    story = (
        "Every morning the people of town {0} walk down to the old market, where farmers sell bread, apples and fresh cheese. "
        "Some of them stay for coffee and talk about weather, work or children until noon. In winter most stalls close early, "
        "because snow often blocks both roads over the hills. Last year a young baker opened her shop beside our small library, "
        "and now visitors come from other villages as well. She bakes dark rye loaves, sweet rolls with cinnamon, and pies. "
        "On Sundays everything is quiet; only bells ring, and dogs sleep in front of warm doors."
    )
    good = lambda i: story.format(i)
    bad = lambda i: f"#{i} $$ %% || <<>> ## {{}} ** " * 12
    texts = spark.createDataFrame([(i, good(i) if i % 2 else bad(i)) for i in range(8)], "i long, text string")
    docs = texts.join(spark.range(500).withColumnRenamed("id", "copy")).select((F.col("copy") * 8 + F.col("i")).alias("doc_id"), "text")
    model = quality_classifier.fit(docs, sample=40)
    assert model.weights.any()
    assert {(r.doc_id % 2 == 1, r.kept) for r in quality_classifier.score(docs, model).collect()} == {(True, True), (False, False)}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def basic_spans(text):
    n = lambda v: len(re.sub("[^0-9]", "", v))
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= n(v) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= n(v) <= 15),
    ]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, holds in rules for m in re.finditer(p, text or "") if holds(m[0]))


def test_personal_data(spark, odd_docs, no_docs):
    # made up for the test: no real person's data
    texts = [
        "é a@b.com_x@y.zz.q 😀 1.2.3.4.5.6.7.8 a.b@c", "...@a.b a@b@c.de", "9" * 20000, "1." * 2000, "a@" + "b." * 5000 + "c", "+1 (234) 555-0199 +12",
        "4111 1111 1111 1111 4111-1111-1111-1112", "000.0255.00001.1 256.1.1.1", "a@b.c " * 500, "1-2-3-4 5 6 7 8 9 0 1 2 3 4 5", None, "",
    ]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (made, odd_docs.select("doc_id", "text")):
        due = {r.doc_id: basic_spans(r.text) for r in docs.collect()}
        found = pii.find_personal_data(docs).select("doc_id", pii.span_list(F.col("findings"), pii.BASE_KINDS))
        assert {r[0]: r[1] for r in found.collect()} == due
    more = spark.createDataFrame([(1, "DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00"), (2, "my ssn: 123-45-6789"), (3, "part 123-45-6789")], "doc_id long, text string")
    found = pii.find_personal_data(more).select("doc_id", pii.span_list(F.col("findings"), pii.MORE_KINDS)).collect()
    assert {r[0]: r[1] for r in found} == {1: "iban:0:27", 2: "ssn:8:19", 3: ""}
    assert pii.find_personal_data(no_docs).count() == 0


def test_texts_with_very_many_findings(spark):
    """Positions stay right, and ten times the findings take about ten times as long."""
    took = []
    for n in (10_000, 100_000):
        # made-up addresses and keys
        docs = spark.createDataFrame([(1, "é a@b.cd" * n), (2, "key=0123456789abcdefX é " * n)], "doc_id long, text string")
        began = time.monotonic()
        found = {r.doc_id: r.findings for r in pii.find_personal_data(docs.where("doc_id = 1")).collect()}[1]
        keys = secret_scan.candidates(docs.where("doc_id = 2")).agg(F.count("*"), F.max("end"), F.sum("start")).first()
        took.append(time.monotonic() - began)
        assert len(found) == n and all((f.start, f.end) == (8 * i + 2, 8 * i + 8) for i, f in enumerate(found))
        assert tuple(keys) == (n, 24 * (n - 1) + 21, sum(24 * i + 4 for i in range(n)))
    assert took[1] < 30 * max(took[0], 1)


def test_iban_before_other_words(spark):
    # example numbers from the IBAN registry, and words made up for the test
    ibans = ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "SE45 5000 0000 0583 9825 7466", "PL61109010140000071219812874", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    texts = [f"é {i}{after}" for i in ibans for after in (" BIC CAIXESBB", " 12", " EUR 500", ".", "")]
    docs = spark.createDataFrame([*enumerate(texts), (99, " ".join(ibans))], "doc_id long, text string")
    found = {r[0]: r[1] for r in pii.find_personal_data(docs, kinds=pii.MORE_KINDS).select("doc_id", pii.span_list(F.col("findings"), pii.MORE_KINDS)).collect()}
    starts = [sum(len(x) + 1 for x in ibans[:k]) for k in range(len(ibans))]
    assert found.pop(99) == ",".join(f"iban:{a}:{a + len(i)}" for a, i in zip(starts, ibans))
    assert found == {n: f"iban:2:{2 + len(ibans[n // 5])}" for n in range(len(texts))}


def test_secret_scan(spark, odd_docs, no_docs):
    # made-up credentials and look-alikes: digests of small numbers
    n = spark.range(600).select(F.sha1(F.col("id").cast("string")).alias("value"), (F.col("id") % 2 == 0).alias("is_secret"))
    findings = n.select("value", F.when(F.col("is_secret"), 'my token = "').otherwise("see commit ").alias("before"), F.lit('" then').alias("after"), "is_secret")
    model = secret_scan.fit(findings)
    key = "0123456789abcdef0123456789abcdef01234567"
    docs = spark.createDataFrame([(1, f'é the token = "{key}" is'), (2, f"in commit {key} we"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in secret_scan.scan(docs, model).collect()}
    assert [(s.start, s.end) for s in rows[1].secrets] == [(15, 55)] and (rows[2].n_candidates, rows[2].n_secrets) == (1, 0) and rows[3].n_candidates == 0
    rows = [(None, f'token = "{key}"'), (None, "nothing"), (5, f'token = "{key}"'), (5, "nothing"), (5, f"commit {key}")]  # without an id, or with a shared one
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string").withColumn("value", F.lit("clash")), model).collect()
    assert sorted((r.doc_id or 0, r.n_candidates, r.n_secrets) for r in found) == [(0, 0, 0), (0, 1, 1), (5, 0, 0), (5, 1, 0), (5, 1, 1)]
    assert secret_scan.scan(odd_docs, model).count() == 10 and secret_scan.scan(no_docs, model).count() == 0


def test_secret_candidates(spark):
    # made-up credentials
    texts = ["a password=Xy12abCD34efGH56 b", 'password: "hunter2x"', "the password hunter2x", 'api_key = "AbCdEfGhIjKlMnOp"', "TOKEN=QUJDREVGR0hJSktMTU5PUA== x", "an ordinary sentence with longer words"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.value) for r in secret_scan.candidates(docs).collect()}
    assert found == {(0, 11, "Xy12abCD34efGH56"), (1, 11, "hunter2x"), (2, 13, "hunter2x"), (3, 11, "AbCdEfGhIjKlMnOp"), (4, 6, "QUJDREVGR0hJSktMTU5PUA==")}
