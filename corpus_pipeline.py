"""Prepare a corpus for training: filter by language, drop copies, mix sources, tokenize.

``run(spark, base_dir)`` takes ``documents.parquet`` through all stages. Each
stage gets what the one before it kept, written and read again, so a lost
executor costs at most one stage. The first stage numbers the rows, and the others
decide by that number, so rows without an id or with that of another are
treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe, exact_dedup, jobs, language_id, mixing, simhash
from cardwatch.sources.storage import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
NUMBERED = ["row_id", *COLUMNS]


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; null texts and unknown languages go."""
    rows = docs.select(F.struct(COLUMNS).alias("row"), "text")
    found = language_id.identify(rows, language_id.fit(docs.where(~jobs.held_out())), key="row")
    return found.where("NOT rejected").select(F.monotonically_increasing_id().alias("row_id"), "row.*")


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The latest of each group of equal texts, once; one without an id only if all are."""
    middle = docs.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).cast("long")).first()[0] or 0
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    kept = exact_dedup.duplicates(docs.where(earlier), docs.where(~earlier)).where("kept").select(F.col("doc_id").alias("id"), "text_sha256")
    rows = docs.groupBy("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest")).agg(F.min("row_id").alias("row_id"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    return docs.join(rows.select("row_id"), "row_id", "left_semi").select(NUMBERED)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    found = simhash.near_duplicates(docs, shingle=4, radius=4, key="row_id")
    return docs.join(found.where("row_id = component_id").select("row_id"), "row_id", "left_semi").select(NUMBERED)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """As many copies of each document as the mix takes, all whole.

    Where the mix takes a part of one more copy, that copy is taken with the part's size as its probability.
    """
    draw = F.pmod(F.xxhash64("row_id", F.lit(13)), F.lit(1 << 40)) / float(1 << 40)
    one_more = (draw * F.col("size") < F.col("extra_words")).cast("int")
    taken = mixing.mix_sources(docs, key="row_id").where("taken > 0").select("row_id", (F.col("copies") + one_more).alias("copies"))
    copies = docs.join(taken, "row_id").select("doc_id", F.explode(F.array_repeat("text", F.col("copies"))).alias("text"), "lang", "source")
    return copies.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with the digests that a reader can check the decoded text against."""
    return bpe.tokenize(docs, jobs.vocabulary_path())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, folder = jobs.documents(spark, base_dir), run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
