"""Corpus jobs by name: each takes a SparkSession and a folder with ``documents.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import run_dir
from . import alignment, bpe, collocations, exact_dedup, language_id, mixing, pii, quality_classifier, quality_rules, simhash, substring_dedup, token_files


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    return bpe.round_trip_digests(documents(spark, base_dir), vocabulary_path())


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document has: word counts and a digest of what stays."""
    kept = substring_dedup.remove_repeated_passages(documents(spark, base_dir), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out(key: str = "doc_id"):
    """A quarter of the documents, by a checksum of the id, that no model learns from; never one without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from the labelled documents that are not held out."""
    docs = documents(spark, base_dir)
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the sources to weights 1, 2, 3, ...: how many words to take of every document."""
    return mixing.mix_sources(documents(spark, base_dir))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality, learnt from heuristics that vote on all of them."""
    docs = documents(spark, base_dir)
    return quality_classifier.score(docs, quality_classifier.fit(docs))


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and a verdict on every document from its content and boilerplate lines."""
    docs = documents(spark, base_dir)
    judged = quality_rules.judge(docs, quality_rules.fit(docs, read_table(spark, base_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, the later half of the ids arriving as a batch on the earlier half."""
    docs = documents(spark, base_dir)
    middle = docs.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).cast("long")).first()[0] or 0
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_dedup.duplicates(docs.where(earlier), docs.where(~earlier))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic kinds' spans, all spans and their scores."""
    found, f = pii.find_personal_data(documents(spark, base_dir)), F.col("findings")
    counts = [pii.count_of(f, k.name).alias(f"n_{k.name}") for k in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(f, pii.BASE_KINDS), 256).alias("base_sha256"), pii.span_list(f, pii.BASE_KINDS + pii.MORE_KINDS).alias("spans"), pii.scores(f).alias("scores"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(documents(spark, base_dir), shingle=4, radius=4)


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of the byte-level vocabulary and of the sentence-piece one match on every document."""
    return alignment.align(documents(spark, base_dir), vocabulary_path(), vocabulary_path("piece_bpe_32k.model"))


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all token ids as compact files and read them back: where each document starts, its tokens and their checksum."""
    folder = run_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, base_dir), vocabulary_path(), folder, end_id=2)
    return token_files.read_checksums(spark, folder)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations.collocations(documents(spark, base_dir), least=10, longest=3, top=2000)
