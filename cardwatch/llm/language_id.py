"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character n-grams, weighted by TF-IDF and scaled
to length one. Each language's labelled texts are clustered, so that a language
with several kinds of text has a centroid for each. A text gets the language of
the most similar centroid by cosine, and is rejected if even that one is too
far away: farther than nearly all labelled texts of its length are from the other
texts of their language. Length here is the number of different n-grams, on which
the cosine depends; short texts are measured on excerpts of the labelled ones.

Document frequencies are counted over all labelled texts; centroids are fitted
on about ``sample`` distinct texts of each language, drawn by their hash. Null
texts and texts without a letter are ``und``, as is everything if nothing is
labelled; they are rejected with score 0.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import lookup_table
from .ngrams import profiles

BITS = 12
SAMPLE = 600
CENTROIDS = 4
REJECTED = 0.005  # share of the labelled texts of a length that may be left aside as odd ones
MARGIN = 0.75  # how much less similar than the rest a text may be, as a sample does not show every kind of text
MEASURED = 50  # similarities that a threshold takes; lengths with fewer use that of the next shorter one
LENGTHS = BITS + 2  # classes, a doubling each
UNKNOWN = "und"


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of spherical k-means, started from texts spread evenly by how typical they are."""
    order = np.argsort(vectors @ vectors.mean(0), kind="stable")
    centres = vectors[order[(2 * np.arange(min(k, len(vectors))) + 1) * len(vectors) // (2 * min(k, len(vectors)))]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    return centres.astype(np.float32)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp((counts > 0).sum(1))[1]


def similarity_to_others(some: np.ndarray, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each of ``some``, taken from the text of the same row of ``vectors``, to the nearest centroid without that text; -1 if there is none."""
    nearest, rows = (vectors @ centres.T).argmax(1), np.arange(len(vectors))
    sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centres))])
    others = sums[nearest] - vectors
    size = np.linalg.norm(others, axis=1)
    similar = some @ centres.T
    similar[rows, nearest] = np.where(size > 1e-3, (some * others).sum(1) / np.maximum(size, 1e-3), -1)
    return similar.max(1)


def least_similarities(lengths: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """The threshold of every length class."""
    least = np.zeros(LENGTHS)
    for k in range(1, LENGTHS):
        own = similar[lengths == k]
        least[k] = MARGIN * np.quantile(own, REJECTED) if len(own) >= MEASURED else least[k - 1]
    return least


def _excerpt(text: str) -> str:
    """4 to 512 characters from the middle of a text, how many depends on the text."""
    return text[len(text) // 3 :][: 4 << zlib.crc32(text.encode("utf-8", "replace")) % 8]


@dataclass(frozen=True)
class Model:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least_similarity: np.ndarray  # by length class


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS) -> Model:
    """Learn from the rows that have a text and a language."""
    labelled = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()

    def frequencies(batches):
        n, seen = 0, np.zeros(1 << BITS, np.int64)
        for b in batches:
            for _, counts, _ in profiles(b.column(0), BITS, True):
                n, seen = n + len(counts), seen + (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(1 << BITS)], pa.int32()), pa.array([n, *seen], pa.int64())], names=["feature", "n"])

    found = labelled.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").sum("n").collect()  # one row per feature
    seen = np.zeros((1 << BITS) + 1)
    for feature, n in found:
        seen[feature] = n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(0.1)

    share = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.approx_count_distinct("text")).alias("share"))
    draw = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 40)) / float(1 << 40)
    drawn = labelled.join(lookup_table(share), "lang").where(draw < F.col("share")).select("text", "lang").distinct()

    def vectors(batches):
        for b in batches:
            excerpts = pa.array([_excerpt(x) for x in b.column(0).to_pylist()], pa.string())
            for column, whole in ((b.column(0), True), (excerpts, False)):
                for row, counts, lettered in profiles(column, BITS, True):
                    v = [x.tobytes() for x in _vectors(counts, idf)]
                    length = np.where(lettered, _length_class(counts), 0)
                    yield pa.RecordBatch.from_arrays(
                        [b.column(1).slice(row, len(v)), b.column(2).slice(row, len(v)), pa.array([whole] * len(v)), pa.array(length, pa.int32()), pa.array(v, pa.binary())],
                        names=["lang", "id", "whole", "length", "vector"],
                    )

    def centres(rows: pa.Table) -> pa.Table:
        v = np.stack([np.frombuffer(x, np.float32) for x in rows["vector"].to_pylist()])
        ids, whole, length = (rows[c].to_numpy() for c in ("id", "whole", "length"))
        order = np.lexsort((ids, whole))  # does not depend on the partitions
        parts, texts = np.split(order, 2)
        found = cluster(v[texts], centroids)
        lengths = np.concatenate((length[texts], length[parts]))
        similar = np.concatenate([similarity_to_others(v[some], v[texts], found) for some in (texts, parts)])
        known = (lengths > 0) & (similar >= 0)
        measured = np.stack((lengths[known], similar[known])).astype(np.float32).tobytes()
        return pa.table({"lang": [rows["lang"][0].as_py()] * len(found), "centroid": [c.tobytes() for c in found], "measured": [measured, *[b""] * (len(found) - 1)]})

    drawn = drawn.withColumn("id", F.xxhash64("text"))
    rows = drawn.mapInArrow(vectors, "lang string, id long, whole boolean, length int, vector binary").groupBy("lang").applyInArrow(centres, "lang string, centroid binary, measured binary").orderBy("lang", "centroid").collect()  # a few per language
    matrix = np.stack([np.frombuffer(r["centroid"], np.float32) for r in rows]) if rows else np.zeros((0, 1 << BITS), np.float32)
    measured = np.concatenate([np.zeros((2, 0), np.float32), *(np.frombuffer(r["measured"], np.float32).reshape(2, -1) for r in rows)], axis=1)
    return Model([r["lang"] for r in rows], matrix, idf, least_similarities(*measured))


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few vectors per language

    def run(batches):
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for b in batches:
            for row, counts, lettered in profiles(b.column(1), BITS, True):
                best, score = np.full(len(counts), len(names) - 1), np.zeros(len(counts))
                if len(m.languages):
                    similar = _vectors(counts, m.idf) @ m.centroids.T
                    best, score = np.where(lettered, similar.argmax(1), best), np.where(lettered, similar.max(1), 0.0)
                score = np.clip(score, 0, 1).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(row, len(counts)), pa.array(names[best], pa.string()), pa.array(score), pa.array((best == len(names) - 1) | (score < m.least_similarity[_length_class(counts)]))],
                    names=[key, "lang_pred", "score", "rejected"],
                )

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, rejected boolean")
