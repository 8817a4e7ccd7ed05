"""A quality classifier that needs no labelled documents.

Seven overlapping heuristics vote good, bad or nothing on every document.
Expectation-maximisation finds how often each is right from the way they agree,
over the vote patterns of all documents, and so the probability that a document
with a given pattern is good. Those probabilities train a linear scorer on
hashed character n-grams, which also judges documents on which the heuristics
are silent or divided.

Votes are counted over all documents; the scorer is fitted on about ``sample``
distinct texts, drawn by their hash. A text with many copies counts once there, as
it would otherwise outweigh all others whenever it is drawn. Null, blank and empty
texts count as bad: score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import profiles
from .quality_rules import read_lines
from .textbytes import Texts, mix, slices

LABELLERS = ("length", "symbols", "capitals", "word_length", "variety", "punctuation", "line_repeats")
BITS = 12
SAMPLE = 3000
LEAST_SCORE = 0.5
SHORT = 30  # words
# The heuristics are built to spare good documents. Without this bound the faults that many
# documents share would pass for a habit of good ones.
MOST_FALSE_COMPLAINTS = 0.003
_SYMBOL, _UPPER, _LETTER, _STOP = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>{}\\^~", range(65, 91), [*range(65, 91), *range(97, 123)], b".,;:!?"))


def _vote(value: np.ndarray, good: tuple[float, float], bad_outside: tuple[float, float]) -> np.ndarray:
    """1 within ``good``, 0 outside ``bad_outside``, otherwise no vote (2)."""
    return np.where((value >= good[0]) & (value <= good[1]), 1, np.where((value < bad_outside[0]) | (value > bad_outside[1]), 0, 2))


def votes(part: Texts) -> np.ndarray:
    """One row per text, one column per labeller: 1 good, 0 bad, 2 no vote."""
    n, size = part.n_words, np.maximum(np.diff(part.doc_starts), 1)
    words = np.maximum(n, 1)
    lines = read_lines(part)
    sums = lambda x: np.concatenate(([0], np.cumsum(x)))
    doc = np.repeat(np.arange(len(part)), n)
    distinct = np.bincount(doc[np.unique(part.word_hashes() ^ mix(doc.astype(np.uint64)), return_index=True)[1]], minlength=len(part))
    stops = np.diff(sums(_STOP[part.data[part.ends - 1]])[part.first]) / words
    inf = float("inf")
    enough = lambda least, vote: np.where(n < least, 2, vote)  # ratios of a few words say little
    found = [
        _vote(n, (100, inf), (3, inf)),
        _vote(part.count(_SYMBOL[part.data]) / size, (0, 0.003), (0, 0.02)),
        enough(SHORT, _vote(part.count(_UPPER[part.data]) / np.maximum(part.count(_LETTER[part.data]), 1), (0, 0.12), (0, 0.35))),
        enough(SHORT, _vote(np.diff(sums(part.ends - part.starts)[part.first]) / words, (3.5, 7.5), (2, 9))),
        enough(SHORT, _vote(distinct / np.sqrt(words), (3, inf), (1.5, inf))),
        enough(SHORT, _vote(stops, (0.03, 0.3), (0.01, 0.5))),
        enough(SHORT, _vote(np.diff(sums(lines.repeated)[lines.first]) / np.maximum(np.diff(sums(lines.words > 0)[lines.first]), 1), (0, 0.1), (0, 0.3))),
    ]
    return np.where(n[:, None] > 0, np.stack(found, axis=1), 0)


def _pattern(v: np.ndarray) -> np.ndarray:
    return v @ 3 ** np.arange(len(LABELLERS))


@dataclass(frozen=True)
class Labellers:
    """``says_good``: how often each labeller that votes says good of a (bad, good) document; ``good``: probability by vote pattern."""

    says_good: np.ndarray
    good: np.ndarray


def estimate_accuracies(counts: np.ndarray, rounds: int = 100) -> Labellers:
    """Expectation-maximisation over the number of documents with each vote pattern."""
    patterns = np.arange(3 ** len(LABELLERS))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    yes, no = patterns == 1, patterns == 0
    # each heuristic knows one fault, so start from the number of complaints, not from the majority
    good = np.choose(np.minimum(no.sum(1), 2), (0.98, 0.4, 0.02))
    for _ in range(rounds):
        weight = np.stack((counts * (1 - good), counts * good))
        says = (weight @ yes + [[0.5], [1.5]]) / (weight @ (yes | no) + 2)
        says[1] = np.maximum(says[1], 1 - MOST_FALSE_COMPLAINTS)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        log = yes @ np.log(says).T + no @ np.log1p(-says).T + np.log(prior)
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return Labellers(says.T, good)


def _features(counts: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts)
    return v / (np.linalg.norm(v, axis=1, keepdims=True) + 10)  # a few characters say little


def train_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 400, rate: float = 20.0, momentum: float = 0.95, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression on probabilities, by gradient descent with momentum. The last weight is the constant."""
    if not len(good):
        return np.zeros(x.shape[1] + 1, np.float32)
    middle = x.mean(0)
    x, w, constant = x - middle, np.zeros(x.shape[1], np.float32), 0.0
    speed, constant_speed = np.zeros_like(w), 0.0
    for _ in range(rounds):
        error = (good - 1 / (1 + np.exp(-(x @ w + constant)))) / len(good)
        speed = momentum * speed + rate * (error @ x - decay * w)
        constant_speed = momentum * constant_speed + 0.5 * error.sum()
        w, constant = w + speed, constant + constant_speed
    return np.append(w, constant - w @ middle).astype(np.float32)


@dataclass(frozen=True)
class Model:
    labellers: Labellers
    weights: np.ndarray


def fit(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Model:
    docs = docs.select(F.col(text).cast("string").alias("text"))
    n_patterns = 3 ** len(LABELLERS)

    def count(batches):
        total = np.zeros(n_patterns, np.int64)
        for b in batches:
            for _, _, part in slices(b.column(0)):
                total += np.bincount(_pattern(votes(part)), minlength=n_patterns)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["pattern", "n"])

    counts = np.zeros(n_patterns)
    for pattern, n in docs.mapInArrow(count, "pattern long, n long").groupBy("pattern").sum("n").collect():  # at most 3**7 rows
        counts[pattern] = n
    labellers = estimate_accuracies(counts)

    def examples(batches):
        for b in batches:
            good = [labellers.good[_pattern(votes(part))] for _, _, part in slices(b.column(0))]
            good = np.concatenate(good) if good else np.zeros(0)
            for row, found, _ in profiles(b.column(0), BITS, False):
                v = _features(found).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array(good[row : row + len(v)]), pa.array([x.tobytes() for x in v], pa.binary())], names=["good", "vector"])

    draw = F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1 << 40)) / float(1 << 40)
    texts = docs.agg(F.approx_count_distinct("text")).first()[0]
    rows = docs.where(draw < sample / max(texts, 1)).distinct().mapInArrow(examples, "good double, vector binary").orderBy("vector", "good").collect()  # the sample: 8 KB each
    x = np.stack([np.frombuffer(r["vector"], np.float16) for r in rows]).astype(np.float32) if rows else np.zeros((0, 1 << BITS), np.float32)
    return Model(labellers, train_scorer(x, np.array([r["good"] for r in rows], np.float32)))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``key``, ``votes_good`` (what the heuristics say together), ``score`` (the scorer, 0 to 1) and ``kept``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def run(batches):
        m = shared.value
        for b in batches:
            found = [(m.labellers.good[_pattern(votes(part))], part.n_words > 0) for _, _, part in slices(b.column(1))]
            good, worded = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0), np.zeros(0, bool))
            for row, counts, _ in profiles(b.column(1), BITS, False):
                end = row + len(counts)
                p = np.where(worded[row:end], 1 / (1 + np.exp(-(_features(counts) @ m.weights[:-1] + m.weights[-1]).astype(float))), 0.0)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(row, end - row), pa.array(good[row:end]), pa.array(p), pa.array(p >= least_score)], names=[key, "votes_good", "score", "kept"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(run, f"`{key}` {kind}, votes_good double, score double, kept boolean")
