"""Quality rules: text statistics, and a content or boilerplate label for every line.

A linear-chain conditional random field looks at each line (length, symbols,
capitals, separators, ending, repetition) and at its neighbours' labels. The
Viterbi path marks each line; a document is kept if enough of its words stand
in content lines and the basic rules hold.

The field is trained on documents with a known quality: their lines count as
content in good documents and as boilerplate in bad ones. Without such
documents every line is content. Null and blank texts have no words and fail
the basic rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import BYTE_BASE, Texts, mix, slices, span_hashes

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SAMPLE = 3000  # documents that the field is trained on, about
MOST_SEQUENCES = 6000  # training sequences drawn from all lines of those documents
LEAST_CONTENT = 0.5  # share of words in content lines
SEQUENCE = 64  # lines of a training sequence

_IS_SYMBOL, _IS_UPPER, _IS_LETTER, _IS_END = (np.isin(np.arange(256), list(x)) for x in (SYMBOLS, bytes(range(65, 91)), [*range(65, 91), *range(97, 123), *range(0xC3, 0x100)], b".!?:;"))


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags)))


@dataclass
class Lines:
    """The lines of some texts: ``first`` line of each text, words in each line, features, repeats of an earlier line."""

    first: np.ndarray
    words: np.ndarray
    features: np.ndarray
    repeated: np.ndarray


def read_lines(part: Texts) -> Lines:
    data, n = part.data, len(part.data)
    breaks = np.flatnonzero(data == 10)
    # a text that ends in a line break has an empty last line; it starts where the next text does
    doc = np.concatenate((np.arange(len(part)), np.searchsorted(part.doc_starts, breaks, "right") - 1))
    starts = np.concatenate((part.doc_starts[:-1], breaks + 1))
    order = np.lexsort((starts, doc))
    starts, doc = starts[order], doc[order]
    ends = np.append(starts[1:], n)
    last = np.append(doc[1:] != doc[:-1], True)
    ends = np.where(last, part.doc_starts[doc + 1], ends - 1)
    first = np.searchsorted(doc, np.arange(len(part) + 1))

    words = np.searchsorted(part.starts, ends) - np.searchsorted(part.starts, starts)
    size = np.maximum(ends - starts, 1)
    share = lambda flags: (lambda s: (s[ends] - s[starts]) / size)(_sums(flags[data]))
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE) ^ mix(doc.astype(np.uint64))
    order = np.lexsort((np.arange(len(doc)), hashes))
    repeated = np.zeros(len(doc), bool)
    repeated[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    repeated &= words > 0

    symbols, upper, letters = share(_IS_SYMBOL), share(_IS_UPPER), share(_IS_LETTER)
    ending = data[np.maximum(ends - 1, 0)] if n else np.zeros(len(ends), np.uint8)
    features = np.stack(
        [
            np.ones(len(doc)), words == 0, words < 4, words > 12, symbols > 0.01, symbols > 0.05, upper > 0.3, letters < 0.6, size / np.maximum(words, 1) > 9,
            _IS_END[ending] & (words > 0), repeated,
        ],
        axis=1,
    ).astype(np.float64)
    return Lines(first, words, features, repeated)


@dataclass(frozen=True)
class Field:
    """Weights of a two-label linear-chain field; label 1 is content. ``emission``: per feature, for content over boilerplate."""

    emission: np.ndarray
    transition: np.ndarray  # (from, to)

    def viterbi(self, features: np.ndarray) -> np.ndarray:
        """Most likely labels of one text's lines."""
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        back, a, b = [], 0.0, 0.0
        for x in (features @ self.emission).tolist():
            from0, from1 = b + to0 > a + stay0, b + stay1 >= a + to1
            a, b = (b + to0 if from0 else a + stay0), (b + stay1 if from1 else a + to1) + x
            back.append((from0, from1))
        labels, now = np.zeros(len(back), bool), b >= a
        for i in range(len(back) - 1, -1, -1):
            labels[i] = now
            now = back[i][now]
        return labels


def train_field(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Maximum likelihood by gradient ascent; ``sequences`` hold features and labels of consecutive lines."""
    if not sequences:
        return Field(np.zeros(1), np.zeros((2, 2)))
    n, k = len(sequences), sequences[0][0].shape[1]
    x, y, real = np.zeros((n, SEQUENCE, k)), np.zeros((n, SEQUENCE), int), np.zeros((n, SEQUENCE), bool)
    for i, (f, labels) in enumerate(sequences):
        x[i, : len(f)], y[i, : len(f)], real[i, : len(f)] = f, labels, True
    pairs, total = real[:, 1:], real.sum()
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w, t = np.zeros(k), np.zeros((2, 2))
    for _ in range(rounds):
        score = np.stack((np.zeros((n, SEQUENCE)), x @ w), axis=2) * real[..., None]
        forward, backward = np.zeros((n, SEQUENCE, 2)), np.zeros((n, SEQUENCE, 2))
        forward[:, 0] = score[:, 0]
        for s in range(1, SEQUENCE):
            step = np.logaddexp(forward[:, s - 1, :1] + t[0], forward[:, s - 1, 1:] + t[1]) + score[:, s]
            forward[:, s] = np.where(real[:, s, None], step, forward[:, s - 1])
        for s in range(SEQUENCE - 2, -1, -1):
            ahead = score[:, s + 1] + backward[:, s + 1]
            step = np.logaddexp(ahead[:, :1] + t[:, 0], ahead[:, 1:] + t[:, 1])
            backward[:, s] = np.where(real[:, s + 1, None], step, 0)
        z = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        content = np.exp(forward[..., 1] + backward[..., 1] - z[:, None]) * real
        both = forward[:, :-1, :, None] + t + (score + backward)[:, 1:, None, :] - z[:, None, None, None]
        expected = (np.exp(np.where(pairs[..., None, None], both, -np.inf))).sum((0, 1))
        w += rate * (np.einsum("ns,nsk->k", (y - content) * real, x) / total * 4 - decay * w)
        t += rate * ((seen - expected) / total * 4 - decay * t)
    return Field(w, t)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", sample: int = SAMPLE) -> Field:
    """Train on about ``sample`` documents that ``labels`` calls good (1) or bad (0), half of each where there are enough.

    Their whole texts are cut into sequences of 64 lines. Of these at most
    ``MOST_SEQUENCES`` are used, drawn by a hash from all parts of the texts.
    """
    known = labels.select(F.col(key).alias("_id"), F.col(quality).cast("int").alias("_good")).dropna().dropDuplicates(["_id"])
    share = known.groupBy("_good").agg((F.lit(sample / 2) / F.count("*")).alias("_share"))
    known = known.join(share, "_good").where(F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(1 << 40)) / float(1 << 40) < F.col("_share"))
    drawn = docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text")).join(F.broadcast(known), "_id").select("_id", "_text", "_good")  # known: the sample's ids

    def sequences(batches):
        for b in batches:
            for row, _, part in slices(b.column(1)):
                lines = read_lines(part)
                spans = [(row + i, a, min(e, a + SEQUENCE)) for i, e in enumerate(lines.first[1:]) for a in range(lines.first[i], e, SEQUENCE)]
                of = pa.array([i for i, _, _ in spans], pa.int64())
                place = pa.array([a - lines.first[i - row] for i, a, _ in spans], pa.int64())
                features = pa.array([lines.features[a:e].astype(np.uint8).tobytes() for _, a, e in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([b.column(0).take(of), place, b.column(2).take(of), features], names=["id", "line", "good", "features"])

    kind = drawn.schema[0].dataType.simpleString()
    cut = drawn.mapInArrow(sequences, f"id {kind}, line long, good int, features binary")
    rows = cut.orderBy(F.xxhash64("id", "line"), "id", "line", "features").limit(MOST_SEQUENCES).collect()  # under 1 KB each
    width = len(read_lines(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64))).features[0])
    read = [(np.frombuffer(r["features"], np.uint8).reshape(-1, width).astype(float), int(r["good"] > 0)) for r in rows]
    return train_field([(f, np.full(len(f), good)) for f, good in read if len(f)])


def _repeated_words(part: Texts) -> np.ndarray:
    """Per text, words in windows of three words that occur twice or more in it."""
    at, h = part.windows(part.word_hashes(), 3)
    doc = np.searchsorted(part.first, at, "right") - 1
    h = h ^ mix(doc.astype(np.uint64))
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    again = np.zeros(len(h), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    depth = np.zeros(len(part.starts) + 1, np.int64)
    np.add.at(depth, at[again], 1)
    np.subtract.at(depth, at[again] + 3, 1)
    return np.diff(_sums(np.cumsum(depth)[:-1] > 0)[part.first])


def judge(docs: DataFrame, field: Field, least_content: float = LEAST_CONTENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict for every document.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words``; ``base_failed`` for fewer than 50 words or more than half
    of them repeated; ``content_share`` of the words; ``kept``.
    """

    def run(batches):
        for b in batches:
            for row, _, part in slices(b.column(1)):
                lines, n_words = read_lines(part), part.n_words
                starts_char = _sums((part.data & 0xC0) != 0x80)
                chars = _sums(starts_char[part.ends] - starts_char[part.starts])
                repeats = _repeated_words(part)
                emission = field if len(field.emission) > 1 else Field(np.eye(1, lines.features.shape[1])[0], field.transition)
                content = np.concatenate([emission.viterbi(lines.features[a:e]) for a, e in zip(lines.first, lines.first[1:])])
                in_content = np.diff(_sums(lines.words * content)[lines.first])
                share = in_content / np.maximum(n_words, 1)
                failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n_words)
                columns = [n_words, np.diff(chars[part.first]), part.count(_IS_SYMBOL[part.data]), np.diff(_sums(lines.repeated)[lines.first]), repeats, failed, share, ~failed & (share >= least_content)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(row, len(part)), *map(pa.array, columns)], names=[key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(run, schema)
