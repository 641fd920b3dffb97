"""Quality rules: text counts with fixed limits and a calibrated n-gram model.

A document first has to pass two plain rules (enough words, not too much
repetition). The rest is judged by a logistic regression on hashed word and
character n-grams, whose output is calibrated to a probability on rows that
the regression didn't see.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.llm.batches import add_columns, utf8
from deskpulse.llm.learning import descend, labelled_sample, sigmoid

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.2
SYMBOLS = b"#*$%&|<>"
BUCKETS = 2048
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long")


@dataclass(frozen=True)
class NgramModel:
    """Weights of the hashed n-grams, and slope and offset of the calibration."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (features @ self.weights[:-1] + self.weights[-1])
                       + self.offset)


def repeated_words(ids: np.ndarray, n_distinct: int) -> int:
    """Words inside any window of five words that occurs at least twice."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    # Exact window keys: ids are packed until the next would overflow, then renumbered.
    key, size = ids[:n], n_distinct
    for k in range(1, WINDOW):
        if size * n_distinct >= 2 ** 62:
            distinct, key = np.unique(key, return_inverse=True)
            size = len(distinct)
        key, size = key * n_distinct + ids[k:k + n], size * n_distinct
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(ids) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts[:n] += again
    starts[WINDOW:] -= again
    return int((np.cumsum(starts)[:-1] > 0).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def features(text: bytes, distinct: dict[bytes, int], ids: np.ndarray) -> np.ndarray:
    """Hashed words with word pairs, and character trigrams, as square roots of shares."""
    row = np.zeros(2 * BUCKETS, np.float32)
    if len(ids):
        hashes = np.fromiter(map(crc32, distinct), np.int64, len(distinct))[ids]
        pairs = hashes[:-1] * 31 + hashes[1:]
        row[:BUCKETS] = np.bincount(np.concatenate([hashes, pairs]) % BUCKETS,
                                    minlength=BUCKETS) / (2 * len(ids))
    raw = np.frombuffer(text, np.uint8).astype(np.int32)
    if len(raw) > 2:
        grams = (raw[:-2] * 7919 + raw[1:-1] * 271 + raw[2:]) % BUCKETS
        row[BUCKETS:] = np.bincount(grams, minlength=BUCKETS) / len(grams)
    return np.sqrt(row)


def measure(text: bytes) -> tuple[tuple[int, int, int, int, int], np.ndarray]:
    """The five counts of a text and its features.

    ``bytes.split`` splits at exactly the space characters that end a word.
    """
    words = text.split()
    distinct: dict[bytes, int] = {}
    ids = np.fromiter((distinct.setdefault(w, len(distinct)) for w in words),
                      np.int64, len(words))
    joined = np.frombuffer(b"".join(words), np.uint8)
    counts = (len(words), int(((joined & 0xC0) != 0x80).sum()),
              len(text) - len(text.translate(None, SYMBOLS)),
              duplicate_lines(text), repeated_words(ids, max(len(distinct), 1)))
    return counts, features(text, distinct, ids)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 4000) -> NgramModel | None:
    """Fit the n-gram model on at most ``max_rows`` labelled documents.

    Three quarters of the sample set the weights, the rest the calibration.
    Returns None where the sample lacks good or bad documents.
    """
    def start():
        return lambda texts: ([measure(t)[1].astype("<f2").tobytes() for t in utf8(texts)],)

    got = add_columns(labelled_sample(documents, labels, "quality", max_rows),
                      ["text"], "features binary", start, keep=["doc_id", "label"]).toPandas()
    got = got.sort_values("doc_id", kind="stable")
    y = (got["label"].to_numpy(np.float64) > 0).astype(np.float64)
    if len(set(y)) < 2:
        return None
    x = np.vstack([np.frombuffer(b, "<f2") for b in got["features"]]).astype(np.float32)
    train = np.arange(len(y)) % 4 > 0
    if len(set(y[train])) < 2 or len(set(y[~train])) < 2:
        train[:] = True
    rest = ~train if not train.all() else train
    seen = x[train]

    def slope(w):
        miss = (sigmoid(seen @ w[:-1].astype(np.float32) + w[-1]) - y[train]) / train.sum()
        return np.append(miss.astype(np.float32) @ seen + 1e-4 * w[:-1], miss.sum())

    weights = descend(slope, np.zeros(x.shape[1] + 1), steps=150, rate=0.3)
    raw = x[rest] @ weights[:-1] + weights[-1]

    def calibrate(c):
        miss = (sigmoid(c[0] * raw + c[1]) - y[rest]) / rest.sum()
        return np.array([miss @ raw, miss.sum()])

    scale, offset = descend(calibrate, np.array([1.0, 0.0]), steps=500, rate=0.05)
    return NgramModel(weights.astype(np.float32), float(max(scale, 0.0)), float(offset))


def judge(documents: DataFrame, model: NgramModel | None, keep: list[str] | None = None,
          min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Add the counts of every text, both verdicts and the model's probability.

    ``base_failed`` is true for texts under ten words and for texts with over
    20 percent of words in repeated five-word windows. ``kept`` is false for
    those, else true when the probability of good quality reaches
    ``min_probability``. Null and empty texts have no words and so fail. With
    no model (labels of one kind only) the probability is null and the plain
    rules decide alone. Equal texts get equal results.
    """
    def start():
        def compute(texts: pa.Array):
            found = [measure(t) for t in utf8(texts)]
            counts = [list(c) for c in zip(*(f[0] for f in found), strict=True)]
            failed = [n < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * n
                      for n, again in zip(counts[0], counts[4], strict=True)]
            if model is None:
                return *counts, [None] * len(found), failed, [not f for f in failed]
            p = [float(model.probability(f[1])) for f in found]
            kept = [not f and x >= min_probability for f, x in zip(failed, p, strict=True)]
            return *counts, p, failed, kept
        return compute

    return add_columns(documents, ["text"],
                       f"{COUNTS}, probability double, base_failed boolean, kept boolean",
                       start, keep)
