"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Severity has three grades: 0 not toxic, 1 toxic, 2 strongly toxic. One weight
per word and word beginning moves a document along a single scale, and two
ordered thresholds cut the scale into grades. Labels only say toxic or not. A
toxic document counts as grade 2 when its share of words that mark toxic
documents is above the median.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.batches import add_columns
from deskpulse.llm.learning import descend, labelled_sample, sigmoid
from deskpulse.session import run_folder

WORD = re.compile(r"\w+")
# Word beginnings of these lengths are features too: they stand for inflected and compound forms.
BEGINNINGS = (4, 5, 6, 7)
# A feature must occur in this share of the sampled texts. Rarer ones would
# mostly tell single texts and their copies apart.
MIN_SHARE = 0.005
# A feature must be this many times likelier in toxic texts than in others.
TELLING = 1.5
# Features this many times likelier in toxic texts mark them.
MARKING = 10.0
# Shares are taken as if each text had this many more words that tell nothing,
# so that one word can't condemn a line.
NEUTRAL_WORDS = 50
MOST_WORDS_HELD = 500_000
# A missed toxic text costs more than a second look at a clean one, so a text is
# flagged before its toxicity is likelier than not: of the toxic texts outside the
# held-out fold, this limit misses under one in a hundred.
FLAGGED_FROM = 0.3


def parts(word: str) -> list[str]:
    """The word, and its beginnings marked as such."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class WordWeights(dict):
    """Total weight of the features of each word met so far."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= MOST_WORDS_HELD:
            self.clear()
        self[word] = total = sum(self.weights.get(p, 0.0) for p in parts(word))
        return total


@dataclass(frozen=True)
class OrdinalModel:
    """Weight of each feature, and the ordered thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, words: list[str], held: WordWeights) -> np.ndarray:
        """Probability of reaching grade 1, grade 2 and so on."""
        scale = 100 / (len(words) + NEUTRAL_WORDS)
        return sigmoid(scale * sum(map(held.__getitem__, words)) - np.array(self.thresholds))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def grades(toxic: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Grade of each sampled text from its label and its share of marking features."""
    seen = x > 0
    share = [(seen[toxic == k].sum(0) + 0.5) / ((toxic == k).sum() + 1) for k in (0, 1)]
    rate = x[:, share[1] / share[0] >= MARKING].sum(1)
    marked = (toxic == 1) & (rate > 0)
    middle = np.median(rate[marked]) if marked.any() else 0.0
    return toxic + ((toxic == 1) & (rate > middle)).astype(int)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 3000) -> OrdinalModel | None:
    """Fit on at most ``max_rows`` labelled documents; equal texts count once.

    Features are counted and chosen by Spark. Only the chosen ones come to the
    driver, so its memory doesn't grow with the texts. Returns None where the
    sample lacks toxic or other documents, or features that tell them apart.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "toxicity-sample")
    (labelled_sample(documents, labels, "toxic", max_rows).groupBy("text")
     .agg(F.max((F.col("label") > 0).cast("int")).alias("label")).write.parquet(folder))
    sample = spark.read.parquet(folder)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None

    def features():
        return lambda texts: ([list({p for w in set(words_of(t)) for p in parts(w)})
                               for t in texts.to_pylist()],)

    toxic_texts, all_texts = F.sum("label"), F.count("*")
    names = sorted(r.part for r in add_columns(sample, ["text"], "parts array<string>", features,
                                               keep=["label"])
                   .select("label", F.explode("parts").alias("part")).groupBy("part")
                   .agg(toxic_texts.alias("toxic"), all_texts.alias("seen"))
                   .where((F.col("seen") >= max(2, MIN_SHARE * sum(sizes.values())))
                          & ((F.col("toxic") + 1) / sizes[1]
                             >= TELLING * (F.col("seen") - F.col("toxic") + 1) / sizes[0]))
                   .select("part").collect())
    if not names:
        return None
    place = {w: i for i, w in enumerate(names)}

    def shares():
        def compute(texts):
            rows = []
            for text in texts.to_pylist():
                words, row = words_of(text), np.zeros(len(place), np.float32)
                for word, n in Counter(words).items():
                    for p in parts(word):
                        if p in place:
                            row[place[p]] += n
                rows.append((row * (100 / (len(words) + NEUTRAL_WORDS))).tobytes())
            return (rows,)
        return compute

    got = (add_columns(sample, ["text"], "shares binary", shares, keep=["label"]).toPandas()
           .sort_values(["label", "shares"]))
    toxic = got["label"].to_numpy(int)
    x = np.frombuffer(b"".join(got["shares"]), np.float32).reshape(len(got), -1)
    y = grades(toxic, x)
    top = int(y.max())

    def cuts(flat):
        return np.cumsum(np.append(flat[-top], np.exp(flat[len(flat) - top + 1:])))

    def slope(flat):
        w, cut = flat[:-top], np.concatenate([[-np.inf], cuts(flat), [np.inf]])
        s = (x @ w.astype(np.float32)).astype(np.float64)
        below, up_to = sigmoid(cut[y] - s), sigmoid(cut[y + 1] - s)
        p = np.maximum(up_to - below, 1e-12)
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, y + 1, -up_to * (1 - up_to) / p)
        np.add.at(by_cut, y, below * (1 - below) / p)
        inner = by_cut[1:-1]
        # A later threshold is the first one plus positive gaps.
        tail = np.cumsum(inner[::-1])[::-1]
        gaps = tail[1:] * np.exp(flat[len(flat) - top + 1:])
        return np.concatenate([(1 - up_to - below).astype(np.float32) @ x / len(y) + 1e-3 * w,
                               np.append(tail[0], gaps) / len(y)])

    flat = descend(slope, np.zeros(len(names) + top), steps=400, rate=0.1)
    return OrdinalModel(dict(zip(names, flat[:-top].tolist(), strict=True)),
                        tuple(cuts(flat).tolist()))


def grade(documents: DataFrame, model: OrdinalModel | None,
          keep: list[str] | None = None) -> DataFrame:
    """Add ``expected_severity``, ``severity`` (0 to 2), ``toxic_probability`` and ``toxic``.

    ``expected_severity`` is the mean grade under the model, ``severity`` the
    highest grade that is likelier reached than not (grade 2 is an estimate, as
    no label knows it), ``toxic`` whether the
    probability of grade 1 or more is at least 0.3. Null and empty texts have no
    words and are graded by the thresholds alone. Without a model all is 0.
    """
    def start():
        held = WordWeights(model.weights if model else {})

        def compute(texts):
            p = [model.at_least(words_of(t), held) if model else np.zeros(1)
                 for t in texts.to_pylist()]
            level = [int((q >= 0.5).sum()) for q in p]
            return ([float(q.sum()) for q in p], level, [float(q[0]) for q in p],
                    [bool(q[0] >= FLAGGED_FROM) for q in p])
        return compute

    return add_columns(documents, ["text"], "expected_severity double, severity int, "
                       "toxic_probability double, toxic boolean", start, keep)
