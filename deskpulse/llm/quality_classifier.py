"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, but only the document has a label. Every
passage is encoded as hashed character trigrams and how varied they are. A gated attention layer weighs
the passages, and the weighted mean of their encodings gives the score. Both
layers are learned together from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.batches import add_columns, utf8
from deskpulse.llm.learning import descend, fold, labelled_sample, sigmoid

BUCKETS = 512
# Upper bounds of the classes of variety: distinct trigrams over all of a passage.
VARIETY = (0.1, 0.2, 0.35)
DIMS = BUCKETS + len(VARIETY) + 1
GATES = 8
PASSAGE_WORDS = 64
# Passages that are encoded at once, and passages of one document that training sees.
BLOCK_PASSAGES = 4096
SAMPLED_PASSAGES = 64
MIN_SCORE = 0.3


def passage_starts(raw: np.ndarray) -> np.ndarray:
    """Where the passages of 64 words begin, with the text's end; the last may be shorter."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    words = np.flatnonzero(~space & np.append(True, space[:-1])[:len(raw)])
    return np.concatenate([[0], words[PASSAGE_WORDS::PASSAGE_WORDS], [len(raw)]])


def encode(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per passage: roots of the shares of hashed trigrams, and a class of variety.

    A trigram belongs to the passage in which it begins."""
    count = len(starts) - 1
    out = np.zeros((count, DIMS), np.float32)
    part = raw[starts[0]:starts[-1] + 2].astype(np.int64)
    if len(part) < 3:
        return out
    grams = (part[:-2] * 7919 + part[1:-1] * 271 + part[2:]) % BUCKETS
    passage = np.repeat(np.arange(count), np.diff(starts))[:len(grams)]
    table = np.bincount(passage * BUCKETS + grams[:len(passage)],
                        minlength=count * BUCKETS).reshape(count, BUCKETS)
    total = np.maximum(table.sum(1), 1)
    out[:, :BUCKETS] = np.sqrt(table / total[:, None])
    variety = (table > 0).sum(1) / np.minimum(total, BUCKETS)
    out[np.arange(count), BUCKETS + np.searchsorted(VARIETY, variety)] = 1
    return out


def sampled_passages(text: bytes) -> np.ndarray:
    """At most 64 passages, evenly spread over the text."""
    raw = np.frombuffer(text, np.uint8)
    starts = passage_starts(raw)
    chosen = np.unique(np.linspace(0, len(starts) - 2, SAMPLED_PASSAGES).astype(int))
    return np.vstack([encode(raw, starts[i:i + 2]) for i in chosen]) if (
        len(chosen) < len(starts) - 1) else encode(raw, starts)


def passage_blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All passages of the texts in blocks of bounded size, with the number of
    the text and the first passage of each run within a block."""
    held, of, size = [], [], 0

    def block():
        return np.vstack(held), np.array(of), np.cumsum([0, *(len(h) for h in held[:-1])])

    for number, text in enumerate(texts):
        raw = np.frombuffer(text, np.uint8)
        starts = passage_starts(raw)
        for first in range(0, len(starts) - 1, BLOCK_PASSAGES):
            held.append(encode(raw, starts[first:first + BLOCK_PASSAGES + 1]))
            of.append(number)
            size += len(held[-1])
            if size >= BLOCK_PASSAGES:
                yield block()
                held, of, size = [], [], 0
    if held:
        yield block()


@dataclass(frozen=True)
class AttentionModel:
    """Two gate layers, the attention weights, and the scoring layer with its offset."""

    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    score: np.ndarray
    offset: float

    @classmethod
    def unpack(cls, flat: np.ndarray) -> AttentionModel:
        gate = GATES * DIMS
        return cls(flat[:gate].reshape(GATES, DIMS), flat[gate:2 * gate].reshape(GATES, DIMS),
                   flat[2 * gate:2 * gate + GATES], flat[2 * gate + GATES:-1], float(flat[-1]))

    def attend(self, passages: np.ndarray, starts: np.ndarray):
        """Attention of the passages in the runs that begin at ``starts``.

        Returns the highest energy of each run, the weights relative to it,
        their weighted sum of passages, and the layers' values."""
        gate = np.tanh(passages @ self.tanh_gate.T)
        valve = sigmoid(passages @ self.sigmoid_gate.T)
        energy = (gate * valve) @ self.attention
        sizes = np.diff(np.append(starts, len(passages)))
        top = np.maximum.reduceat(energy, starts)
        weight = np.exp(energy - np.repeat(top, sizes))
        return top, weight, np.add.reduceat(weight[:, None] * passages, starts), gate, valve, sizes

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores of whole texts. What the blocks of a long text add up to doesn't
        depend on where it is cut."""
        top = np.full(len(texts), -np.inf)
        total, pooled = np.zeros(len(texts)), np.zeros((len(texts), DIMS))
        for passages, of, starts in passage_blocks(texts):
            highest, weight, sums, *_ = self.attend(passages, starts)
            # A text has one run in a block.
            raised = np.maximum(top[of], highest)
            before, now = np.exp(top[of] - raised), np.exp(highest - raised)
            total[of] = total[of] * before + np.add.reduceat(weight, starts) * now
            pooled[of] = pooled[of] * before[:, None] + sums * now[:, None]
            top[of] = raised
        return sigmoid(pooled / total[:, None] @ self.score + self.offset)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 4000,
        steps: int = 300) -> AttentionModel | None:
    """Learn from at most ``max_rows`` labelled documents outside the held-out fold,
    and from at most 64 passages of each.

    Returns None where the sample lacks good or bad documents.
    """
    def start():
        return lambda texts: ([sampled_passages(t).astype("<f2").tobytes() for t in utf8(texts)],)

    got = add_columns(labelled_sample(documents, labels, "quality", max_rows),
                      ["text"], "passages binary", start, keep=["doc_id", "label"]).toPandas()
    got = got.sort_values("doc_id", kind="stable")
    y = (got["label"].to_numpy(np.float64) > 0).astype(np.float64)
    if len(set(y)) < 2:
        return None
    bags = [np.frombuffer(b, "<f2").reshape(-1, DIMS) for b in got["passages"]]
    random = np.random.default_rng(7)
    order = random.permutation(len(bags))
    parts = cycle([order[i:i + 256] for i in range(0, len(order), 256)])

    def slope(flat):
        part = next(parts)
        model = AttentionModel.unpack(flat.astype(np.float32))
        h = np.vstack([bags[i] for i in part]).astype(np.float32)
        starts = np.cumsum([0, *(len(bags[i]) for i in part[:-1])])
        _, weight, mean, gate, valve, sizes = model.attend(h, starts)
        total = np.add.reduceat(weight, starts)
        weight, mean = weight / np.repeat(total, sizes), mean / total[:, None]
        p = sigmoid(mean @ model.score + model.offset)
        miss = ((p - y[part]) / len(part)).astype(np.float32)
        pull = (h @ model.score) * np.repeat(miss, sizes)
        energy = weight * (pull - np.repeat(np.add.reduceat(weight * pull, starts), sizes))
        back = energy[:, None] * model.attention
        return np.concatenate([
            ((back * valve * (1 - gate ** 2)).T @ h).ravel(),
            ((back * gate * valve * (1 - valve)).T @ h).ravel(),
            energy @ (gate * valve), miss @ mean, [miss.sum()]]) + 1e-5 * flat

    first = random.normal(0, 0.3, 2 * GATES * DIMS + GATES + DIMS + 1)
    first[-DIMS - 1:] = 0
    return AttentionModel.unpack(descend(slope, first, steps, 0.05).astype(np.float32))


def score(documents: DataFrame, model: AttentionModel | None,
          keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, 0 to 1 (higher: good quality likelier), and ``predicted``.

    ``predicted`` is 1 from a score of 0.3. Attention weighs all passages of 64
    words, however long the text is. Only the text counts, so equal
    texts get equal scores; null scores like an empty text. With no model
    (labels of one kind only) every document scores 0.5.
    """
    def start():
        def compute(texts):
            if model is None:
                return [0.5] * len(texts), [1] * len(texts)
            p = model.scores(utf8(texts))
            return p, (p >= MIN_SCORE).astype(np.int32)
        return compute

    return add_columns(documents, ["text"], "score double, predicted int", start, keep)


def scored_with_fold(scored: DataFrame) -> DataFrame:
    """Scores per document, marked where the document was held out from training."""
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", "predicted",
                         F.lit(MIN_SCORE).alias("threshold"))
