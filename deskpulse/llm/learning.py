"""Labelled samples of bounded size and a small optimiser for the text models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column | str) -> Column:
    """Fold 0 to 4 of a document; fold 0 is held out from all training."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                   else doc_id.cast("string")) % FOLDS


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents outside fold 0.

    The sample is drawn from the labels by hash, so that it is the same in
    every run, and its bound makes it safe to broadcast against the documents.
    Of several texts with the same id only the first in order counts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                           & (fold("doc_id") != 0))
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray,
            steps: int, rate: float) -> np.ndarray:
    """Minimise by Adam steps whose length falls linearly to zero."""
    at, mean, square = start.astype(np.float64), 0.0, 0.0
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope * slope
        length = rate * (1 - (step - 1) / steps)
        at = at - (length * (mean / (1 - 0.9 ** step))
                   / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
    return at
