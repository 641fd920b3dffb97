"""From raw documents to token ids: the stages of a training corpus in order.

``STAGES`` names the stages. Each takes the session, the documents that the
stage before kept and the data folder (for labels and benchmark texts). ``run``
writes every stage's result as Parquet in the shared work folder and reads it
again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import decontaminate, near_duplicates, pieces, quality_classifier, quality_rules
from deskpulse.llm.jobs import read
from deskpulse.session import run_folder


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame],
               condition: str) -> DataFrame:
    """The documents that meet ``condition`` on the columns that ``judge`` adds.

    Meanwhile other columns have neutral names, so that none is overwritten by
    an added one.
    """
    plain = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in plain.items()]))
    return judged.where(condition).select(*[F.col(name).alias(c) for c, name in plain.items()])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.fit(docs, read(spark, folder, "labels"))
    return keep_where(docs, lambda d: quality_rules.judge(d, model), "kept")


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier expects to be bad.

    It learns from the whole documents table, as the rules leave few bad examples.
    """
    model = quality_classifier.fit(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return keep_where(docs, lambda d: quality_classifier.score(d, model), "predicted = 1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate class, and one of repeated rows."""
    return near_duplicates.keep_one_of_each(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    benchmark = read(spark, folder, "benchmark")
    return keep_where(docs, lambda d: decontaminate.find_passages(spark, d, benchmark),
                      "size(hit_spans) = 0")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = pieces.encode(docs, pieces.read_model(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("piece_ids"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
