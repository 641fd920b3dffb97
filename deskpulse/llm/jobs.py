"""The corpus operators applied to the tables of a data folder.

Every job takes the session and the folder and returns one row per document or
page of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm import (decontaminate, language_id, licenses, near_duplicates, phrases, pieces,
                           quality_classifier, quality_rules, sharding, toxicity, url_filters,
                           vector_codes, warc)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = quality_classifier.fit(documents, read(spark, folder, "labels"))
    return quality_classifier.scored_with_fold(
        quality_classifier.score(documents, model, keep=["doc_id"]))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page by text, markup, address and host."""
    model = language_id.fit(read(spark, folder, "documents"))
    return language_id.identify_languages(spark, read(spark, folder, "pages"), model)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among eight shards."""
    return sharding.shard_index(read(spark, folder, "documents"), shards=8)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    return warc.archive_pages(spark, read(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of ids and decoded text."""
    model = pieces.read_model()
    documents = read(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode(documents, model, keep=["doc_id"])
    return pieces.digests(pieces.decode(encoded, model))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.fit(documents, read(spark, folder, "labels"))
    return quality_rules.judge(documents, model, keep=["doc_id"])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_licenses(
        read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.find_near_duplicates(spark, read(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.contamination(decontaminate.find_passages(
        spark, documents, read(spark, folder, "benchmark"), keep=["doc_id"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read(spark, folder, "labels"))
    return toxicity.grade(documents, model, keep=["doc_id"])


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return phrases.find_phrases(spark, read(spark, folder, "documents"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Short code and error of every usable vector, by codebooks learned from all of them."""
    return vector_codes.compress(spark, read(spark, folder, "embeddings"))


def page_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every web page, judged by its address."""
    return url_filters.filter_pages(spark, read(spark, folder, "pages"))
