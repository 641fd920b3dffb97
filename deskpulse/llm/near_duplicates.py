"""Similarity join of documents on the Jaccard coefficient of their five-word shingles.

1. Equal texts form one class, and only its first document goes on.
2. Texts that agree in a band of MinHash values share a bucket.
3. Within a bucket, MinHash values are compared a few at a time. A pair is
   dropped once the posterior probability that it reaches the threshold, given
   the values that agreed so far, falls below a tolerance.
4. The remaining pairs link their texts to candidate groups. Inside those, every
   pair that passes the same test is verified on the full shingle sets.

Pairs are never written out. Tasks report the number of links of each text and
a spanning forest of the links, both linear in the number of texts. A large
bucket or group is cut into blocks, and each two blocks meet in a task of their
own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.llm.batches import add_columns, sorted_groups, utf8
from deskpulse.llm.components import connected_components
from deskpulse.llm.decontaminate import words
from deskpulse.session import run_folder

SHINGLE = 5
THRESHOLD = 0.8
# 25 bands of 4 values miss a pair at the threshold with a chance of 2 in a million.
BANDS, BAND_VALUES = 25, 4
VALUES = BANDS * BAND_VALUES
STEP = 20
TOLERANCE = 1e-6
# Texts, and shingles in all, of one block of a bucket or group.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1_000_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2 ** 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2 ** 63, VALUES, np.uint64)
PLACES = _random.integers(0, 2 ** 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words; a shorter text is one run."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, object), categorize=False)
    count = max(1, len(hashes) - SHINGLE + 1)
    out = np.zeros(count, np.uint64)
    for place, factor in enumerate(PLACES[:len(hashes)]):
        out += hashes[place:place + count] * factor
    return np.unique(out ^ (out >> np.uint64(29)))


def minhash(found: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of the hash functions."""
    out = np.full(VALUES, 2 ** 64 - 1, np.uint64)
    for start in range(0, len(found), 2048):
        part = found[start:start + 2048]
        np.minimum(out, (part * FACTORS[:, None] + SHIFTS[:, None]).min(1), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many compared values how many must agree.

    With an even prior, the coefficient has a Beta posterior after m of n values
    agreed. Its chance to reach t is that of at most m successes in n + 1 trials
    of probability t.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def survivors(one: np.ndarray, others: np.ndarray, rows: np.ndarray,
              least: list[tuple[int, int]]) -> np.ndarray:
    """The ``rows`` of ``others`` that may still reach the threshold with ``one``."""
    agreed = np.zeros(len(rows), np.int64)
    for n, m in least:
        agreed += (others[rows, n - STEP:n] == one[n - STEP:n]).sum(1)
        left = agreed >= m
        rows, agreed = rows[left], agreed[left]
        if not len(rows):
            break
    return rows


def _tiles(df: DataFrame, by: str, blocks: Column) -> DataFrame:
    """Send each text of a large group to one tile for each block of the group."""
    return (df.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other")
            .repartition(by, "low", "high").sortWithinPartitions(by, "low", "high"))


def candidate_links(buckets: DataFrame, threshold: float) -> DataFrame:
    """A spanning forest (``a``, ``b``) of the pairs in each bucket that survive pruning."""
    least = least_matches(threshold, TOLERANCE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_groups(batches, ["bucket", "low", "high"]):
            ids = rows.column(rows.schema.get_field_index("id")).to_numpy()
            values = np.frombuffer(b"".join(
                rows.column(rows.schema.get_field_index("signature")).to_pylist()),
                np.uint32).reshape(-1, VALUES)
            a, b = [], []
            for start, end in zip(starts, np.append(starts[1:], len(ids)), strict=True):
                unseen = np.arange(start, end)
                while len(unseen) > 1:
                    reached, unseen = [unseen[0]], unseen[1:]
                    while reached and len(unseen):
                        one = reached.pop()
                        near = survivors(values[one], values, unseen, least)
                        if len(near):
                            a += [ids[one]] * len(near)
                            b += ids[near].tolist()
                            reached += near.tolist()
                            unseen = np.setdiff1d(unseen, near, assume_unique=True)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()),
                                              "b": pa.array(b, pa.int64())})

    return buckets.mapInArrow(run, "a long, b long")


def verified_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Exact links within candidate groups.

    Returns, for every text and tile with a link, ``id``, the number of linked
    texts and of their documents, and ``root``, one linked text for all that
    hang together in the tile.
    """
    least = least_matches(threshold, TOLERANCE)

    def links(sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray, across: bool):
        sizes = np.array([len(s) for s in sets])
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        parts = np.split(places, np.cumsum(sizes)[:-1])
        values = np.vstack([minhash(s) for s in sets])
        texts, documents = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
        root = np.arange(len(sets))
        mark = np.zeros(places.max() + 1, bool)
        order = np.arange(len(sets))
        for one in range(len(sets) - 1):
            rows = order[one + 1:]
            if across:
                rows = rows[block[rows] != block[one]]
            near = (np.minimum(sizes[rows], sizes[one])
                    >= threshold * np.maximum(sizes[rows], sizes[one]) - 1e-9)
            rows = survivors(values[one], values, rows[near], least)
            if not len(rows):
                continue
            mark[parts[one]] = True
            shared = np.add.reduceat(mark[np.concatenate([parts[r] for r in rows])].astype(np.int64),
                                     np.cumsum(np.append(0, sizes[rows[:-1]])))
            mark[parts[one]] = False
            rows = rows[shared >= threshold * (sizes[rows] + sizes[one] - shared) - 1e-9]
            if not len(rows):
                continue
            texts[one] += len(rows)
            documents[one] += copies[rows].sum()
            texts[rows] += 1
            documents[rows] += copies[one]
            joined = np.unique(root[np.append(rows, one)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return texts, documents, root

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_groups(batches, ["component", "low", "high"]):
            get = lambda name: rows.column(rows.schema.get_field_index(name))
            ids, copies, block = (get(n).to_numpy() for n in ("id", "copies", "block"))
            across = get("low").to_numpy() != get("high").to_numpy()
            out = []
            for start, end in zip(starts, np.append(starts[1:], len(ids)), strict=True):
                # A row that the input repeats counts once.
                at = start + np.unique(ids[start:end], return_index=True)[1]
                sets = [shingles(t) for t in utf8(get("text").take(pa.array(at)))]
                texts, documents, root = links(sets, copies[at], block[at], across[start])
                linked = texts > 0
                out.append([ids[at][linked], texts[linked], documents[linked],
                            ids[at][root][linked]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)],
                names=["id", "texts", "documents", "root"])

    return groups.mapInArrow(run, "id long, texts long, documents long, root long")


def _content(text: str) -> Column:
    """A digest that stands for the whole text."""
    return F.unhex(F.sha2(text, 256))


def _classified(spark: SparkSession, documents: DataFrame, threshold: float) -> DataFrame:
    """The result of ``find_near_duplicates`` with the digest of each text.

    ``class_content`` is the digest of the text that stands for the class. Texts
    are told apart by a number made from their digest, as one id may come with
    several texts.
    """
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def start():
        def compute(texts: pa.Array):
            sets = [shingles(t) for t in utf8(texts)]
            return ([len(s) for s in sets],
                    [minhash(s).tobytes() if len(s) else None for s in sets])
        return compute

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            _content("text").alias("content"))
    no_id = F.isnull("doc_id")
    signed = stored(add_columns(rows, ["text"], "size int, signature binary", start,
                                keep=["doc_id", "content"]), "signatures")
    texts = stored(
        signed.where("size > 0").groupBy("content")
        .agg(F.min(F.struct(no_id, "doc_id", "size", "signature")).alias("first"),
             # All rows of a text without an id count as one document.
             (F.count_distinct("doc_id") + F.max(no_id.cast("int"))).alias("copies"))
        .select("content", F.xxhash64("content").alias("id"), "first.doc_id", "first.size",
                "first.signature", "copies"), "texts")

    # A bucket needs two texts, and of buckets with the same texts one is enough.
    width = 4 * BAND_VALUES
    band = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width))
        for i in range(BANDS)])).alias("bucket")
    banded = texts.select("id", band)
    shared = stored(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"),
             F.bit_xor(F.xxhash64(F.lit("second"), "id")).alias("y"))
        .where("members > 1").groupBy("members", "x", "y").agg(F.min("bucket").alias("bucket"))
        .select("bucket", "members"), "buckets")
    buckets = (banded.join(shared, "bucket").join(texts.select("id", "signature"), "id"))
    candidates = connected_components(spark, candidate_links(
        _tiles(buckets, "bucket", F.ceil(F.col("members") / BLOCK_TEXTS)), threshold))

    grouped = stored(candidates.join(texts.select("id", "doc_id", "content", "size", "copies"),
                                     "id"), "candidates")
    blocks = stored(grouped.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS),
        F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("needed")), "blocks")
    members = (grouped.join(blocks, "component")
               .select("id", F.col("doc_id").alias("first_id"), F.col("content").alias("first"),
                       "component", "copies", "needed")
               .join(rows, F.expr("content = first and doc_id <=> first_id"))
               .drop("doc_id", "content", "first_id", "first"))
    links = stored(verified_links(_tiles(members, "component", F.col("needed")), threshold),
                   "links")

    classes = stored(connected_components(spark, links.select(
        F.col("id").alias("a"), F.col("root").alias("b"))), "components")
    heads = stored(classes.join(texts.select("id", "doc_id", "content"), "id").groupBy("component")
                   .agg(F.min(F.struct(no_id, "doc_id", "content")).alias("head")), "heads")
    classes = classes.join(heads, "component").select("id", "head")
    counts = links.groupBy("id").agg(F.sum("texts").alias("texts"),
                                     F.sum("documents").alias("documents"))
    known = stored(
        texts.join(classes, "id", "left").join(counts, "id", "left")
        .select("content", F.coalesce("head.doc_id", "doc_id").alias("class_id"),
                F.coalesce("head.content", "content").alias("class_content"),
                F.col("doc_id").alias("copy_of"), F.coalesce("texts", F.lit(0)).alias("n_links"),
                (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_partners")),
        "classes")
    none = F.lit(0).cast("long")
    return (signed.select("doc_id", "content").join(known, "content", "left")
            .select("doc_id", "content", F.coalesce("class_content", "content").alias("class_content"),
                    F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("copy_of", "doc_id").alias("copy_of"),
                    F.coalesce("n_links", none).alias("n_links"),
                    F.coalesce("n_partners", none).alias("n_partners")))


def find_near_duplicates(spark: SparkSession, documents: DataFrame,
                         threshold: float = THRESHOLD) -> DataFrame:
    """The near-duplicate class and the number of links of every document.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    coefficient of at least ``threshold`` (0.8; lower ones need more bands).
    Returns ``doc_id``, ``class_id`` (the smallest id among all documents that
    links and equal texts connect), ``copy_of`` (the smallest id with the same
    text), ``n_links`` (linked texts that differ from this one) and
    ``n_partners`` (other documents linked to this one, equal texts included).
    Texts without words, null and empty ones among them, stand alone. Rows with
    a null id take part like others, but name a class only if none of its rows has
    an id. Repeated rows are returned as often as they came.
    """
    return _classified(spark, documents, threshold).drop("content", "class_content")


def keep_one_of_each(spark: SparkSession, documents: DataFrame,
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays.

    A row with a null id stays only if its class has no other. Of rows with the
    same id and text, one stays. Texts without words are in no class. All
    columns are returned as they came.
    """
    keys = ["__id", "__content"]
    surplus = (_classified(spark, documents, threshold)
               .where("not (doc_id <=> class_id and content <=> class_content)")
               .select(F.col("doc_id").alias("__surplus"), F.col("content").alias("__of")))
    first = Window.partitionBy(*keys).orderBy(*keys)
    return (documents.withColumns({"__id": F.col("doc_id").cast("long"),
                                   "__content": _content("text")})
            .join(surplus, F.expr("__id <=> __surplus and __content = __of"), "left_anti")
            .withColumn("__row", F.row_number().over(first)).where("__row = 1")
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
