"""Every corpus job on empty tables, repeated rows, clashing columns and very
long texts. All rows are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from deskpulse.llm import jobs, near_duplicates, quality_classifier, sharding, toxicity

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int, "
                 "score string, label string, content int, code string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string, host int, language string, payload int",
    "embeddings": "vec_id long, embedding array<float>, label int, code int",
}
JOBS = [jobs.document_quality, jobs.page_languages, jobs.document_shards, jobs.page_archive,
        jobs.document_pieces, jobs.document_rules, jobs.document_licenses,
        jobs.document_near_duplicates, jobs.document_contamination, jobs.document_toxicity,
        jobs.document_phrases, jobs.vector_compression, jobs.page_filter, corpus_pipeline.run]


def write(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")


def words(seed, n, letters="abcdefghij"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write(spark, folder)
    return folder


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    texts = [None, "", " ", words(1, 30), words(1, 30), words(2, 30_000), "idiot " * 40, "x" * 200_000]
    rows = [(i, t, "en", None, 1, "s", "l", 2, "c") for i, t in enumerate(texts)]
    pages = [(i, "http://a.example/x", t, 1, "l", 2) for i, t in enumerate(texts)]
    write(spark, folder, documents=rows * 2 + [(None, *rows[3][1:])], pages=pages * 2,
          labels=[(i, i % 2, i % 2) for i in range(8)],
          embeddings=[(1, [1.0] * 8, 1, 1)] * 3, benchmark=[(1, None), (None, words(3, 20))])
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", [j for j in JOBS if j not in (
    jobs.document_phrases, corpus_pipeline.run, jobs.page_archive)])
def test_each_row_is_judged_also_when_repeated(spark, odd, job):
    table = "embeddings" if job is jobs.vector_compression else (
        "pages" if job in (jobs.page_languages, jobs.page_filter) else "documents")
    got = job(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/{table}.parquet").count()
    keys = got.columns[0]
    assert got.distinct().count() == got.select(keys).distinct().count() or job is jobs.document_shards


def test_the_pipeline_encodes_what_its_stages_keep(spark, odd):
    kept = corpus_pipeline.run(spark, odd).collect()
    assert kept and all(len(r.piece_ids) == r.n_tokens for r in kept)
    assert len({r.doc_id for r in kept}) == len(kept)


def test_rows_without_id_link_and_drop_like_others(spark):
    a, b = words(5, 60), words(6, 60)
    rows = [(None, a), (4, a + " more"), (None, b), (None, b + " more"), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(spark, docs).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in found) == [
        (0, 0, 0), (0, 0, 1), (0, 0, 1), (0, 4, 1), (4, 4, 1), (9, 9, 0)]
    kept = near_duplicates.keep_one_of_each(spark, docs).collect()
    assert {r.text for r in kept if r.doc_id} == {a + " more", None}
    assert len(kept) == 4 and sum((r.text or "").startswith(b) for r in kept) == 1


def test_size_and_checksum_of_shards(spark):
    texts = ["é", None, "", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in sharding.shard_index(docs, shards=8).collect():
        data = (texts[r.doc_id] or "").encode()
        assert r["size"] == len(data) + 1
        assert r.text_crc32 in (zlib.crc32(data), None)


def test_a_short_bad_part_counts_in_a_text_of_any_length(spark):
    """The same passages, in a text far beyond one block, get the same attention."""
    good, bad = "abcdefghij", "qrstuvwxyz"
    rows = [(i, words(i, 256, good) if i % 2 else words(i, 192, good) + " " + words(i, 64, bad))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    clean = words(1000, 64 * 300, good)
    part = words(1001, 64, bad)
    low, high = model.scores([(clean + " " + part).encode(), clean.encode()])
    assert low < 0.5 < high
    repeated = ((rows[0][1] + " ") * 2000).encode()
    assert model.scores([repeated])[0] == pytest.approx(model.scores([(rows[0][1] + " ").encode()])[0],
                                                        abs=1e-3)


def test_attention_doesn_t_depend_on_blocks(monkeypatch):
    r = np.random.default_rng(2)
    flat = r.normal(0, 1, 2 * 8 * quality_classifier.DIMS + 8 + quality_classifier.DIMS + 1)
    model = quality_classifier.AttentionModel.unpack(flat.astype(np.float32))
    texts = [words(i, n).encode() for i, n in enumerate([0, 1, 64, 65, 1000, 5000, 3])]
    whole = model.scores(texts)
    monkeypatch.setattr(quality_classifier, "BLOCK_PASSAGES", 7)
    assert model.scores(texts) == pytest.approx(whole, abs=1e-5)


def test_severity_model_equals_a_plain_sum(spark):
    rows = [(i, words(i, 20) + (" idiot moron" if i % 3 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    for r in toxicity.grade(docs, model).collect():
        found = r.text.split()
        total = sum(model.weights.get(p, 0) for w in found for p in
                    [w, *(w[:n] + "-" for n in (4, 5, 6, 7) if len(w) > n)])
        p = [1 / (1 + np.exp(t - 100 * total / (len(found) + 50))) for t in model.thresholds]
        assert r.expected_severity == pytest.approx(sum(p), abs=1e-6)
        assert r.toxic == (r.doc_id % 3 == 0)
