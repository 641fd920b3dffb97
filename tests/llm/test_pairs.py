"""Near duplicates and connected components against plain versions; all texts are made up."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import near_duplicates
from deskpulse.llm.components import connected_components


def roots(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)]
    links += [(7, 7), (9, 8), (9, 8)] + [(r.randrange(1000, 1100),) * 2 for _ in range(5)]
    links += [(r.randrange(2000, 2200), r.randrange(2000, 2200)) for _ in range(120)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {row.id: row.component for row in connected_components(spark, df).collect()}
    assert found == roots(links)
    assert connected_components(spark, df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 7])
def test_every_link_is_found(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "?!", "one", "one", "One!", "a b c d e f"]
    for _ in range(12):
        base = [word() for _ in range(r.randrange(30, 200))]
        for _ in range(r.randrange(1, 12)):
            copy = list(base)
            for _ in range(r.randrange(0, 5)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[10:20]
    rows = [(i, t) for i, t in enumerate(texts)]
    r.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("clash"))
    found = {row.doc_id: row for row in near_duplicates.find_near_duplicates(spark, docs).collect()}

    def shingles(text):
        words = [w.decode() for w in near_duplicates.words((text or "").encode())]
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(len(texts)) if i != j and sets[i]
              and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    component = roots(linked)
    for i, text in enumerate(texts):
        partners = [j for a, j in linked if a == i]
        assert found[i].class_id == component.get(i, i)
        assert found[i].n_partners == len(partners)
        assert found[i].n_links == len({texts[j] for j in partners} - {text})


def test_stages_keep_columns_and_clean_documents(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(5))
    rows = [(i, " ".join(word() for _ in range(60)), "en", "s", 1) for i in range(30)]
    rows += [(100, rows[3][1], "en", "s", 1), (101, rows[4][1] + " more", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    assert set(kept.columns) == set(docs.columns)
    assert sorted(row.doc_id for row in kept.collect()) == list(range(30))


def test_repeated_rows_and_ids_leave_one_document_each(spark):
    word = lambda r: "".join(r.choice("abcdefghij") for _ in range(5))
    a, b, c = (" ".join(word(random.Random(k * 1000 + i)) for i in range(60)) for k in range(3))
    rows = [(5, a), (5, a), (5, b), (3, b), (None, c), (None, c), (7, None), (7, None), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("text", "doc_id")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(5, a), (3, b), (None, c), (7, None), (8, None), (9, "")], key=repr)


def test_stages_leave_columns_with_clashing_names_alone(spark, tmp_path):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(5))
    columns = ["kept", "Predicted", "hit_items", "n_words", "content"]
    leak = " ".join(word() for _ in range(20))
    rows = [(i, " ".join(word() for _ in range(60)) + (" " + leak if i == 3 else ""), *columns)
            for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *columns])
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert docs.columns == ["doc_id", "text", *columns]
    assert sorted(map(tuple, docs.collect())) == [row for row in rows if row[0] != 3]


def test_classifier_stage_drops_bad_documents_that_the_rules_keep(spark, tmp_path):
    r = random.Random(8)
    text = lambda letters, n: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(n))
    mixed = lambda good, bad: text("abcdefghij", 64 * good) + " " + text("qrstuvwxyz", 64 * bad)
    # Bad texts have passages of other letters; in the last one it is a small part of the text.
    rows = [(i, mixed(4, 0) if i % 2 else mixed(3 - i // 2 % 3, 1 + i // 2 % 3)) for i in range(400)]
    rows.append((1000, mixed(15, 1)))
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    ruled = corpus_pipeline.apply_quality_rules(spark, docs, folder)
    good = set(range(1, 400, 2))
    assert {row.doc_id for row in ruled.collect()} == good | {1000}
    kept = corpus_pipeline.classify_quality(spark, ruled, folder)
    assert {row.doc_id for row in kept.collect()} == good


def test_passages_of_benchmark_items_without_id_are_dropped(spark, tmp_path):
    leak = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(None, leak)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"so {leak} twelve"), (2, "so it is")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert [row.doc_id for row in kept.collect()] == [2]


def test_near_copies_of_texts_that_share_an_id_are_found(spark):
    word = lambda r: "".join(r.choice("abcdefghij") for _ in range(5))
    a, b, c = (" ".join(word(random.Random(k * 1000 + i)) for i in range(60)) for k in range(3))
    rows = [(5, a), (5, b), (6, a + " more"), (7, b + " more"), (8, c), (8, c + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(spark, docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [
        (5, 5, 1), (5, 5, 1), (6, 5, 1), (7, 5, 1), (8, 8, 1), (8, 8, 1)]
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(spark, docs).collect()]
    assert len(kept) == 3 and {(5, a), (5, b)} < set(kept)
