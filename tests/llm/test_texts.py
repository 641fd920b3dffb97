"""Operators on single texts against plain Python versions, with odd rows.

All texts, labels and pages here are made up for the tests.
"""

import base64
import hashlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from deskpulse.llm import (decontaminate, language_id, learning, licenses, pieces,
                           quality_classifier, quality_rules, sharding, toxicity, warc)

DOCS = "doc_id long, text string, kept string, N_words int"
ODD = [None, "", " ", "\n\n", "a", "  two  spaces ", "▁marked▁", "é ü\x00\x0b x",
       "one two three four five " * 30, "line\nline\nother\nline\n", "#*$ %&| <>", "日本語 テキスト",
       "long " + "word" * 3000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)


def prose(seed, n, words=("river", "stone", "quiet", "amber", "field", "walks", "under", "light")):
    r = random.Random(seed)
    return " ".join(r.choice(words) + r.choice(["", "s", "ed"]) for _ in range(n))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_piece_ids_and_texts_equal_the_library(spark):
    model = pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = [*ODD, *(prose(i, 60) + "  end " for i in range(20))]
    found = by_id(pieces.decode(pieces.encode(table(spark, texts), model), model))
    for i, text in enumerate(texts):
        assert found[i].piece_ids == library.encode(text or "")
        assert found[i].decoded == library.decode(library.encode(text or ""))
        assert found[i].kept == "clash"


def test_quality_counts_equal_a_plain_count(spark):
    texts = [*ODD, prose(1, 300), prose(2, 40) + " " + prose(2, 40)]
    found = by_id(quality_rules.judge(table(spark, texts), None))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {p for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1
                 for p in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed, row.kept) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), failed, not failed)


@pytest.fixture(scope="module")
def labelled(spark):
    """Good prose, prose with symbols after every word, and some with insults."""
    rows, labels = [], []
    for i in range(400):
        text, bad, toxic = prose(i, 40 + i % 90), i % 4 == 0, i % 5 == 0
        if bad:
            text = text.replace(" ", "%%% ")
        if toxic:
            text = text.replace("amber", "idiot")
        rows.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def share_right(labelled, judged, label, column):
    rows = (judged.join(labelled[1], "doc_id")
            .where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect())
    assert len(rows) > 50
    return sum(int(r[column]) == r[label] for r in rows) / len(rows)


def test_models_are_right_on_held_out_documents(labelled):
    docs, labels = labelled
    rules = quality_rules.judge(docs, quality_rules.fit(docs, labels))
    bags = quality_classifier.score(docs, quality_classifier.fit(docs, labels))
    severity = toxicity.grade(docs, toxicity.fit(docs, labels))
    assert share_right(labelled, rules, "quality", "kept") > 0.95
    assert share_right(labelled, bags, "quality", "predicted") > 0.95
    assert share_right(labelled, severity, "toxic", "toxic") > 0.95
    assert severity.where("severity > 0 and expected_severity < 0.5").count() == 0


def test_models_take_odd_texts_and_missing_labels(spark, labelled):
    docs, labels = labelled
    odd, none = table(spark, ODD), labels.where("doc_id < 0")
    scores = quality_classifier.score(odd, quality_classifier.fit(docs, labels)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.grade(odd, toxicity.fit(docs, labels)).count() == len(ODD)
    for module in (quality_rules, quality_classifier, toxicity):
        assert module.fit(docs, none) is None
    assert {r.score for r in quality_classifier.score(odd, None).collect()} == {0.5}
    assert toxicity.grade(odd.limit(0), None).count() == 0


@pytest.mark.parametrize("max_words", [2_000_000, 30])
def test_benchmark_passages_equal_a_plain_search(spark, max_words):
    items = [(1, prose(50, 30)), (2, prose(51, 12)), (3, "Only four words here"), (4, None),
             (5, "..."), (6, prose(50, 30)), (None, prose(52, 20))]
    texts = [*ODD, prose(7, 50) + " " + items[0][1].upper().replace(" ", ", ")[20:] + prose(8, 9),
             "x only FOUR words: here only four words here", items[1][1], prose(9, 400), "x " + items[-1][1]]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontaminate.contamination(decontaminate.find_passages(
        spark, table(spark, texts), benchmark, max_words=max_words)))
    for i, text in enumerate(texts):
        words, hit, which = split(text), set(), set()
        for item, passage in items:
            pattern = split(passage)
            n = min(10, len(pattern))
            for a in range(len(pattern) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == pattern[a:a + n]:
                        hit |= set(range(b, b + n))
                        which |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, which))).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(words), len(hit), len(which), digest, bool(hit))


def jump(key, shards):
    """The published loop, for comparison."""
    shard, target = -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        target = int((shard + 1) * (2.0 ** 31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_jump_hash_equals_the_published_loop(spark, shards):
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, *random.Random(3).sample(range(10 ** 15), 300)]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    for row in df.select("key", sharding.jump_hash(F.col("key"), shards).alias("shard")).collect():
        assert row.shard == jump(row.key % 2 ** 64, shards)


def test_slots_have_no_gaps_and_a_new_shard_only_takes_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 20)
    df = spark.range(3000).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"),
                                  F.lit("x").alias("slot"))
    rows = sharding.assign_shards(df, "doc_id", 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 250 < len(slots) < 500
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert 200 < sum(r.grown_shard == 8 for r in rows) < 480


def test_archived_pages_come_back(spark):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é" * 90_000, "<p>b</p>\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(9 - i, "http://x.example/\r\n a", h)
                                   for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(spark, pages).collect()}
    first = {}
    for i, h in reversed(list(enumerate(html))):
        first.setdefault(h or "", 9 - i)
    for i, h in enumerate(html):
        data, origin = (h or "").encode(), first[h or ""]
        assert tuple(found[9 - i]) == (
            9 - i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
            "response" if origin == 9 - i else "revisit", None if origin == 9 - i else origin)
    assert warc.archive_pages(spark, pages.limit(0)).count() == 0


def test_reader_rejects_damaged_archives():
    one, two = warc.record("urn:a", None, b"first", None), warc.record("urn:b", "u", b"", None)
    assert [r["payload"] for r in warc.read_records(io.BytesIO(one + two))] == [b"first", b""]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO((one + two)[:-30])))


def test_licences_are_found_by_likeness(spark):
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100)
    texts = [*ODD, prose(1, 50) + "\nreleased under the MIT licence\n" + prose(2, 9),
             prose(1, 50) + "\nReleased under the MIT License!\n" + prose(2, 9),
             "x\n\n" + mit.replace(" copy", "\ncopy").replace("rights", "right") + "\n\n" + prose(3, 50),
             "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0"]
    found = by_id(licenses.find_licenses(table(spark, texts)))
    got = [found[len(ODD) + i].licenses for i in range(4)]
    assert got == [[], ["MIT"], ["MIT"], ["Apache-2.0", "CC-BY-NC-4.0"]]
    assert all(found[i].licenses == [] and found[i].license is None for i in range(len(ODD)))


def test_licences_are_found_among_other_words(spark):
    apache = next(t for n, t in licenses.TEMPLATES if n == "Apache-2.0" and len(t) > 100)
    texts = ["Copyright 2020 Jane Doe. Released under the MIT License.",
             prose(1, 300) + " released under the MIT License " + prose(2, 300),
             prose(3, 40) + " " + apache.replace("file", "nice file") + " " + prose(4, 40),
             prose(5, 9) + " licensed under\nCC BY-SA 4.0 and released under the MIT License",
             prose(6, 40) + " released under the MIT licence " + prose(7, 40)]
    found = by_id(licenses.find_licenses(table(spark, texts)))
    assert [found[i].licenses for i in range(len(texts))] == [
        ["MIT"], ["MIT"], ["Apache-2.0"], ["CC-BY-SA-4.0", "MIT"], []]


def test_each_notice_gives_its_own_licence_only(spark):
    gnu = "Note: this work is licensed under the GNU {} Public License"
    more = [("GPL-3.0", gnu.format("General") + " v3"), ("GPL-2.0", gnu.format("General") + ", v. 2.0"),
            ("GPL-1.0-or-later", gnu.format("General"))]
    cases = [*licenses.TEMPLATES, *more]
    found = by_id(licenses.find_licenses(table(
        spark, [prose(i, 20) + " " + text + " " + prose(i, 20) for i, (_, text) in enumerate(cases)])))
    assert [found[i].licenses for i in range(len(cases))] == [[name] for name, _ in cases]


def test_page_language_uses_all_evidence(spark):
    words = {"en": ("the", "house", "with", "water"), "de": ("das", "haus", "mit", "wasser")}
    docs = spark.createDataFrame([(i, prose(i, 80, words[k]), k) for i in range(60)
                                  for k in [("en", "de")[i % 2]]], "doc_id long, text string, lang string")
    rows = [(i, f"https://www.seite{i % 3}.example.de/x", f'<html lang="de"><p>{prose(i, 30, words["de"])}')
            for i in range(30)]
    rows += [(100 + i, f"https://page{i % 3}.example.com", f"<html LANG=en-GB><p>{prose(i, 30, words['en'])}")
             for i in range(30)]
    # Declared wrongly; without text; without anything.
    rows += [(200, "https://page1.example.com", f'<html lang="de"><p>{prose(5, 60, words["en"])}'),
             (201, "https://www.seite1.example.de", '<html lang="de"><script>the house with'),
             (202, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in
             language_id.identify_languages(spark, pages, language_id.fit(docs)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == "de" and found[100 + i].language == "en" for i in range(30))
    assert (found[200].language, found[201].language, found[201].text_language) == ("en", "de", None)
    assert 0 < found[202].probability <= 1


def test_a_labelled_sample_stays_bounded_when_ids_repeat(spark):
    docs = spark.createDataFrame([(i % 3, f"text {i:03}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(3)] * 2, "doc_id long, quality int")
    got = learning.labelled_sample(docs, labels, "quality", 10).collect()
    assert got and all(r.text == f"text {r.doc_id:03}" for r in got)
    assert len(got) == len({r.doc_id for r in got})


def test_word_order_counts_in_the_rules_features():
    one, other = (quality_rules.measure(t)[1] for t in (b"red fox runs home", b"home runs fox red"))
    words = slice(0, quality_rules.BUCKETS)
    assert (one[words] != other[words]).any()
    assert abs((one[words] ** 2).sum() - 7 / 8) < 1e-6


def test_licence_texts_are_found_by_the_notice_they_open_with(spark):
    isc = next(t for n, t in licenses.TEMPLATES if n == "ISC")
    zlib = next(t for n, t in licenses.TEMPLATES if n == "Zlib")
    texts = [f"ISC License\n\nCopyright (c) 2020, Jane Doe\n\n{isc}\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND "
             "THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.",
             "This software is provided 'as-is', without any express or implied warranty.\n\n"
             f"{zlib}\n\n1. The origin of this software must not be misrepresented.",
             "Available under CC BY-SA 3.0, that is, licensed under CC BY-SA 3.0"]
    found = by_id(licenses.find_licenses(table(spark, texts)))
    assert [found[i].licenses for i in range(3)] == [["ISC"], ["Zlib"], ["CC-BY-SA-3.0"]]
