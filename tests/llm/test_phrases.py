"""Phrase counts and ranks against a count by hand-written loops. All texts are
made up for the tests."""

import collections
import random
import re

import pytest

from deskpulse.llm import phrases
from deskpulse.llm.automata import Automaton, merged

SMALL = {i: i + 32 for i in range(65, 91)}


def ranked_by_loops(documents, min_count, top):
    """What the operator returns, from a plain count of every phrase."""
    count, total = collections.Counter(), collections.Counter()
    for lang, text in documents:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for start in range(len(words)):
                for end in range(start + 1, min(start + 4, len(words)) + 1):
                    count[lang, tuple(words[start:end])] += 1
    candidates = {k: n for k, n in count.items() if len(k[1]) > 1 and n >= min_count}
    replaced = {(lang, words[i:i + k]) for (lang, words), n in candidates.items()
                for k in range(2, len(words)) for i in range(len(words) - k + 1)
                if 100 * n >= 80 * count[lang, words[i:i + k]]}
    found = collections.defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in replaced:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y)
                                        for k, (x, y) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, rows in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_texts():
    random.seed(3)
    words = ["Über", "tea", "TEA", "cup", "hot", "of", "a", "é", "x-1", "\x00", "."]
    texts = [" ".join(random.choices(words, k=random.randint(0, 60))) for _ in range(300)]
    texts += ["a cup of hot tea"] * 50 + ["", None, " \t ", "...", "one", "tea\tcup\r\nof tea"]
    texts.append("very long text " * 5000)
    return [(random.choice(["en", "de", None, "und", ""]), t) for t in texts]


@pytest.mark.parametrize("text_bytes, range_bytes", [(12 << 20, 8 << 20), (700, 300)])
def test_phrases_equal_a_plain_count(spark, tmp_path, monkeypatch, text_bytes, range_bytes):
    """Also with many small automata, cut into many ranges."""
    monkeypatch.setattr(phrases, "TEXT_BYTES", text_bytes)
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    rows = made_up_texts()
    (spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, size string")
     .repartition(5).write.parquet(f"{tmp_path}/t"))
    got = phrases.find_phrases(spark, spark.read.parquet(f"{tmp_path}/t"), top=25)
    assert {tuple(r) for r in got.collect()} == ranked_by_loops(rows, 30, 25)


def test_no_words_give_no_phrases(spark):
    for rows in ([], [("en", None), (None, ""), ("en", ". ! ")]):
        empty = spark.createDataFrame(rows, "lang string, text string")
        assert phrases.find_phrases(spark, empty).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    n = 9 * 10 ** 12
    counts = spark.createDataFrame(
        [("en", "", 0, 10 ** 14), ("en", "a", 1, n + 1), ("en", "b", 1, n + 2), ("en", "a b", 2, n)],
        "lang string, phrase string, size int, f long")
    assert phrases.rank_phrases(counts).first().score == 2000000 * n // (2 * n + 3)


def test_union_of_cut_automata_is_the_whole():
    texts = [b"a b c a b", b"b a. a b c", b"c c c c c c"]
    whole = phrases.text_automaton(texts, [b"x", b"y", b"x"])
    parts = list(whole.cut([whole.path(3), whole.path(3), whole.path(7), (b"zz",)]))
    assert [n for n, _ in parts] == [0, 2, 3]
    again = merged(Automaton.load(a.dump()) for _, a in reversed(parts))
    assert [again.path(i) for i in range(len(again.paths))] == [
        whole.path(i) for i in range(len(whole.paths))]
    assert again.counts.tolist() == whole.counts.tolist()
    single = phrases.text_automaton(texts[:1], [b"x"])
    assert merged([single, single, single]).counts.tolist() == (3 * single.counts).tolist()
