"""Rules and learned path templates for page addresses. All addresses are made
up for the tests."""

import pytest

from deskpulse.llm import url_filters

SCHEMA = "page_id long, url string, template int, bad string"


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.NET/x?y#z", "a.net", "/x", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?/q", "a.net", "", None, "allow"),
    ("http://fishnet/x", "fishnet", "/x", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("//x http://b.example.net/en/1://c", "b.example.net", "/en/1://c", "example.net/en/", "allow"),
    ("http://b.example.net/en", "b.example.net", "/en", "net/", "block"),
    ("http://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
    ("http://example.com/de/\n1", "example.com", "/de/\n1", "example.com/de/", "block"),
    ("http://É.ORG/fr/A", "É.org", "/fr/A", "org/fr/", "allow"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, 5, "x"), (1, url, 5, "x")], SCHEMA)
    got = url_filters.filter_pages(spark, pages).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [(host, path, rule, verdict)] * 2


def test_empty_table(spark):
    assert url_filters.filter_pages(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_labelled_addresses_condemn_their_template_only(spark):
    """Half of the addresses are labelled; the others are judged by their template."""
    urls = [f"http://h.test/{part}/{i}/{page}" for part in ("shop", "win", "news", "prize")
            for i in range(40) for page in ("view", "print")]
    urls += ["http://other.test/win/1/view"]
    pages = spark.createDataFrame([(i, u, 0, "") for i, u in enumerate(urls)], SCHEMA)
    labels = spark.createDataFrame([(i, "/win/" in u or "/prize/" in u) for i, u in enumerate(urls)
                                    if i % 4 < 2 and "h.test" in u], "page_id long, bad boolean")
    got = url_filters.filter_pages(spark, pages, labels=labels).collect()
    assert len(got) == len(urls)
    blocked = {urls[r.page_id] for r in got if r.verdict == "block"}
    assert blocked == {u for u in urls if "h.test/win/" in u or "h.test/prize/" in u}
    assert {r.template for r in got if r.host == "h.test"} == {
        "/prize|win/*/print|view", "/news|shop/*/print|view"}


def test_branches_with_other_labels_stay_apart():
    def branch(segment, bad, good, unlabelled):
        return {"segment": segment, "bad": bad, "good": good, "unlabelled": unlabelled}

    names = url_filters.merge_branches([branch("de", 9, 0, 0), branch("en", 0, 0, 30),
                                        branch("fr", 0, 0, 9), branch("*", 0, 1, 0)])
    assert names == ["de", "en|fr", "en|fr", "*"]


def test_very_deep_and_long_paths(spark):
    urls = ["http://d.test/" + "a/" * 3000, "http://d.test/" + "b" * 100000, "http://d.test//"]
    got = url_filters.filter_pages(
        spark, spark.createDataFrame([(i, u, 0, "") for i, u in enumerate(urls)], SCHEMA)).collect()
    assert {(r.page_id, "http://d.test" + r.path, r.verdict) for r in got} == {
        (i, u, "allow") for i, u in enumerate(urls)}
