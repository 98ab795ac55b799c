"""URL filters against a search through all rules."""

import random
import re

import pytest

from fleetscope.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("b.example.com", "", "block"),
         ("net", "/e", "block"), ("net", "/en/long/path", "allow"), ("ünï.org", "/ä", "block"), (None, "/", "block"), ("", "/", "block"), ("org", "en", "block"), ("org", "/", None)]


def judged_by_hand(url):
    host = path = ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and p is not None and v and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def urls():
    draw = random.Random(1)
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "myexample.com", "x.b.example.com", "net", "a.net", "ünï.org", "org", "example.com.", "", "a..net", "com:80"]
    ends = ["", "/", "/en", "/en/", "/en/long/path/on", "/e?x=/en/", "?q=/en/", "#/en/", "/ä/b", "/EN/", "/" + "x" * 5000]
    return [None, "", "com/en/", "://", "http://", "a://b://example.com/en/", "http://a\nb.com/\n", *(f"http://{draw.choice(hosts)}{draw.choice(ends)}" for _ in range(400))]


@pytest.mark.parametrize("most_entries", [url_filter.MOST_ENTRIES, 0])
def test_longest_rule_decides(spark, most_entries):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls())], "page_id long, url string, path string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["row"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, rules, most_entries=most_entries).collect()}
    assert got == {i: judged_by_hand(u) for i, u in enumerate(urls())}


def test_equal_digests_are_told_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "digest", lambda text: len(text) % 2)
    path = tmp_path / "rules.parquet"
    url_filter.entries(spark.createDataFrame(RULES, "host string, path string, verdict string")).toPandas().to_parquet(path)
    index = url_filter.DigestArray(str(path))
    known = index.table["entry"].to_pylist()
    assert index.find(known).tolist() == list(range(len(known)))
    assert index.find(["no such entry", "", known[3]]).tolist() == [-1, -1, 3]


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [(r["rule"], r["verdict"]) for r in url_filter.judge(pages, none, otherwise="block").collect()] == [(None, "block")] * 2
    assert url_filter.judge(pages.where("page_id > 1"), none).count() == 0
