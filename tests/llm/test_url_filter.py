"""Page verdicts and exact membership against plain Python, over made-up hosts and addresses."""

import random

from storepulse.llm import url_filter
from storepulse.llm.url_filter import Rule, judge_urls, mark_listed


def test_listed_keys_are_told_exactly(spark, monkeypatch):
    rng = random.Random(13)
    keys = [f"host{i}.made.up" for i in range(2000)]
    listed = rng.sample(keys, 500) + ["elsewhere", None]
    rows = [(k, i, "own") for i, k in enumerate(keys + keys[:50])] + [(None, -1, "own"), ("", -2, "own")]
    df = spark.createDataFrame(rows, "key string, a int, b string")
    wanted = spark.createDataFrame([(k,) for k in listed], "key string")
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 6)  # so that many mistakes make a long cascade
    for at_once in (10_000_000, 400):  # in one part, and in several
        monkeypatch.setattr(url_filter, "KEYS_AT_ONCE", at_once)
        found = mark_listed(df, "key", wanted, "found").collect()
        assert sorted((r["a"], r["found"]) for r in found) == sorted((i, k is not None and k in listed) for k, i, _ in rows)
    assert not any(r["found"] for r in mark_listed(df, "key", wanted.where("false"), "found").collect())


def test_verdicts(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "b.net", "/en/"), Rule("allow", "c.b.net", "/"), Rule("block", "a.org", "/x")]
    expected = {
        "http://A.Net/q?x#y": ("a.net", "/q", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://www.b.net/en/1": ("www.b.net", "/en/1", "b.net/en/", "allow"),
        "http://c.b.net/en/": ("c.b.net", "/en/", "b.net/en/", "allow"),
        "http://c.b.net/de": ("c.b.net", "/de", "c.b.net/", "allow"),
        "http://bb.net/en/?://": ("bb.net", "/en/", "net/", "block"),
        "//a.org/xyz": ("", "", None, "allow"),
        "s://a.org/xyz": ("a.org", "/xyz", "a.org/x", "block"),
        "http://ba.org/xyz": ("ba.org", "/xyz", None, "allow"),
        "http://free-bets.org/\n": ("free-bets.org", "/\n", None, "block"),
        "http://alphabets.org#/x": ("alphabets.org", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(u, "own", "own") for u in expected] + [("http://a.net", "own", "own")]
    pages = spark.createDataFrame(rows, "url string, host string, listed string")
    found = judge_urls(pages, rules=rules).collect()
    assert len(found) == len(rows)
    assert {r["row"]["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == expected
    assert judge_urls(pages.where("false")).collect() == []
