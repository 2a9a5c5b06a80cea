"""URL rules against SQL and against a plain reading of the rules."""

from __future__ import annotations

import pytest

from tessera.llm import url_rules
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pages_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(url_rules.judge_pages(spark, data), url_rules.JUDGE_PAGES_SQL, data) > 0


def plain_verdict(url, rules):
    """Longest fitting rule by trying every rule in turn."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    best = None
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = host and (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path)
        if fits and (best is None or (len(rule), verdict) > (len(best[1]), best[0])):
            best = (verdict, rule)
    return host, path, best and best[1], best[0] if best else "allow"


URLS = [
    None, "", "no scheme", "http://", "http:///en/", "HTTP://WWW.Example.COM/en/1", "x://www.example.com", "x://com",
    "http://example.com/en", "http://example.com/en/", "http://notexample.com/en/a", "http://a.b.example.com/en/?q=/fr/",
    "http://example.com?x=/en/", "http://example.com#/en/", "http://É.net/es/é", "http://net/fr/a://b", "http://a.net/ES/",
    "http://example.com:80/en/", "http://a..com/", "http://.com/", "http://com./", "http://x.org/shop", "http://x.org/shopping",
    "http://" + "a." * 3000 + "com/" + "b/" * 50_000, "http://a.net/es/\nb", "http://a.net/es/\nb",
]
RULES = url_rules.PAGE_RULES + [("block", "x.org/shop"), ("allow", "x.org/shop"), ("allow", "x.org/shopping"), ("block", "org")]


def test_rules_on_odd_urls(spark):
    rows = [(k % 3 or None, u, "kept") for k, u in enumerate(URLS)]
    frame = spark.createDataFrame(rows, "id long, url string, Host string")
    got = url_rules.apply_url_rules(frame, spark.createDataFrame(RULES, "verdict string, rule string"))
    assert got.columns == ["id", "url", "host", "path", "rule", "verdict"]
    want = [(i, u, *plain_verdict(u, RULES)) for i, u, _ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_no_rules_and_no_urls(spark):
    none = spark.createDataFrame([], "verdict string, rule string")
    frame = spark.createDataFrame([("http://a.com/",), ("http://a.com/",)], "url string")
    rows = url_rules.apply_url_rules(frame, none, default="block").collect()
    assert [tuple(r) for r in rows] == [("http://a.com/", "a.com", "/", None, "block")] * 2
    assert url_rules.apply_url_rules(frame.limit(0), none).count() == 0


def test_rules_whose_digests_start_alike(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "HASH_PREFIX_DIGITS", 1)  # most of the rules then meet urls of others
    rules = [("block", f"site{n}.org/") for n in range(40)] + [("allow", "org/")]
    urls = spark.createDataFrame([(f"http://www.site{n}.org/a",) for n in range(60)] * 2, "url string")
    rows = url_rules.apply_url_rules(urls, spark.createDataFrame(rules, "verdict string, rule string")).collect()
    assert len(rows) == 120
    for r in rows:
        n = int(r.host.split(".")[1][4:])
        assert (r.rule, r.verdict) == ((f"site{n}.org/", "block") if n < 40 else ("org/", "allow"))
