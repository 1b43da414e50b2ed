"""Page verdicts against a plain loop over all rules."""

import re

from termweave.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("com", "/de/", "allow"), ("bad.net", "", "block")]
URLS = [None, "", "no-scheme.org/x", "://", "http://", "https://EXAMPLE.org/es/a?b#c", "http://a.example.org/en/12", "x://example.org",
        "http://notexample.org/es/", "http://www.a.com/de/?q", "http://com/fr/x", "http://a.com/fr", "http://a.com?/fr/", "http://bad.net",
        "http://very.bad.net/any", "http://worse-bad.net/", "http://a..com/de/", "http://.org/", "http://ÄB.org/é", "a://b://c.org/",
        "http://x.org/" + "long/" * 5000, "http://" + "a." * 3000 + "com/de/", "line\nhttp://q.com/de/\n2"]


def expected(url):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else "allow"


def test_verdicts_equal_a_plain_loop(spark):
    rows = [(i % 20, u, "own") for i, u in enumerate(URLS + URLS[:6])] + [(None, URLS[5], "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules, "page_id", "url").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *expected(u))) for i, u, _ in rows)


def test_many_rules_and_none(spark):
    rules = spark.range(20_000).selectExpr("concat('site', id, '.net') host", "'/a' path", "'block' verdict")
    pages = spark.createDataFrame([(i, f"http://www.site{i}.net/{'ab'[i % 2]}") for i in range(200)], "id long, url string")
    got = {r.id: r.verdict for r in judge_urls(pages, rules, "id", "url").collect()}
    assert got == {i: "allow" if i % 2 else "block" for i in range(200)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "id", "url", "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules, "id", "url").count() == 0
