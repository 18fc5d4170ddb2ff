"""URL verdicts: rules against plain Python, and block decisions that follow links."""

from __future__ import annotations

import html
import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from rivalry.llm.urls import RULES, judge_urls, link_target, page_links

URLS = [None, "", "no scheme", "://", "HTTP://WWW.Example.NET/en/1", "http://example.net/en", "http://example.net/de/", "http://net/", "http://a.org/fr/x?q#f",
        "http://a.org/FR/x", "http://xexample.com/de/", "http://ÀB.example.com/de/?x=/", "http://h.net", "a://b?c://d.net/", "x://a.net#/", "http://a.b\n.net/\n"]


def expected(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = "".join(c.lower() if c.isascii() else c for c in re.split("[/?#]", rest, maxsplit=1)[0])
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_rules_equal_plain_python(spark):
    urls = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    none = spark.createDataFrame([], "url string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, none).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS)}


def test_block_decisions_follow_links(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://plain.com/a", '<link rel="canonical" href="http://bad.net/a">'),
            (2, "http://chain.com/b", '<meta http-equiv="refresh" content="0; url=http://plain.com/a">'),
            (3, "http://saved.com/c", '<link rel=canonical href=http://bad.net/c>'),
            (4, "http://good.org/fr/c", '<link href="http://saved.com/c" rel="canonical">'),  # an allow rule wins
            (5, "http://free.com/d", None),
            (6, "HTTP://PLAIN.com:80/a#top", ""),  # another spelling of page 1
            (9, "http://www.plain.com/a", ""),  # nothing states that this is page 1
            (7, "http://bad.net/c", ""),  # its own rule comes first
            (8, None, '<link rel="canonical" href="/x">'),
        ],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.verdict for r in judge_urls(pages.select("page_id", "url"), page_links(pages)).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "block", 8: "allow", 9: "allow"}
    assert judge_urls(pages.limit(0), page_links(pages.limit(0))).count() == 0


def test_links_resolve_as_in_the_standard_library(spark):
    pages = ["http://a.com/x/y/z.html?q=1", "https://a.com", "http://a.com/x/"]
    links = ["../b", "../../../b", "./c/./d", "?a=1&amp;b=2", "/p/../q", "//h.org/r", "s?next=http://b.net/", "/t&#x2F;u", "..", "http://b.net/&amp;lt;x", "v/w.x"]
    rows = spark.createDataFrame([(p, k) for p in pages for k in links], "url string, link string")
    for r in rows.select("*", link_target(F.col("url"), F.col("link")).alias("target")).collect():
        assert r.target == urljoin(r.url, html.unescape(r.link)), (r.url, r.link)
    none = spark.createDataFrame([("http://a.com/", "#top"), ("http://a.com/", "mailto:x"), (None, "/x"), ("x", "y")], "url string, link string")
    assert none.where(link_target(F.col("url"), F.col("link")).isNotNull()).count() == 0


def test_components_equal_a_plain_union_find(spark):
    rng = random.Random(15)
    urls = [f"http://{rng.choice(['bad.net', 'x.com', 'y.com', 'z.com', 'good.org/fr'])}/{i}?a=1&b={i}" for i in range(120)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(70)]
    group = {u: u for u in urls}
    for a, b in links:
        old, new = group[a], group[b]
        group = {u: new if g == old else g for u, g in group.items()}
    rule = {u: expected(u)[2:] for u in urls}

    def verdict(u: str) -> str:
        if rule[u][0]:
            return rule[u][1]
        found = {rule[v][1] for v in urls if group[v] == group[u] and rule[v][0]}
        return "block" if found == {"block"} else "allow"

    pages = spark.createDataFrame([(u, f'<link rel="canonical" href="{html.escape(t)}">') for u, t in links], "url string, html string")
    rows = spark.createDataFrame([(u, 1, 2, 3) for u in urls], "url string, inherited int, name int, row int")  # names used inside
    got = {r.url: r.verdict for r in judge_urls(rows, page_links(pages)).collect()}
    assert got == {u: verdict(u) for u in urls}
