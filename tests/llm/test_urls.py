"""Verdicts on page addresses against brute force, on made-up addresses, rules and pages."""

from __future__ import annotations

import os
import re
import string

import pytest
from pyspark.sql import functions as F

from tablelens.llm import queries, urls
from tablelens.sources.tables import read_table
from tests.conftest import data_root

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cut(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def best(url, rules):
    host, path = cut(url)
    fits = [(len(h + p), action == "allow", h + p, action) for action, h, p in rules if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits and url is not None else (None, None)


def brute_force(pages, rules, links):
    """Verdicts by walking the links from every page."""
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = []
    for page_id, url in pages:
        rule, action = best(url, rules)
        seen, todo = {url}, [url]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        shared = {best(u, rules)[1] for u in seen} - {None}
        out.append((page_id, url, *cut(url), rule, action or (min(shared) if shared else "allow")))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


RULES = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "com", "/de"), ("allow", "com", "/de"), ("block", "x.com", ""), ("block", None, "/"), ("allow", "net", "/en/free")]


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_rules_and_aliases(spark):
    chain = [(f"http://chain.org/{i}", f"http://chain.org/{i + 1}") for i in range(40)]
    links = [("http://free.org/1", "http://b.net/1"), ("http://free.org/2", "http://b.net/1"), ("http://b.net/1", "http://a.net/en/2"), ("http://lone.org", "http://X.com"), *chain]
    links += [("http://chain.org/40", "https://b.net/z"), (None, "http://b.net/1"), ("http://none.org", None), ("http://self.org", "http://self.org"), *chain[:3]]
    texts = [None, "", "no address", "://", "HTTP://B.NET", "http://b.net/", "http://b.net?x#/", "http://ab.net/en/1", "http://a.net/en/free", "http://www.A.net/en/", "http://com/de/1", "http://É.COM/de"]
    texts += ["http://free.org/1", "http://free.org/2", "http://lone.org", "http://self.org", "http://none.org", "http://" + "." * 3000, "http://b.net/" + "x" * 50_000, "http://a://b.net/", *[a for a, _ in chain]]
    pages = [(i, url) for i, url in enumerate(texts + texts[-3:])] + [(None, "http://b.net/"), (1, "http://b.net/")]
    frame = table(spark, [(*p, "host", 1) for p in pages], "page_id long, url string, host string, node int")
    got = urls.judge_pages(frame, table(spark, RULES, "action string, host string, path string"), table(spark, links, "source string, target string"))
    assert ordered(got.collect()) == ordered(brute_force(pages, RULES, links))
    none = table(spark, [], "source string, target string")
    assert ordered(urls.judge_pages(frame, table(spark, [], "action string, host string, path string"), none).select("verdict").distinct().collect()) == [("allow",)]
    assert urls.judge_pages(frame.limit(0), table(spark, RULES, "action string, host string, path string"), none).count() == 0


def test_links_that_pages_declare(spark):
    pages = [
        ("http://a.org/x/y", '<link rel="canonical" href="https://b.org/1?a=1&amp;b=2"><META content="0; URL=/next" http-equiv=Refresh>'),
        ("http://a.org/x/y", "<LINK href=//c.org rel='nofollow CANONICAL'/><link rel=canonical href=z.html>"),
        ("http://n.org", '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script><link rel=icon href=/no><meta name=refresh content="url=/no"><link rel=canonical>'),
        (None, "<link rel=canonical href=/no>"), ("http://n.org", None),
    ]
    got = urls.declared_links(table(spark, pages, "url string, html string"))
    want = {"https://b.org/1?a=1&b=2", "http://a.org/next", "http://c.org", "http://a.org/x/z.html"}
    assert ordered(got.collect()) == ordered(("http://a.org/x/y", target) for target in want)


@pytest.mark.parametrize(
    ("url", "plain"),
    [
        ("http://WWW.a.org:80#top", "https://a.org/"),
        ("https://m.a.org/P?utm_source=x&page=2&ref=y#z", "https://a.org/P?page=2"),
        ("https://m.org/?utm_source=x", "https://m.org/"),
        ("https://a.org/", "https://a.org/"),
        ("a.org", None),
        (None, None),
    ],
)
def test_plain_addresses(spark, url, plain):
    assert table(spark, [(url,)], "url string").select(urls.plain_address(F.col("url"))).first()[0] == plain


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_pages(spark, scale):
    folder = os.path.join(data_root(), scale)
    pages = read_table(spark, folder, "pages")
    links = [tuple(r) for r in pages.select("url", urls.plain_address(F.col("url"))).collect()]
    want = brute_force([(r["page_id"], r["url"]) for r in pages.collect()], queries.SITE_RULES, links)
    assert ordered(queries.page_verdicts(spark, folder).collect()) == ordered((p, host, path, rule, verdict) for p, _, host, path, rule, verdict in want)
