from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from runlens.llm.common import read
from runlens.llm.url_filter import PAGE_VERDICTS_SQL, RULES, Rule, alias_links, judge, resolved
from tests.compare import assert_same

#: Made-up addresses and the host, path, rule and verdict that follow from the rules.
CASES = [
    (None, "", "", None, "allow"), ("no scheme/", "", "", None, "allow"), ("http://A.NET", "a.net", "", None, "allow"),
    ("http://a.net/x?y#z", "a.net", "/x", "net/", "block"), ("http://www.example.net/en/", "www.example.net", "/en/", "example.net/en/", "allow"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"), ("x://y://z/", "y:", "//z/", None, "allow"),
    ("https://example.com/de/\na", "example.com", "/de/\na", "example.com/de/", "block"), ("http://w.org/fr/?a", "w.org", "/fr/", "org/fr/", "allow"),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id bigint, url string, host string")
    links = spark.createDataFrame([], "a string, b string")
    got = judge(pages, links, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [c[1:] for c in CASES]


def test_against_statement(spark, sf0001):
    with duckdb.connect() as con:
        con.execute(f"create view pages as select * from read_parquet('{os.path.join(sf0001, 'pages.parquet')}')")
        links = spark.createDataFrame([], "a string, b string")
        assert_same(judge(read(spark, sf0001, "pages"), links, RULES).drop("by_alias"), con, PAGE_VERDICTS_SQL)


def test_aliases_share_a_verdict(spark):
    html = [
        ("http://a/", '<link rel="canonical" href="http://b/">'), ("http://b/", '<META http-equiv=refresh content="0; URL=http://bad/x">'),
        ("http://bad/x", ""), ("http://c/", "<link href='http://good/' rel='canonical'>"), ("http://d/", "<link rel=canonical href=http://c/>"),
        ("http://e/", "refresh"), (None, None),
    ]
    pages = spark.createDataFrame([(i, *h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    more = spark.createDataFrame([("http://c/", "http://bad/y"), (None, "http://e/")], "a string, b string")
    rules = [Rule("block", "bad", "/"), Rule("allow", "good", "/")]
    got = judge(pages, alias_links(pages).union(more), rules).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "block", "allow", "allow", "allow", "allow"]
    assert [r.by_alias for r in got] == [True, True, False, True, True, False, False]


def test_hosts_that_share_a_relative_target(spark):
    """Made-up pages: both sites send visitors to their own /login."""
    html = [
        ("http://a.net/x", '<meta http-equiv="refresh" content="0; url=/login">'), ("http://b.com/x", '<meta http-equiv="refresh" content="0; url=/login">'),
        ("http://b.com/login", ""), ("http://c.com/d/x", '<base href="http://a.net/"><link rel="canonical" href="y">'), ("http://c.com/d/y", ""),
    ]
    pages = spark.createDataFrame([(i, *h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    links = alias_links(pages)
    assert {(r.a, r.b) for r in links.collect()} == {
        ("http://a.net/x", "http://a.net/login"), ("http://b.com/x", "http://b.com/login"), ("http://c.com/d/x", "http://a.net/y"),
    }
    got = judge(pages, links, RULES).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "allow", "block", "allow"]


def test_addresses_written_in_other_ways(spark):
    """Made-up pages: links with entities, capitals and fragments, and several links on one page."""
    html = [
        ("http://A.org/x?a=1&b=2#top", ""), ("http://b.org", ""), ("http://c.org/C", ""), ("http://c.org/c", ""),
        ("http://d.net/", '<link rel=canonical href="http://a.ORG/x?a=1&amp;b=2"><LINK rel="canonical" href="HTTP://B.org/#f"><link rel=canonical href=http://c.org/C>'),
        ("http://e.org/?q=&lt", None),
    ]
    pages = spark.createDataFrame([(i, *h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    got = judge(pages, alias_links(pages), RULES).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "block", "allow", "block", "allow"]
    assert judge(pages.limit(0), alias_links(pages.limit(0)), RULES).count() == 0


def test_targets_are_resolved(spark):
    base = "https://h.org/a/b/c?q=/z/#f"
    cases = [
        ("http://x/../y", base, "http://x/../y"), ("//x/y", base, "https://x/y"), ("/", base, "https://h.org/"), ("d", base, "https://h.org/a/b/d"),
        ("../d?e=../f", base, "https://h.org/a/d?e=../f"), ("../../../..", base, "https://h.org/"), ("./", base, "https://h.org/a/b/"), ("..", base, "https://h.org/a/"),
        ("?r", base, "https://h.org/a/b/c?r"), ("#g", base, "https://h.org/a/b/c?q=/z/#g"), ("about:blank", base, None), ("d", "http://h", "http://h/d"), ("/d", "no scheme/", None),
    ]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, target string, base string, whole string")
    got = rows.select("target", "whole", resolved(F.col("target"), F.col("base")).alias("got"), "i").orderBy("i").collect()
    assert [(r.target, r.got) for r in got] == [(r.target, r.whole) for r in got]
