"""URL parts, rules and host reputations."""

from __future__ import annotations

import pytest

from sightline.llm.url_filter import (
    filter_urls,
    host_reputation,
    public_suffix,
    registered_domain,
)

# url, host, path, rule, verdict if a rule decides.
CASES = [
    ("http://A.Example.ORG/en/2?x#y", "a.example.org", "/en/2", "org/", "allow"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("https://x.com/de/", "x.com", "/de/", "com/de/", "block"),
    ("https://x.com/fr", "x.com", "/fr", None, None),
    ("https://x.org", "x.org", "", None, None),
    ("https://x.org?u=http://y.com/de/", "x.org", "", None, None),
    ("//x.org/", "", "", None, None),
    ("É://ÉX.net/É", "Éx.net", "/É", None, None),
    (None, "", "", None, None),
    ("", "", "", None, None),
]


def test_parts_and_rules(spark):
    rows = [(i, c[0], "x", "y") for i, c in enumerate(CASES)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string, verdict string")
    got = filter_urls(pages).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        _, host, path, rule, verdict = CASES[r.page_id]
        assert (r.host, r.path, r.rule) == (host.replace("ÉX", "Éx"), path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_domains(spark):
    hosts = ["a.b.example.com", "a.shop.co.uk", "example.com:8080", "localhost", ""]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select(public_suffix("host"), registered_domain("host")).collect()
    assert list(map(tuple, rows)) == [
        ("com", "example.com"), ("co.uk", "shop.co.uk"), ("com", "example.com"), ("localhost", "localhost"), ("", ""),
    ]


def test_hosts_with_few_pages_lean_on_their_domain(spark):
    rows = [("a.bad.com", 0)] * 50 + [("b.bad.com", 0)] * 50 + [("new.bad.com", None)] + [("a.good.com", 1)] * 50
    rows += [("b.good.com", 1)] * 50 + [("new.good.com", None), ("one.good.com", 0)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["new.bad.com"].rate < 0.3 < 0.7 < got["new.good.com"].rate
    assert got["a.good.com"].rate > got["new.good.com"].rate > got["one.good.com"].rate
    assert all(r.lowest < r.rate for r in got.values())


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
    one = filter_urls(spark.createDataFrame([(None, None)], "page_id long, url string")).first()
    assert one.verdict in ("allow", "block") and one.reputation == pytest.approx(0.5, abs=0.5)
