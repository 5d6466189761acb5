"""URL rules and the trust that links spread."""

from __future__ import annotations

import re

import pytest

from rowwatch.llm.host_trust import ALLOW, BLOCK, DAMPING, Rule, host_links, judged_urls, spread_scores

RULES = (Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test", "/a"))
PAGES = "page_id long, url string, html string, host string, verdict int"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "clashing", 0) for i, (url, html) in enumerate(rows)], PAGES)


def by_hand(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_odd_urls(spark):
    urls = [
        "https://a.EXAMPLE.net/en/1?x=1", "http://example.net/EN/", "http://example.net/en", "http://notexample.net/en/", "http://net/", "http://net",
        "http://xnet/", "http://BAD.test/x#y", "http://bad.test?x/", "http://good.test/abc", "http://good.test/b", "ftp://É.net/ü/://z", "a\nb://c.net/", "",
        None, "no scheme", "://net/", "x://", "http://user@a.net:80/p", "a://b.net/a://c.org/", "http://net/" + "a" * 100_000,
    ]
    rows = judged_urls(pages(spark, [(url, None) for url in urls] * 2), RULES).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        host, path, rule, verdict = by_hand(urls[row.page_id % len(urls)])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        # Most pages of bad.test are blocked or have no path, and no page links anywhere.
        assert row.verdict == (verdict or (BLOCK if host in ("net", "bad.test") else ALLOW)), row
    assert judged_urls(pages(spark, []), RULES).isEmpty()


def test_links_between_hosts(spark):
    html = """<a href="http://B.test/x">1</a><A class=x HREF='//b.test/y?z'>2</A><a href=https://a.test/own>own</a>
              <a href="/local">3</a><a name="x">4</a><p>http://no.link/</p><a href="mailto:x@y">5</a><a href="http://bad.test/">6</a>"""
    links = host_links(pages(spark, [("http://a.test/", html), ("http://a.test/2", html), (None, html)]), RULES).collect()
    assert {(r.source, r.target, r.verdict, r.links) for r in links} == {("a.test", "b.test", None, 4), ("a.test", "bad.test", BLOCK, 2)}


def test_scores_equal_a_plain_iteration(spark):
    flows = [("allow", "a", "b", 0.5), ("allow", "a", "c", 0.5), ("allow", "b", "c", 1.0), ("allow", "c", "a", 1.0), ("block", "a", "b", 1.0)]
    seeds = {("allow", "a"): 1.0, ("block", "a"): 0.4}
    want: dict = {}
    for _ in range(200):
        new = dict(seeds)
        for kind, host, target, share in flows:
            new[kind, target] = new.get((kind, target), 0) + DAMPING * share * want.get((kind, host), 0)
        want = new
    found = spread_scores(
        spark.createDataFrame([(*key, score) for key, score in seeds.items()], "kind string, host string, score double"),
        spark.createDataFrame(flows, "kind string, host string, target string, share double"),
    )
    got = {(r.kind, r.host): r.score for r in found.collect()}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key], abs=0.02) for key in want)


def test_hosts_answer_for_what_they_link_to(spark):
    """Made-up sites: a farm that links to a blocked site, and a blog that a trusted site links to."""
    to = '<a href="http://{}/">x</a>'.format
    rows = [
        ("http://farm.test/1", to("bad.test")), ("http://farm.test/2", to("bad.test")), ("http://bad.test/", ""),
        ("http://good.test/a", to("blog.test")), ("http://blog.test/", to("bad.test") + to("news.test")), ("http://news.test/", ""),
        ("http://outer.test/", to("farm.test")),
    ]
    got = {r.host: r.verdict for r in judged_urls(pages(spark, rows), RULES).collect()}
    # Distrust fades with every link, so whoever links to the farm stays.
    assert got == {"farm.test": BLOCK, "outer.test": ALLOW, "bad.test": BLOCK, "good.test": ALLOW, "blog.test": ALLOW, "news.test": ALLOW}
