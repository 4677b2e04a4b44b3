"""Rules for addresses and how aliases share them."""

from __future__ import annotations

import random

from stumpwise.llm import addresses
from stumpwise.llm.components import smallest_reachable
from stumpwise.llm.queries import CRAWL_RULES, judged_pages


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    before = rest.split("#")[0].split("?")[0]
    host, slash, path = before.partition("/")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(rule), rule, verdict) for rule, verdict in CRAWL_RULES
            if (host == (h := rule.split("/")[0]) or host.endswith("." + h)) and (slash + path).startswith(rule[len(h):])]
    return host, slash + path, *(max(fits)[1:] if fits else (None, None))


def test_every_page_follows_its_longest_rule(spark, corpus):
    pages = spark.read.parquet(f"{corpus}/pages.parquet")
    urls = sorted((r.page_id, r.url or "") for r in pages.select("page_id", "url").collect())
    want = sorted((i, *plain_verdict(url)[:3]) for i, url in urls)
    got = judged_pages(spark, corpus).collect()
    key = lambda row: tuple(str(x) for x in row)
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted(want, key=key)
    decided = {rule: verdict for rule, verdict in CRAWL_RULES}
    assert all(r.verdict == decided[r.rule] for r in got if r.rule)


def test_blocks_pass_to_aliases_and_allow_wins(spark):
    link = '<html><head><link href="{}" rel="canonical"></head></html>'
    rows = [
        (1, "http://mirror.org/a", link.format("https://bad.net/a")),       # canonical address is blocked
        (2, "http://third.org/b", '<meta http-equiv="refresh" content="0; url=http://mirror.org/a">'),
        (3, "http://other.org/c", link.format("/c2")),                      # relative: no rule on either
        (4, "http://fine.org/d", link.format("https://good.net/ok/d")),
        (5, "http://both.org/e", link.format("https://good.net/ok/e")),     # also an alias of a blocked one
        (6, "https://good.net/ok/f", link.format("https://bad.net/f")),     # its own rule stands
        (7, None, None), (8, "no address", ""), (8, "no address", ""), (9, "HTTP://WWW.BAD.NET", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as rule", "2 as node")
    redirects = spark.createDataFrame([("http://both.org/e", "https://bad.net/e"), (None, "x")], "url string, target string")
    rules = [("net/", "block"), ("good.net/ok/", "allow")]
    got = addresses.judge_pages(pages, rules, redirects).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow",
                                                   6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    assert {(r.host, r.path) for r in got if r.page_id > 6} == {("", ""), ("www.bad.net", "")}
    assert addresses.judge_pages(pages.limit(0), rules).count() == 0


def test_targets_are_resolved_and_brought_to_their_plain_form(spark):
    link = '<link rel=canonical href="{}">'
    rows = [(1, "http://x.org/a/b", link.format("../c")), (2, "https://x.org/c", link.format("//bad.net/c#part")),
            (3, "https://y.org/e", link.format("https://bad.net/e?a=1&amp;b=2")), (4, "https://z.org/f", link.format("https://y.org/e#top")),
            (5, "https://w.org/g?id=4", link.format("?id=5")), (6, "http://w.org/g?id=5&utm_source=x", link.format("http://bad.net/g")),
            (7, "https://v.org/h", link.format("#top")), (8, "https://u.org/i", link.format("http://[half/")),
            (9, "https://t.org/j/k", link.format("l.html")), (10, "https://s.org/m", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    redirects = spark.createDataFrame([("https://t.org/j/l.html", "http://bad.net/l#x"), ("http://s.org/m#y", "https://bad.net/l")],
                                      "url string, target string")
    got = {r.page_id: r.verdict for r in addresses.judge_pages(pages, [("bad.net/", "block")], redirects).collect()}
    assert got == {i: "allow" if i in (7, 8) else "block" for i in range(1, 11)}


def test_components_match_a_graph_search(spark):
    random.seed(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    links += [(random.randrange(200, 300), random.randrange(200, 300)) for _ in range(70)]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b), near.setdefault(b, set()).add(a)
    want = {}
    for node in sorted(near):
        stack = [node]
        while stack:
            at = stack.pop()
            if at not in want:
                want[at] = node
                stack.extend(near[at])
    table = spark.createDataFrame(links, "a long, b long")
    assert {tuple(r) for r in smallest_reachable(table).collect()} == set(want.items())
    assert smallest_reachable(table.limit(0)).count() == 0
