"""Article text of web pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from stumpwise.llm.page_text import extract
from stumpwise.llm.queries import page_articles

BLOCK = re.compile(r"</?(?:p|h1|br|article)\b[^>]*>")


def test_articles_of_the_stored_pages(spark, corpus):
    pages = spark.read.parquet(f"{corpus}/pages.parquet").select("page_id", "url", "html").collect()

    def article(page):
        found = re.search(r"<article>(.*)</article>", page or "", re.S)
        texts = re.split(r"<[^>]+>", BLOCK.sub("<p>\n<p>", found[1])) if found else []
        return " ".join("".join(html.unescape(t) for t in texts).split())

    want = sorted((str(p.page_id), str(p.url), article(p.html), len(article(p.html))) for p in pages)
    got = sorted((str(r.page_id), str(r.url), r.text, r.n_chars) for r in page_articles(spark, corpus).collect())
    assert got == want


FILLER = "This made-up paragraph is long enough to count as the text of an article, and it has no links at all. "


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("plain text only", "plain text only"),
    ("<body><nav><a href=x>Home</a></nav><div id=content><h1>Title</h1><p>One &amp; two<p>Th<b>re</b>e&#33;</div>"
     "<div class='sidebar'><p>Buy this now, it is the best thing that you can buy today and tomorrow.</div></body>",
     "Title One & two Three!"),
    (f"<body><main><section><p>{FILLER}</p><p>{FILLER}</p></section><section><p>{FILLER}</p></section></main>"
     f"<section class=comments><p>{FILLER}</p></section><form><p>{FILLER}</p></form></body>", (FILLER * 3).strip()),
    (f"<body><div role=alert>{FILLER}</div><div><p>{FILLER}</p></div><aside>{FILLER}</aside><script>if (a<b) '<p>'</script>"
     f"<div class='cookie-notice'>{FILLER}</div></body>", FILLER.strip()),
    (f"<body><article><header><h1>Its title</h1></header><div class='entry-header'>By me</div><p>{FILLER}</p>"
     f"<div class=ad>{FILLER}</div><p style='display: none'>{FILLER}</p><ol class=commentlist><li>{FILLER}</ol></article>"
     f"<article class=related><p>{FILLER}</p></article></body>", f"Its title By me {FILLER.strip()}"),
    (f"<body><table><tr><td><a href=1>May</a><br><a href=2>June</a></td><td>{FILLER}<br>{FILLER}</td></tr></table>"
     f"<div id=colophon>{FILLER}</div></body>", (FILLER * 2).strip()),
    (f"<body><div><p>Weather</p></div><div class=post><h2>Its title</h2><div><p>{FILLER}<p>{FILLER}</div></div></body>",
     f"Its title {(FILLER * 2).strip()}"),
    (f"<body><script>for(i=0;i<n;i++){{f()}}</script><p>{FILLER}</p><STYLE>a<b</Style ><p>{FILLER}</p></body>", (FILLER * 2).strip()),
    (f"<article><p><a title=Don't href=x>One</a> {FILLER}</p><p title='a > b' lang = \"x>y\">It's {FILLER}</p></article>",
     f"One {FILLER}It's {FILLER.strip()}"),
    (f"<body><p>{FILLER}</p><script>if (a<b) '</scripts>' <p>{FILLER}</p>", FILLER.strip()),
    (f"<body><p><a href=1>{FILLER}</a></p><p><a href=2>{FILLER}</a></p></body>", (FILLER * 2).strip()),
])
def test_pages_made_for_the_test(page, text):
    assert extract(page) == text


ARTICLE = f"<h1>Its title</h1><p>{FILLER}</p><p>{FILLER}</p>"


@pytest.mark.parametrize("name", ["no-sidebar", "has-sidebar", "header-fixed", "share-enabled", "post-comments-open", "menu-open"])
@pytest.mark.parametrize("element", ["div", "article", "section"])
def test_names_of_containers_do_not_hide_the_article(name, element):
    beside = f"<nav><a href=1>Home</a></nav><div class=sidebar><p>{FILLER}</p></div><div id=comments><p>{FILLER * 9}</p></div>"
    want = f"Its title {(FILLER * 2).strip()}"
    assert extract(f"<body><div class='{name}'><{element}>{ARTICLE}</{element}>{beside}</div></body>") == want
    assert extract(f"<body><form action=/><div id='{name}'>{beside}<{element}>{ARTICLE}</{element}></div></form></body>") == want
    assert extract(f"<body><div class='{name}'><p>{FILLER}</p><p>{FILLER}</p></div></body>") == (FILLER * 2).strip()


@pytest.mark.parametrize("piece", ["<a", "<i>", "</b>", "<h2>", "<p><i>", "<li><ul>", "<!", "<!--", "<a b='", "&", "<div class=menu>"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    extract(f"<body><p>{FILLER}</p>" + piece * (1_000_000 // len(piece)))
    extract(piece * (1_000_000 // len(piece)) + f"<p>{FILLER}</p></body>")
    assert time.process_time() - start < 30
