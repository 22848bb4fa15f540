from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from quiver.llm import html, urls, warc

PAGE = """<html><head><title>Site</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies. Please accept.</div>
<{main}><h1>Title &amp; more</h1><p>First   <b>par</b>agraph,\nwith enough words to read as an article.<p>Short.</p>
<form><label>Search</label><input name=q></form><div class="ad">Buy this now. It is cheap.</div><p>Last one, which also has a few words in it.</p></{main}>
<div id="comments"><p>I liked this article very much, thank you for it.</p></div><aside>Related things</aside><footer>&copy; Site</footer></body></html>"""
TEXT = "Title & more First paragraph, with enough words to read as an article. Short. Last one, which also has a few words in it."


@pytest.mark.parametrize("main", ["article", "main", "div class='post'", "div"])
def test_main_text(main):
    assert html.main_text(PAGE.replace("</{main}>", f"</{main.split()[0]}>").replace("{main}", main)) == TEXT


SENTENCES = "A long enough sentence about rivers, which says something. Then it says something more."


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><p>{}</p></div>', '<main class="no-sidebar"><p>{}</p></main>', '<div class="post with-share"><p>{}</p></div>',
    '<article><section id="related-work"><p>{}</p></section></article>', '<article><h2 id="search">{}</h2></article>',
    '<article><p>{}</p><div class="related"><a href=x>One other page</a> <a href=y>Two</a></div></article>',
    '<div id="comments"><article>Made-up comment. It is long enough to look like text.</article></div><div class="share">Share</div><p>{}</p>'])
def test_names_that_only_look_like_boilerplate(page):
    assert html.main_text(page.format(SENTENCES)) == SENTENCES


def test_long_pages_take_time_in_proportion():
    cells = [f"cell {i} says this." for i in range(50_000)]
    start = time.process_time()
    assert html.main_text("<article><table>" + "".join(f"<tr><td>{c}" for c in cells)) == " ".join(cells)
    assert html.main_text("<article>" + "<div>x " * 50_000).count("x") == 50_000
    assert time.process_time() - start < 60


def test_odd_pages(spark):
    for page, text in ((None, ""), ("", ""), ("<p>", ""), ("<!-- open", ""), ("<article>a < b", "a < b"), ("<article><p a='>'>x</article>", "x")):
        assert html.main_text(page) == text
    pages = spark.createDataFrame([(1, None, "own")], "page_id long, html string, text string")
    assert html.extract(pages).collect() == [(1, "")] and html.extract(pages.limit(0)).count() == 0


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(40):
        n = rng.randint(1, 7)
        costs = [rng.randint(-9, 9) for _ in range(n)]
        edges = {(i, j): rng.randint(1, 6) for i in range(n) for j in range(i + 1, n) if rng.random() < .4}
        price = lambda side: sum(abs(c) for c, s in zip(costs, side) if c and (c > 0) != s) + sum(w for (i, j), w in edges.items() if side[i] != side[j])
        assert price(html.minimum_cut(costs, edges)) == min(price([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é</p>" * 30
    rows = [(5, "http://a/", long), (3, "http://b/\r\nx", long), (4, None, long), (1, "u", "short"), (2, "u", "short"), (6, "u", None), (7, "u", "\r\n\r\n" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archives(pages, f"{scratch}/a", file_bytes=300)
    assert manifest.agg(F.sum("records")).first()[0] == 7 and manifest.count() > 1
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("response", None), 4: ("revisit", 3), 5: ("revisit", 3), 6: ("response", None), 7: ("response", None)}
    assert all(got[i]["payload_bytes"] == len((h or "").encode()) for i, _, h in rows)
    assert got[3]["html"] == long and got[5]["html"] is None and got[7]["html"] == rows[6][2]
    again = warc.write_archives(pages.repartition(1), f"{scratch}/b", file_bytes=300)
    assert sorted(manifest.collect()) == sorted(again.collect())
    warc.write_archives(pages.limit(0), f"{scratch}/c")
    assert warc.read_archives(spark, f"{scratch}/c").count() == 0


def test_archives_depend_on_the_rows_alone(spark, scratch):
    rows = [(i * 7919 % 10007, f"http://a/{i}", f"<p>page {i % 4000}</p>" * (1 + i % 50)) for i in range(5000)] + [(None, "http://n/", "x")] * 2
    manifests = []
    for parts in (1, 7, 23):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        manifests.append(sorted(warc.write_archives(pages, f"{scratch}/{parts}", file_bytes=20_000).collect()))
    assert manifests[0] == manifests[1] == manifests[2] and len(manifests[0]) >= warc.SHARDS
    assert warc.read_archives(spark, f"{scratch}/7").count() == 5002
    names = [r["page_id"] for r in warc.read_archives(spark, f"{scratch}/1").filter("page_id is not null").collect()]
    assert sorted(names) == sorted(r[0] for r in rows[:-2])


def test_rules_reach_equivalent_urls(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [(1, "HTTP://News.ORG/a?x", None), (2, "http://x.example.org/es/1#top", ""), (3, "http://o.net/1", link.format("http://o.net/2")),
            (4, "http://o.net/2", '<meta http-equiv=refresh content="0; url=https://w.com/de/7">'), (5, "http://o.net/3", None), (6, None, None), (7, "no scheme", ""),
            (8, "http://p.net/1", link.format("http://b.com/de/1")), (9, "http://p.net/1#x", link.format("http://b.com/fr/1")), (10, "http://forg/es/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "rule string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge(pages.select("page_id", "url"), rules, urls.page_links(pages)).collect()}
    assert got == {1: ("news.org", "/a", "org/", "allow"), 2: ("x.example.org", "/es/1", "example.org/es/", "block"), 3: ("o.net", "/1", None, "block"),
                   4: ("o.net", "/2", None, "block"), 5: ("o.net", "/3", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("p.net", "/1", None, "allow"), 9: ("p.net", "/1", None, "allow"), 10: ("forg", "/es/", None, "allow")}
    assert urls.judge(pages.select("page_id", "url").limit(0), rules, urls.page_links(pages.limit(0))).count() == 0


def test_relative_targets_are_links(spark):
    url = "https://a.org/x/en/page?q=1"
    cases = {"index.html": "https://a.org/x/en/index.html", "../de/page": "https://a.org/x/de/page", "?id=3": "https://a.org/x/en/page?id=3",
             "/top": "https://a.org/top", "//b.org/c": "https://b.org/c", "http://b.org/d": "http://b.org/d"}
    rows = [(url, f'<meta http-equiv="refresh" content="0; url={t}">') for t in cases] + [(url, "<p>no refresh</p>"), (None, '<link rel="canonical" href="x">')]
    got = urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["target"] for r in got) == sorted(cases.values())


def test_text_after_a_self_closed_drawing_stays():
    text = SENTENCES
    assert html.main_text(f'<article><svg class="icon"/><p>{text}</p><svg><path d="M0"/><text>drawn</text></svg></article>') == text
