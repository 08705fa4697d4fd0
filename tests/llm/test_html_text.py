"""Main text of pages: hand-made pages, sites with templates, and the article of every page of a table."""

import re
from html import unescape

from martsmith.llm import html_text, jobs
from tests.conftest import tables_dir


def text_of(html, templates=()):
    return html_text.main_text(html_text.read_page(html), set(templates))


def test_clutter_markup_and_white_space():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>A  &amp; B</h1></header><p>One <b>t</b>wo&nbsp;three<br>four<p>five<script>var x = "</p>";</script>
    <aside>box</aside><form><input>send</form></article><section id="comments"><p>first!</p></section>
    <footer>&copy; us</footer></body></html>"""
    assert text_of(page) == "A & B One two three four five"


def test_broken_markup_and_odd_pages():
    assert text_of(None) == text_of("") == text_of("<!-- never closed <p>a</p>") == ""
    assert text_of("1 < 2 <p title='a>b'>x</i></p></div>y<p title=\"open>z") == "1 < 2 x y z"
    assert text_of("<nav><p>menu<ul><li>a<li>b</ul></nav><p>text") == "text"
    assert text_of("<p><b>unclosed<p>next<table><tr><td>a<td>b</table>") == "unclosed next a b"
    assert text_of("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert text_of("<p>" + "word " * 500_000 + "</p>") == ("word " * 500_000).strip()


def test_template_subtrees_go_on_sites_without_labels(spark):
    # Made-up pages: the boxes x1 and x2 stand on all pages of the site, the story on one.
    def page(i):
        return (f"<div class=x1><a href=/>Start</a> <a href=/n>News</a></div><div><h1>Story {i}</h1><p>Text {i} of the day."
                f"</p></div><div class=x2>All rights reserved.</div>")
    rows = [(i, f"https://Site.example:80/{i}", page(i)) for i in range(12)]
    rows += [(100 + i, f"https://copies.example/{i}", "<div><p>One page under many addresses</p></div>") for i in range(9)]
    rows += [(200, None, page(200)), (201, "https://site.example/x", None)]
    df = spark.createDataFrame(rows, "id int, url string, text string").selectExpr("*", "1 as host")
    found = {r.id: r.text for r in html_text.extract_text(df, "url", "text").collect()}
    assert [found[i] for i in range(12)] == [f"Story {i} Text {i} of the day." for i in range(12)]
    assert all(found[100 + i] == "One page under many addresses" for i in range(9))
    assert found[200] == "Start News Story 200 Text 200 of the day. All rights reserved." and found[201] == ""
    assert html_text.extract_text(df.limit(0), "url", "text").collect() == []


def test_passages_repeated_in_articles_stay(spark):
    licence = "<p>This text may be shared by everyone.</p>"
    related = "<ul><li><a href=/1>More of this</a></li></ul>"
    rows = [(i, "http://a.example/", f"<article><p>Story {i}</p>{licence}{related}</article>") for i in range(9)]
    found = html_text.extract_text(spark.createDataFrame(rows, "id int, url string, html string"), "url", "html")
    assert {r.id: r.text for r in found.collect()} == {i: f"Story {i} This text may be shared by everyone." for i in range(9)}


def test_all_pages_give_their_article(spark):
    for scale in ["sf0.01", "odd"]:
        folder = tables_dir(scale)
        pages = {(r.page_id, r.html) for r in jobs.table(spark, folder, "pages").collect()}
        expected = {(i, " ".join(unescape(re.sub(r"<(?:/?b)>", "", re.search("(?s)<article>(.*)</article>", h or "<article></article>")[1])
                                          .replace("<", " <")).split())) for i, h in pages}
        expected = {(i, " ".join(re.sub("<[^>]*>", " ", t).split())) for i, t in expected}
        got = jobs.run_extract_text(spark, folder).collect()
        assert {(r.page_id, r.text) for r in got} == expected
        assert all(r.n_chars == len(r.text) for r in got)
