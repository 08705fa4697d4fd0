"""The main text of web pages, without what surrounds it on every page of a site.

1. Every page is read into its elements, and each element's subtree gets a hash of its tags and text.
2. Spark counts, per host, the different pages that hold each subtree. One that recurs on many pages of the
   host belongs to the site's template and is deleted wherever it stands.
3. Menus, headers, footers, side boxes, notices, adverts, forms and comments also go where their text changes
   from page to page, if their element or its class, id or role says what they are.
4. The text that is left is taken from ``<article>`` or ``<main>`` where a page has one, else from the whole page.

Authors repeat passages in many articles, so inside ``<article>`` and ``<main>`` a recurring subtree is deleted
only if half of its text or more is in links. An element that holds an article is never deleted as a template.
Copies of a page count once, so a page stored under many addresses isn't taken for a template.

Character references are decoded, white space within a block becomes one space, and blocks are joined by one
space in page order. Pages are read whole, whatever their length; broken markup is read as browsers do in the
common cases (unclosed and misplaced tags, unclosed comments). NULL and empty pages give an empty text. Pages
without a host, or with few others on it, go through steps 3 and 4 only. Repeated rows get equal results, and an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.session import new_run_dir

#: A template subtree is held by at least so many pages of its host, and by this share of them. The share also
#: bounds how many templates a host can have: five times the subtrees of its average page.
LEAST_PAGES, LEAST_SHARE = 4, 0.2
#: Stands for the page itself among the hashes of its subtrees.
WHOLE_PAGE = 0

#: Elements whose start and end part two blocks of text.
BLOCKS = set("address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section "
             "summary table tbody td tfoot th thead tr ul".split())
#: Elements without content and end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
CLUTTER = set("aside audio button canvas dialog footer form iframe menu nav noscript object search select svg template "
              "video".split())
#: Words in the class, id or role of elements that hold no main text.
CLUTTER_WORDS = set("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
                    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar "
                    "navigation newsletter notice notices overlay pagination popup promo recommended related replies "
                    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: The same for headers, which are kept inside an article.
HEADER_WORDS = {"header", "masthead"}
#: Open elements that a start tag closes, and the elements beyond which it closes none.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"})}
PARAGRAPH = ({"p"}, {"td", "th", "caption", "table", "button", "object"})

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Elements in page order, number 0 standing for the page, and pieces of text with their elements."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    labels: list[str] = field(default_factory=lambda: [""])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str | None) -> Page:
    page, stack, still_open, at = Page(), [0], Counter(), 0
    html = html or ""

    def close(tags: set[str], beyond: set[str]) -> None:
        """Close the innermost open element of ``tags``, with all that it holds, if none of ``beyond`` is in it."""
        if any(still_open[t] for t in tags):
            for depth in range(len(stack) - 1, 0, -1):
                tag = page.tags[stack[depth]]
                if tag in tags:
                    still_open.subtract(page.tags[i] for i in stack[depth:])
                    del stack[depth:]
                    return
                if tag in beyond:
                    return

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            page.pieces.append((stack[-1], unescape(html[at:token.start()])))
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in BLOCKS:
            page.pieces.append((stack[-1], " "))
        if token[2]:
            close({tag}, set())
        elif tag not in EMPTY and tag not in ("html", "head", "body"):
            if tag in BLOCKS:
                close(*PARAGRAPH)
            if tag in CLOSED_BY:
                close(*CLOSED_BY[tag])
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.labels.append(token[4])
            stack.append(len(page.tags) - 1)
            still_open[tag] += 1
    if at < len(html):
        page.pieces.append((stack[-1], unescape(html[at:])))
    return page


@dataclass
class Subtrees:
    """For each element: the hash of its subtree, its characters, and those in links."""

    hashes: list[int]
    chars: list[int]
    linked: list[int]


def measure_subtrees(page: Page) -> Subtrees:
    n = len(page.tags)
    content: list[list[bytes]] = [[] for _ in range(n)]
    found = Subtrees([0] * n, [0] * n, [0] * n)
    for i, piece in page.pieces:
        text = " ".join(piece.split())
        if text:
            content[i].append(text.encode("utf-8", "surrogatepass"))
            found.chars[i] += len(text)
    # An element comes after the one that holds it, so going backwards completes it first.
    for i in range(n - 1, -1, -1):
        digest = blake2b(b"\0".join([page.tags[i].encode("utf-8", "surrogatepass"), *content[i]]), digest_size=8).digest()
        found.hashes[i] = int.from_bytes(digest, "little", signed=True)
        if page.tags[i] == "a":
            found.linked[i] = found.chars[i]
        if i:
            parent = page.parents[i]
            content[parent].append(digest)
            found.chars[parent] += found.chars[i]
            found.linked[parent] += found.linked[i]
    return found


def label_words(attributes: str) -> set[str]:
    return {word.lower() for label in _LABEL.findall(attributes) for word in _LABEL_WORD.findall(label)}


def main_text(page: Page, templates: set[int]) -> str:
    """The text of ``page`` without clutter and without the subtrees whose hashes are in ``templates``."""
    subtrees = measure_subtrees(page) if templates else None
    n = len(page.tags)
    gone, within = [False] * n, [""] * n
    holders = set()  # elements that hold an article
    for i in range(n - 1, 0, -1):
        if page.tags[i] in ("article", "main") or i in holders:
            holders.add(page.parents[i])
    for i in range(1, n):
        tag, parent = page.tags[i], page.parents[i]
        within[i] = "article" if "article" in (tag, within[parent]) else "main" if tag == "main" else within[parent]
        words = label_words(page.labels[i]) if page.labels[i] else set()
        headers = set() if within[parent] else HEADER_WORDS
        gone[i] = (gone[parent] or tag in CLUTTER or tag in headers
                   or i not in holders and not words.isdisjoint(CLUTTER_WORDS | headers))
        if subtrees and not gone[i] and i not in holders and subtrees.hashes[i] in templates:
            gone[i] = not within[i] or 2 * subtrees.linked[i] >= subtrees.chars[i]

    def text(*places: str) -> str:
        return " ".join("".join(piece for i, piece in page.pieces if not gone[i] and within[i] in places).split())

    article, main = text("article"), text("article", "main")
    # A <main> element may hold its story outside the <article> elements, which are then teasers.
    return (article if 2 * len(article) >= len(main) else main) or text("", "article", "main")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, NULL where it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(host, templates): the hashes of the subtrees that recur on many pages of each host."""
    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, text in zip(batch["host"], batch["html"]):
                found = measure_subtrees(read_page(text))
                held = {h for h, chars in zip(found.hashes[1:], found.chars[1:]) if chars}
                rows += [(host, found.hashes[0], h) for h in held]
                rows.append((host, found.hashes[0], WHOLE_PAGE))
            yield pd.DataFrame(rows, columns=["host", "page", "subtree"])

    held = (pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).where("host is not null")
            .mapInPandas(subtrees, "host string, page long, subtree long"))
    counts = held.groupBy("host", "subtree").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES).checkpoint()
    totals = counts.where(F.col("subtree") == WHOLE_PAGE).select("host", F.col("n").alias("pages"))
    return (counts.where(F.col("subtree") != WHOLE_PAGE).join(totals, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("templates")))


def extract_text(pages: DataFrame, url: str, html: str, out: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in ``out``, which replaces a column of that name."""
    spark = pages.sparkSession
    path = new_run_dir(spark, "templates")
    site_templates(pages, url, html).write.parquet(path)
    # Read back, the table has a known size, by which Spark chooses how to join it.
    templates = spark.read.parquet(path).withColumnRenamed("host", "_host").withColumnRenamed("templates", "_templates")

    @F.pandas_udf("string")
    def extract(html: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(read_page(h), set() if t is None else set(t)) for h, t in zip(html, templates)],
                         dtype=object)

    joined = pages.join(templates, host_of(F.col(url)) == F.col("_host"), "left")
    return joined.withColumn("_text", extract(html, "_templates")).select(
        *(c for c in pages.columns if c != out), F.col("_text").alias(out))
