"""Ranked search against a plain scoring of every document for every item."""

import math
import re
from collections import Counter

import pytest

from martsmith.llm import jobs, lexical_search
from tests.conftest import tables_dir
from tests.llm.reference import LOWER


def plain_search(docs, items, most=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c, c.total()) for key, c in counted if c]
    n, total = len(counted), sum(size for *_, size in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in items:
        scored = []
        for key, c, size in counted:
            m = 25 + (75 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in terms(text) if w in c)
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:most], 1)]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_results_equal_a_plain_search(spark, scale):
    folder = tables_dir(scale)
    docs = [tuple(r) for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in jobs.table(spark, folder, "benchmark").select("item_id", "text").collect()]
    got = Counter(map(tuple, jobs.run_search_documents(spark, folder).collect()))
    assert got == Counter(plain_search(docs, items))


def test_small_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 2)
    monkeypatch.setattr(lexical_search, "CELLS", 1)
    docs = [(i, "red fox" if i % 3 else f"Red hen {i} " * (i % 7 + 1)) for i in range(300)]
    docs += [(None, "blue whale"), (7, None), (8, ""), (9, "...")]
    items = [("a", "red red FOX"), ("a", "red red FOX"), ("b", "whale hen"), (None, "blue"), ("c", None), ("d", "?"), ("e", "absent")]
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "id long, body string").repartition(5), "id", "body",
        spark.createDataFrame(items, "item string, words string"), "item", "words")
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(docs, items))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], "id long, text string") for _ in range(2))
    one = spark.createDataFrame([(1, "red")], "id long, text string")
    for d, i in [(docs, items), (docs, one), (one, items)]:
        assert lexical_search.search_documents(d, "id", "text", i.withColumnRenamed("id", "item"), "item", "text").collect() == []
