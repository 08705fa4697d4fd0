"""The stages of the corpus pipeline, one by one on made-up documents, and a whole run."""

import random

import pytest

import corpus_pipeline
from martsmith.llm import jobs
from tests.conftest import tables_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    return jobs.table(spark, tables_dir("sf0.001"), "documents")


def made(spark, texts, start=10_000):
    return spark.createDataFrame([(start + i, t, None, "made", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def stage(spark, name, docs):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, tables_dir("sf0.001"))
    assert found.columns[:len(docs.columns)] == docs.columns
    return {r.doc_id: r for r in found.collect()}


def test_texts_in_no_learned_language_go(spark, docs):
    letters = random.Random(4)
    gibberish = [" ".join("".join(letters.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(n)) for n in range(5, 25)]
    polish = "Wczoraj wieczorem poszliśmy nad rzekę, żeby zobaczyć zachód słońca, ale chmury zasłoniły całe niebo."
    kept = stage(spark, "language", docs.unionByName(made(spark, [*gibberish, polish, "", None, "12 34"])))
    expected = {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}
    assert set(kept) == expected


def test_benchmark_passages_go_and_clean_texts_stay(spark, docs):
    item = jobs.table(spark, tables_dir("sf0.001"), "benchmark").orderBy("item_id").first().text
    kept = stage(spark, "benchmark passages", made(spark, ["before " + item + " after", "a clean text of its own", None]))
    assert sorted(kept) == [10_001, 10_002]


def test_secrets_are_replaced(spark, docs):
    kept = stage(spark, "secrets", docs.unionByName(made(spark, ["my password=hunter22x here", "nothing here", None])))
    assert kept[10_000].text == "my [secret] here" and kept[10_000].n_chars == 16
    assert kept[10_001].text == "nothing here" and kept[10_002].text is None
    assert len(kept) == docs.count() + 3


def test_a_whole_run_returns_encoded_documents(spark, docs):
    found = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert found.columns == [*docs.columns, "token_ids"]
    rows = found.collect()
    assert 0 < len(rows) < docs.count() and all(r.token_ids for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_empty_tables_stay_empty(spark, docs):
    for _, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs.limit(0), tables_dir("sf0.001")).collect() == []
