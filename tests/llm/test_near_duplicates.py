"""Near copies with missing and repeated keys, on texts made up for these tests."""

from collections import Counter

import corpus_pipeline
from martsmith.llm import near_duplicates

TEXT = " ".join(f"word{i}" for i in range(40))


def test_a_missing_key_leaves_copies_in_one_class(spark):
    docs = spark.createDataFrame([(None, TEXT), (3, TEXT), (2, TEXT), (9, "another text of just six words")],
                                 "doc_id long, text string")
    rows = near_duplicates.join_similar(docs, "doc_id", "text").collect()
    assert {(r.doc_id, r.class_id) for r in rows} == {(None, 2), (3, 2), (2, 2), (9, 9)}


def test_similar_texts_that_share_no_prefix_are_linked(spark):
    # Of 45 shingles the shorter texts hold 36, which is a similarity of exactly 0.8.
    words = {n: [f"{n}w{i}" for i in range(49)] for n in (204, 302)}
    texts = {n + cut: " ".join(w[:len(w) - cut]) for n, w in words.items() for cut in (0, 9)}
    for n in words:
        one, other = (near_duplicates.prefixes(near_duplicates.labels(near_duplicates.shingles(texts[n + cut])),
                                               near_duplicates.SHORTEST) for cut in (0, 9))
        assert not (one == other).any()
    rows = near_duplicates.join_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                        "doc_id", "text").collect()
    assert {tuple(r) for r in rows} == {(n + cut, n, 1) for n in words for cut in (0, 9)}


def test_the_corpus_keeps_one_row_of_each_class(spark):
    clean, other = "a clean text that nothing else in the table is like", "one more text that stands alone in here"
    docs = spark.createDataFrame(
        [(1, TEXT), (1, TEXT), (5, TEXT), (5, clean), (None, TEXT), (None, other), (None, other), (7, ""), (7, "")],
        "doc_id long, text string")
    rows = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, rows)) == Counter([(1, TEXT), (5, clean), (None, other), (7, "")])


def test_the_prefix_is_shortened_as_far_as_the_links_need(spark):
    # Pairs at a similarity of 0.8 need a shorter prefix than pairs that differ in one shingle of 45.
    def pairs(cut):
        texts = {}
        for n in range(60):
            words = [f"{n}w{i}" for i in range(49)]
            texts |= {2 * n: " ".join(words), 2 * n + 1: " ".join(words[:len(words) - cut])}
        return spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    lengths = {}
    for cut in (1, 9):
        docs = pairs(cut)
        sets = near_duplicates.sets_of(near_duplicates.signatures(docs, "doc_id", "text", 0.8))
        links, lengths[cut] = near_duplicates.forest_links(
            sets, lambda wanted: near_duplicates.texts_of(docs, "text", sets, wanted), 0.8)
        rows = near_duplicates.join_similar(docs, "doc_id", "text").collect()
        assert {tuple(r) for r in rows} == {(i, i - i % 2, 1) for i in range(120)}
    assert lengths[1] == near_duplicates.LONGEST > lengths[9]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.join_similar(docs, "doc_id", "text").collect() == []
    assert near_duplicates.keep_first(docs, "doc_id", "text").collect() == []
