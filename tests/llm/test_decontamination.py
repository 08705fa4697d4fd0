"""Benchmark passages with missing identifiers, clashing columns and short items."""

from martsmith.llm import decontamination

WORDS = [f"w{i}" for i in range(40)]


def test_items_without_identifiers_count_and_columns_stay(spark):
    long, short = " ".join(WORDS[:12]), "just three words"
    items = spark.createDataFrame([(None, long), (None, short), (5, long), (5, long), (6, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " + long.upper(), 7), (2, "has just three words in", 8), (2, "clean", 9), (None, None, 9)],
                                 "text_sha long, text string, spans long")
    marked = decontamination.mark_contamination(docs, "text", items)
    assert marked.columns == ["text_sha", "text", "spans", "n_words", "n_hit", "n_items", "items"]
    assert sorted((r.spans, r.n_words, r.n_hit, r.n_items, r["items"]) for r in marked.collect()) == [
        (7, 13, 12, 2, ["5"]), (8, 5, 3, 1, []), (9, 0, 0, 0, []), (9, 1, 0, 0, [])]
    assert decontamination.remove_contaminated(docs, "text", items).count() == 2


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontamination.mark_contamination(docs, "text", items).first().n_hit == 0
    assert decontamination.mark_contamination(docs.limit(0), "text", items).collect() == []
