"""The language model on small corpora. All texts are made up for the tests."""

from martsmith.llm import language


def test_a_language_with_few_texts_does_not_win_unknown_words(spark):
    many = [(f"the quick brown fox number {w} jumps over the lazy dog", "en")
            for w in "one two three four five six seven eight nine ten".split()] * 20
    docs = spark.createDataFrame([*many, ("a b", "xx"), (None, "en"), ("ohne sprache", None)], "text string, lang string")
    model = language.fit(docs, "text", "lang")
    asked = [("the quacking foxes jumped", "en"), ("", "und"), (None, "und"), ("123 !?", "und"), ("the dog " * 20_000, "en")]
    rows = spark.createDataFrame([(t, want, "old") for t, want in asked], "text string, want string, lang_pred string")
    got = language.identify(rows, "text", model).collect()
    assert len(got) == len(asked) and all(r.lang_pred == r.want for r in got)
    assert all((r.lang_score == 0) == (r.lang_pred == "und") for r in got)


def test_without_labelled_texts_every_language_is_unknown(spark):
    docs = spark.createDataFrame([("some words", None), (None, "en"), ("12", None)], "text string, lang string")
    for labelled in (docs, docs.limit(0), spark.createDataFrame([("12 34", "en")], "text string, lang string")):
        got = language.identify(docs, "text", language.fit(labelled, "text", "lang")).collect()
        assert [(r.lang_pred, r.lang_score) for r in got] == [("und", 0.0)] * 3


def test_results_stay_with_their_texts_over_many_portions(spark):
    rows = [(i, "the cat and the dog" if i % 3 else "der Hund und die Katze", "en" if i % 3 else "de") for i in range(900)]
    docs = spark.createDataFrame(rows, "id int, text string, lang string").coalesce(1)
    found = language.identify(docs, "text", language.fit(docs, "text", "lang")).collect()
    assert len(found) == len(rows) and all(r.lang_pred == r.lang for r in found)
