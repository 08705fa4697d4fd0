"""Scores by the suffix tree against a plain tree of dictionaries."""

import math
from collections import Counter, defaultdict

import pytest

from martsmith.llm import suffix_tree as st

DEPTH, END = st.DEPTH, 10


def plain_scores(training, texts):
    def spelled(text):
        return list(b" ".join([*(text or "").encode().lower().split(), b"\n"]))
    after = defaultdict(Counter)
    for text in training:
        symbols = [END] * DEPTH + spelled(text)
        for i in range(DEPTH, len(symbols)):
            for depth in range(DEPTH + 1):
                after[tuple(symbols[i - depth:i])][symbols[i]] += 1

    def kept(context):
        if not context:
            return True
        counts, shorter = after[context], after[context[1:]]
        return sum(n * math.log(n / counts.total() / (shorter[s] / shorter.total())) for s, n in counts.items()) >= st.LEAST_GAIN

    states = {c for c in list(after) if kept(c)}
    out = []
    for text in texts:
        symbols, total = [END] * DEPTH + spelled(text), 0.0
        for i in range(DEPTH, len(symbols)):
            p = 1 / 256
            for depth in range(DEPTH + 1):
                context = tuple(symbols[i - depth:i])
                if context in states:
                    p = (after[context][symbols[i]] + st.SHORTER_WEIGHT * p) / (after[context].total() + st.SHORTER_WEIGHT)
            total += math.log10(p)
        out.append(total)
    return out


@pytest.mark.parametrize("portion", [st.PORTION, 40])
def test_scores_equal_a_plain_tree_in_any_number_of_portions(spark, monkeypatch, portion):
    monkeypatch.setattr(st, "PORTION", portion)
    training = [f"the cat {w} on the mat and the {w} dog ran" for w in ["sat", "slept", "ate", "Sat", "lay"]] * 6 + [None]
    texts = ["the cat sat", "zebra THE dog", "", None, "the cat sat", "ünï on the mat " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    docs = docs.union(docs.where("id = 1"))
    got = st.score(docs, "id", spark.createDataFrame([(t,) for t in training], "text string")).collect()
    assert len(got) == 7
    expected = plain_scores(training, texts)
    assert all(r.score == pytest.approx(expected[r.id], abs=1e-9) for r in got)
