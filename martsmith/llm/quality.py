"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule is a share that grows as a text gets worse. The rules are tightened in one fixed order from
loose to strict: the cutoffs of the first rule come into force one by one, then those of the next
rule are added. A labelled holdout of good texts shows how many of them all cutoffs in force reject
together. A step is taken only when an exact binomial test shows, for its stratum, that this is at
most ``max_rejected`` of all good texts, and the first step that fails ends the sequence. As the
order doesn't depend on the labels, each stratum can spend its whole error level on every step; the
level is divided by the number of strata only, so all chosen cutoffs hold at once with probability
``1 - error``. A stratum with too few labels to prove the first step gets no cutoff, and the rules
keep all its texts.

Words are runs of anything but ASCII white space. NULL reads as a text without words. Rows are
measured one by one, so repeated rows and identifiers get equal results. Texts are read whole, whatever their
length, an empty table gives an empty result, and columns with the names of results are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.text import (SPACES, broadcast_up_to, spaced_words, whole_text,
                                with_window_hashes, words_in_spans)

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when the same text holds it again.
REPEAT_WINDOW = 5
#: The rules in the order in which they are tightened, with the cutoffs tested for each from strict to loose:
#: a text fails above the cutoff. Symbols come first, since prose in any language has few.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3],
    "dup_line_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5],
    "repeat_share": [0.02, 0.05, 0.08, 0.1, 0.15, 0.2],
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Most strata whose cutoffs are sent to every executor.
BROADCAST_STRATA = 100_000


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_repeat_words(df: DataFrame, words: str) -> DataFrame:
    """``df`` with ``n_repeat_words``: the words inside windows found twice or more in the text."""
    df = with_window_hashes(df, words, REPEAT_WINDOW, "_windows")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Sorted by hash, a repeated window stands beside its copies.
    df = df.withColumn("_placed", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    pairs = F.zip_with("_placed", F.slice("_placed", 2, F.size("_placed")),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    df = df.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(
        F.filter(pairs, lambda p: p.isNotNull())))))
    spans = F.transform("_starts", lambda p: F.struct(
        p.alias("first"), (p + (REPEAT_WINDOW - 1)).alias("last")))
    return df.withColumn("n_repeat_words", words_in_spans(spans)).drop("_windows", "_placed", "_starts")


def measure(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the columns :data:`MEASURES`, all long; columns with these names are replaced."""
    whole = whole_text(F.col(text))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: _length_without(x, SPACES) > 0)
    df = with_repeat_words(docs.drop(*MEASURES).withColumn("_words", spaced_words(F.col(text))), "_words")
    return (df.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", _length_without(whole, SPACES).cast("long"))
            .withColumn("n_symbols", (F.length(whole) - _length_without(whole, SYMBOLS)).cast("long"))
            .withColumn("_lines", lines)
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .drop("_words", "_lines"))


def rule_values() -> dict[str, Column]:
    """The value of each rule for a measured text; 0 for a text without words."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words")}


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed exactly in logarithms; 1 when k is over n * p."""
    ratio = math.log(p / (1 - p))
    start = F.struct((n * math.log(1 - p)).alias("term"), (n * math.log(1 - p)).alias("total"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + ratio
        high, low = F.greatest(s["total"], term), F.least(s["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.exp(F.aggregate(steps, start, add, lambda s: s["total"]))))


def fit_cutoffs(good: DataFrame, stratum: str, max_rejected: float = 0.01,
                error: float = 0.05) -> DataFrame:
    """(stratum, one column per rule): the strictest proven cutoffs, NULL for a rule without one.

    ``good`` holds measured texts that are labelled good; they should be a random part of the good
    texts of each stratum. All rules together reject at most ``max_rejected`` of them.
    """
    values = rule_values()
    steps = [(rule, cutoff) for rule, cuts in CUTOFFS.items() for cutoff in sorted(cuts, reverse=True)]
    # The first step that rejects a text; all later ones reject it too.
    rejected_at = F.least(*(F.when(values[rule] > cutoff, F.lit(step)).otherwise(F.lit(len(steps)))
                            for step, (rule, cutoff) in enumerate(steps)))
    counts = (good.select(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                          rejected_at.alias("at"))
              .groupBy("stratum").agg(F.count("*").alias("n"), F.array(
                  *(F.count_if(F.col("at") <= step) for step in range(len(steps)))).alias("rejected")).checkpoint())
    level = error / max(1, counts.count())
    # More rejected texts prove less, so the steps that are proven are those before the first failure.
    proven = (counts.select("stratum", "n", F.posexplode("rejected").alias("step", "rejected"))
              .withColumn("proven", binomial_at_most(F.col("rejected"), F.col("n"), max_rejected) <= level))
    return proven.groupBy("stratum").agg(*(
        F.min(F.when(F.col("proven"), F.element_at(F.create_map(*(
            F.lit(x) for step, (name, cutoff) in enumerate(steps) if name == rule for x in (step, cutoff))),
            F.col("step")))).alias(rule) for rule in CUTOFFS))


def apply_cutoffs(measured: DataFrame, stratum: str, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``passes``: false where a rule is above the cutoff of the row's stratum."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *(F.col(r).alias(f"_{r}") for r in CUTOFFS)).checkpoint()
    fails = F.lit(False)
    for rule, value in rule_values().items():
        fails = fails | F.coalesce(value > F.col(f"_{rule}"), F.lit(False))
    key = F.coalesce(measured[stratum].cast("string"), F.lit(""))
    return (measured.join(broadcast_up_to(limits, limits.count(), BROADCAST_STRATA),
                          key == F.col("_stratum"), "left")
            .withColumn("passes", ~fails).drop("_stratum", *(f"_{r}" for r in CUTOFFS)))
