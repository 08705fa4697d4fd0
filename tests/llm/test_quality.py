"""Cutoffs proven on labelled texts, given by their measures, which are made up for these tests."""

from martsmith.llm import quality


def measured(spark, strata):
    """For each stratum: ``n`` texts of 100 characters, of which ``symbols`` have half of them as symbols."""
    rows = [(name, 20, 100, 50 * (i < symbols), 1, 0, 0) for name, (n, symbols) in strata.items() for i in range(n)]
    return spark.createDataFrame(rows, "lang string, " + ", ".join(f"{m} long" for m in quality.MEASURES))


def test_a_few_hundred_clean_labels_prove_the_strictest_cutoffs(spark):
    good = measured(spark, {"de": (440, 0), "en": (2000, 4), "es": (430, 0), "fr": (2000, 20)})
    cutoffs = {r.stratum: tuple(r)[1:] for r in quality.fit_cutoffs(good, "lang").collect()}
    strictest = tuple(min(cuts) for cuts in quality.CUTOFFS.values())
    # At an error of 0.05 / 4, 436 labels without a rejected one prove a share of at most 1 %.
    assert cutoffs == {"de": strictest, "en": strictest, "es": (None,) * 3, "fr": (None,) * 3}


def test_rules_are_tightened_until_the_first_failure(spark):
    good = measured(spark, {"de": (1000, 0)})
    # Each text repeats one line of four, which only the stricter cutoffs reject.
    good = good.selectExpr("* except (n_lines, n_dup_lines)", "4L as n_lines", "1L as n_dup_lines")
    row = quality.fit_cutoffs(good, "lang").first()
    assert (row.symbol_share, row.dup_line_share, row.repeat_share) == (0.01, 0.3, None)
