"""URL lists as of the fetch time. All hosts and dates are made up for the tests."""

from datetime import datetime

from martsmith.llm.url_filters import judge


def test_entries_hold_from_their_listing_to_their_removal(spark):
    def day(n):
        return datetime(2024, 1, n)
    changes = spark.createDataFrame([
        ("bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False),
        ("bad.example", "spam", day(20), True), ("site.example/ads", "adult", day(1), True),
        ("bad.example", "adult", day(8), True), (None, "spam", day(1), True), ("x.example", "spam", None, True),
    ], "key string, list string, changed_at timestamp, listed boolean")
    rows = [
        ("https://www.Bad.example:8080/a?b", day(5), ["spam"]), ("https://bad.example", day(4), []),
        ("http://u@bad.example/#x", day(9), ["adult", "spam"]), ("bad.example/x", day(10), ["adult"]),
        ("https://bad.example", day(25), ["adult", "spam"]), ("https://notbad.example", day(9), []),
        ("https://site.example/ads/1", day(2), ["adult"]), ("https://site.example/adsl", day(2), []),
        ("https://site.example/ads/1", day(2), ["adult"]), (None, day(2), []), ("https://bad.example", None, []), ("", day(9), []),
    ]
    captures = spark.createDataFrame([(u, t, "kept") for u, t, _ in rows], "url string, at timestamp, lists string")
    got = judge(captures, "url", "at", changes).collect()
    assert sorted(map(repr, ((r.url, r["at"], r.lists) for r in got))) == sorted(map(repr, rows))
    assert judge(captures.limit(0), "url", "at", changes).count() == 0
    assert all(r.lists == [] for r in judge(captures, "url", "at", changes.limit(0)).collect())
