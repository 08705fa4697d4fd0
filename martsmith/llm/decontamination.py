"""Finding and removing benchmark passages in training documents.

Every item is cut into windows of ``length`` consecutive words (an item of fewer words is one
window). A document word is hit when it lies in an occurrence of a window. The search has two
steps:

1. Any occurrence of a window holds a shorter run that starts at a multiple of a fixed stride, so
   hashing those runs alone finds every text that can hold a window. The runs of the benchmark
   form a hash set that is broadcast while it has at most ``broadcast_rows`` rows; a larger set
   is joined by a shuffle.
2. Texts found that way are compared window by window as text, which removes false candidates.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. NULL and
empty texts have no words and are never hit. Texts are identified by their SHA-256, so repeated
rows share one search and get equal results; no identifier has to be unique or set. Texts are read whole,
whatever their length. Without documents the result is empty, and without items nothing is hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.text import (ascii_lower, broadcast_up_to, split_words, whole_text,
                                words_in_spans)

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: Largest hash set that is sent to every executor (about 100 MB); beyond it Spark joins by shuffle.
BROADCAST_ROWS = 2_000_000
#: Most texts with passages that are sent to every executor with their items; more are joined by a shuffle.
BROADCAST_TEXTS = 100_000


def normalised_words(text: Column) -> Column:
    return split_words(ascii_lower(whole_text(text)), SEPARATORS)


def _run_length(n: int) -> int:
    """Words of the run that any occurrence of a window of ``n`` words holds at a multiple of the stride."""
    return (n + 1) // 2


def _runs(words: Column, n: int, stride: int) -> Column:
    """Hashes of the runs for windows of ``n`` words that start at every ``stride``-th word."""
    length = _run_length(n)
    return F.when(F.size(words) >= length,
                  F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1), F.lit(stride)),
                              lambda i: F.xxhash64(F.lit(n), F.slice(words, i, length)))).otherwise(F.array().cast("array<long>"))


def _windows(words: Column, n: int) -> Column:
    """(first, last, window) of every run of ``n`` words."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("first"), (i + (n - 1)).alias("last"), F.concat_ws(" ", F.slice(words, i, n)).alias("window")))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """(window, n, items): each distinct window as text, its word count and the items holding it.

    An item is a pair of identifier and words, so items without an identifier are told apart by their words.
    """
    words = benchmark.select(F.col(item_id).cast("string").alias("id"),
                             normalised_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    cut = F.when(F.size("words") >= length, _windows(F.col("words"), length)["window"]).otherwise(
        F.array(F.concat_ws(" ", "words")))
    item = F.struct("id", F.xxhash64("words").alias("words"))
    windows = words.select(item.alias("item"), F.least(F.size("words"), F.lit(length)).alias("n"), F.explode_outer(cut).alias("window"))
    return windows.groupBy("window", "n").agg(F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, text: str, benchmark: DataFrame, item_id: str = "item_id",
                  item_text: str = "text", length: int = 10,
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(text_sha, spans, items) of every distinct text that holds a benchmark window.

    ``spans`` is a sorted array of (first, last) word positions from 1, one per occurrence, and
    ``items`` the items whose windows occur, as (id, hash of the words) sorted by identifier.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, length).checkpoint()
    counts = {r.n: r.windows for r in windows.groupBy("n").agg(F.count("*").alias("windows")).collect()}
    texts = docs.select(F.sha2(whole_text(F.col(text)), 256).alias("text_sha"),
                        normalised_words(F.col(text)).alias("words"))
    sizes, none = sorted(counts), F.array()
    # All window lengths, at most ``length`` of them, are searched in one pass.
    wanted = F.coalesce(*(F.when(F.col("n") == n, _runs(F.split("window", " "), n, 1)) for n in sizes), none.cast("array<long>"))
    runs = windows.select(F.explode_outer(wanted).alias("run")).distinct()
    own_runs = F.concat(none.cast("array<long>"), *(_runs(F.col("words"), n, n - _run_length(n) + 1) for n in sizes))
    most_runs = sum(count * (n - _run_length(n) + 1) for n, count in counts.items())
    candidates = (texts.select("text_sha", F.explode_outer(own_runs).alias("run"))
                  .join(broadcast_up_to(runs, most_runs, broadcast_rows), "run", "left_semi")
                  .select("text_sha").distinct().checkpoint())
    window = "array<struct<first:int,last:int,window:string>>"
    own_windows = F.concat(none.cast(window), *(_windows(F.col("words"), n) for n in sizes))
    return (texts.join(broadcast_up_to(candidates, candidates.count(), broadcast_rows), "text_sha", "left_semi")
            .dropDuplicates(["text_sha"]).select("text_sha", F.explode_outer(own_windows).alias("at")).select("text_sha", "at.*")
            .join(broadcast_up_to(windows.select("window", "items"), sum(counts.values()), broadcast_rows), "window")
            .groupBy("text_sha").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
                                     F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def mark_contamination(docs: DataFrame, text: str, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``n_items`` and ``items``, the identifiers of the items that are set.

    Columns of ``docs`` that have these names are replaced.
    """
    found = find_passages(docs, text, benchmark, **options).select(
        F.col("text_sha").alias("_found"), words_in_spans(F.col("spans")).alias("_hit"), F.col("items").alias("_items")).checkpoint()
    keyed = docs.drop("n_words", "n_hit", "n_items", "items").withColumn("_sha", F.sha2(whole_text(F.col(text)), 256))
    return (keyed.withColumn("n_words", F.size(normalised_words(F.col(text))).cast("long"))
            .join(broadcast_up_to(found, found.count(), BROADCAST_TEXTS), F.col("_sha") == F.col("_found"), "left")
            .withColumn("n_hit", F.coalesce("_hit", F.lit(0)).cast("long"))
            .withColumn("n_items", F.coalesce(F.size("_items"), F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce(F.filter(F.col("_items")["id"], lambda i: i.isNotNull()), F.array().cast("array<string>")))
            .drop("_sha", "_found", "_hit", "_items"))


def remove_contaminated(docs: DataFrame, text: str, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window, in the same columns."""
    found = find_passages(docs, text, benchmark, **options).select(F.col("text_sha").alias("_found")).checkpoint()
    sha = F.sha2(whole_text(docs[text]), 256)
    return docs.join(broadcast_up_to(found, found.count(), BROADCAST_TEXTS), sha == F.col("_found"), "left_anti")
