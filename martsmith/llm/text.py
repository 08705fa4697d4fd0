"""Word splitting and row measures shared by the text operators, as Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
#: Rows of an Arrow batch that Python turns into objects of its own at a time.
PORTION = 200


def portions[T: (pa.Array, pa.RecordBatch)](batches: Iterator[T]) -> Iterator[T]:
    """The batches in slices of a few rows. Strings and lists take several times more memory in Python than in Arrow."""
    for batch in batches:
        for low in range(0, len(batch), PORTION):
            yield batch.slice(low, PORTION)


def whole_text(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between runs of characters of the class ``separators``."""
    return F.array_remove(F.split(whole_text(text), f"[{separators}]+"), "")


def spaced_words(text: Column) -> Column:
    """Words as runs of anything but ASCII white space."""
    return split_words(text, r"\x20\x09-\x0D")


def with_window_hashes(df: DataFrame, words: str, length: int, out: str) -> DataFrame:
    """``df`` with ``out``: a 64-bit hash per run of ``length`` consecutive words, in order.

    Hashes of short runs are joined to hashes of longer ones, so that each word is hashed once
    and each doubling takes one pass. The array is empty for texts of fewer words.
    """
    def joined(a: str, b: str, step: int) -> Column:
        """Hashes of runs that start with a run of ``a`` and go on with one of ``b``."""
        return F.zip_with(a, F.slice(b, step + 1, F.size(b)), lambda x, y: F.xxhash64(x, y))

    part = f"{out}_part"
    df = df.withColumn(f"{part}1", F.transform(words, lambda w: F.xxhash64(w)))
    have, covered, last = [1], 0, None
    while have[-1] * 2 <= length:
        n = have[-1]
        df = df.withColumn(f"{part}{n * 2}", joined(f"{part}{n}", f"{part}{n}", n))
        have.append(n * 2)
    for n in reversed(have):
        if covered + n <= length:
            df = df.withColumn(out, joined(last, f"{part}{n}", covered) if last
                               else F.col(f"{part}{n}"))
            covered, last = covered + n, out
    runs = F.greatest(F.size(words) - (length - 1), F.lit(0))
    return df.withColumn(out, F.slice(out, 1, runs)).drop(*(f"{part}{n}" for n in have))


def words_in_spans(spans: Column) -> Column:
    """How many positions lie in at least one (first, last) span of the sorted array; 0 for NULL."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("n"))
    return F.coalesce(F.aggregate(
        spans, start,
        lambda s, x: F.struct(
            F.greatest(s["last"], x["last"]).alias("last"),
            (s["n"] + F.greatest(x["last"] - F.greatest(s["last"], x["first"] - 1), F.lit(0))).alias("n")),
        lambda s: s["n"]), F.lit(0)).cast("long")


def broadcast_up_to(df: DataFrame, rows: int, most: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are at most ``most``; else joined by shuffle."""
    return F.broadcast(df) if rows <= most else df
