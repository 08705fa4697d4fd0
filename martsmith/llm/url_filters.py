"""Judging captures of web pages by the URL lists that held when they were fetched.

List changes (key, list, changed_at, listed) become validity intervals: an entry holds from the change that
adds it until the next change. An as-of join then gives every capture the entries that hold at its fetch
time. A key is a lower-case host, which also covers the hosts below it, or a host with the first parts of a path.

A NULL URL or fetch time, and a URL without a host, match nothing. Of several changes of an entry at one
time, one that adds it wins. Equal captures are judged once and get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(changes: DataFrame) -> DataFrame:
    """(key, list, since, until) of every time that an entry holds; ``until`` is NULL while it still does."""
    history = Window.partitionBy("key", "list").orderBy("changed_at")
    return (changes.where("key is not null and changed_at is not null")
            .groupBy("key", "list", "changed_at").agg(F.bool_or("listed").alias("listed"))
            .withColumn("until", F.lead("changed_at").over(history)).where("listed")
            .select("key", "list", F.col("changed_at").alias("since"), "until"))


def url_keys(url: Column) -> Column:
    """All keys that cover a URL: its host and those above it, and its host with each part of its path."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, "^[^/]*", 0), r"^.*@|:\d*$", ""))
    labels, parts = F.split(host, r"\."), F.array_remove(F.split(F.regexp_extract(rest, "/.*$", 0), "/"), "")
    above = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    below = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(above, below)))


def judge(captures: DataFrame, url: str, fetched_at: str, changes: DataFrame) -> DataFrame:
    """``captures`` with ``lists``: the sorted names of the lists that covered each capture when fetched."""
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).dropna().distinct()
    at = F.col("_at")
    held = (asked.withColumn("key", F.explode_outer(url_keys(F.col("_url")))).join(intervals(changes), "key")
            .where((at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until"))))
            .groupBy("_url", "_at").agg(F.sort_array(F.collect_set("list")).alias("_lists")))
    return (captures.drop("lists").join(held, (F.col(url) == F.col("_url")) & (F.col(fetched_at) == at), "left")
            .withColumn("lists", F.coalesce("_lists", F.array().cast("array<string>")))
            .drop("_url", "_at", "_lists"))
