"""Scoring texts with a probabilistic suffix tree over bytes.

The tree's states are contexts of up to ``DEPTH`` bytes. A longer context is retained only where the bytes
after it follow another distribution than after its suffix, one byte shorter: its count times the
divergence of the two has to pass a threshold. Each state's distribution is smoothed towards that of the
next shorter retained context, and a byte is scored in the longest retained context before it.

A text is read as its words (runs of anything but ASCII white space, with A to Z lower-cased), each
followed by a space, and then one end mark. NULL reads as the empty text, which has the end alone. Texts are read
whole, whatever their length. Repeated rows get equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the longest context; with the byte after it, it fits a 64-bit integer.
DEPTH = 5
#: The end mark counts as a token; no word holds this byte.
END = b"\n"
#: Least count times divergence (in nats) of a context that is retained.
LEAST_GAIN = 3.0
#: Rows of the tree (contexts with a byte after them) that a task holds at a time.
PORTION = 2_000_000
#: Pseudo-counts that a state gives to the distribution of the shorter context.
SHORTER_WEIGHT = 20.0


def tokens(text: str | None) -> list[bytes]:
    """The words of the text, without the end mark; ``bytes.split`` splits at ASCII white space."""
    return (text or "").encode().lower().split()


def spelled(words: list[bytes]) -> bytes:
    return b" ".join([*words, END])


def grams(texts: list[bytes]) -> np.ndarray:
    """One integer per byte of the texts, in order.

    The highest byte of an integer is the symbol itself; those before it follow, the nearest first, so
    that shorter contexts are prefixes. End marks stand before the start of each text.
    """
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    before = END * DEPTH
    raw = np.frombuffer(before + before.join(texts), dtype=np.uint8)
    codes = np.zeros(len(raw) - DEPTH, dtype=np.int64)
    for back in range(DEPTH + 1):
        codes <<= 8
        codes |= raw[DEPTH - back:len(raw) - back]
    return codes[np.repeat(np.tile([True, False], len(texts)),
                           np.ravel(np.column_stack([lengths, np.full(len(texts), DEPTH)])))[:len(codes)]]


def portions(batches: Iterator[pd.DataFrame], size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows in portions of about ``size`` characters, to bound the memory of a task."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // size
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts ``n`` of all tokens (``word``) and all contexts with the byte after them (``gram``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches):
            split = [tokens(t) for t in rows["text"]]
            words = Counter(w for words in split for w in words)
            words[END] += len(split)
            codes, found = pd.factorize(grams([spelled(words) for words in split]))
            yield pd.DataFrame({"word": [w.decode() for w in words], "gram": 0, "n": list(words.values())})
            yield pd.DataFrame({"word": None, "gram": found, "n": np.bincount(codes)})
    return (texts.select("text").mapInPandas(count, "word string, gram long, n long")
            .groupBy("word", "gram").agg(F.sum("n").alias("n")))


def fit(longest: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Train on (gram, n), the counts of the longest contexts with the byte after them.

    Returns the tree as (depth, gram, n), one row for each retained context and byte seen after it.
    """
    levels = None
    for depth in range(DEPTH + 1):
        level = (longest.groupBy(F.shiftright("gram", 8 * (DEPTH - depth)).alias("gram"))
                 .agg(F.sum("n").alias("n"))
                 .select(F.lit(depth).alias("depth"), "gram", "n",
                         F.col("gram").bitwiseAND((1 << 8 * depth) - 1).alias("context")))
        levels = level if levels is None else levels.unionByName(level)
    after = Window.partitionBy("depth", "context")  # at most 256 rows, one per next byte
    levels = levels.withColumn("total", F.sum("n").over(after)).checkpoint()
    shorter = levels.select((F.col("depth") + 1).alias("depth"), F.col("gram").alias("suffix"),
                            (F.col("n") / F.col("total")).alias("expected"))
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected")))
    retained = (levels.withColumn("suffix", F.shiftright("gram", 8)).join(shorter, ["depth", "suffix"])
                .groupBy("depth", "context").agg(gain.alias("gain"))
                .where(F.col("gain") >= least_gain).select("depth", "context"))
    columns = ["depth", "gram", "n"]
    return (levels.where("depth = 0").select(columns)
            .unionByName(levels.join(retained, ["depth", "context"], "left_semi").select(columns)).checkpoint())


def portions_of(tree: DataFrame, rows: int) -> Iterator[tuple[int, int, DataFrame]]:
    """The tree in portions of about ``rows`` rows, by the two bytes before a symbol: (from, until, portion).

    A byte is scored by contexts that end with the same two bytes, so one portion is enough for it. Contexts of
    fewer bytes, at most 257, are in every portion.
    """
    pair = F.when(F.col("depth") >= 2, F.expr("shiftright(gram, 8 * (depth - 2))").bitwiseAND(0xFFFF))
    sizes = sorted((r.pair, r.n) for r in tree.groupBy(pair.alias("pair")).agg(F.count("*").alias("n")).collect() if r.pair is not None)
    first, held = 0, 0
    for at, n in sizes:
        if held and held + n > rows:
            yield first, at, tree.where(pair.isNull() | ((pair >= first) & (pair < at)))
            first, held = at, 0
        held += n
    yield first, 1 << 16, tree.where(pair.isNull() | (pair >= first))


class SuffixTree:
    """Retained contexts by length, each with its count and those of the bytes after it.

    Bytes are scored whose two bytes before, as a number, are from ``first`` on and below ``until``.
    """

    def __init__(self, rows: pd.DataFrame, first: int = 0, until: int = 1 << 16):
        self.levels, self.first, self.until = [], first, until
        for depth in range(DEPTH + 1):
            level = rows[rows["depth"] == depth].sort_values("gram")
            seen, counts = level["gram"].to_numpy(), level["n"].to_numpy()
            contexts, place = np.unique(seen & ((1 << 8 * depth) - 1), return_inverse=True)
            self.levels.append((contexts, np.bincount(place, counts, len(contexts)), seen, counts))

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Logarithm to base 10 of each byte's probability after the bytes before it."""
        p = np.full(len(codes), 1 / 256)
        for depth, (contexts, totals, seen, counts) in enumerate(self.levels):
            if not len(contexts):
                continue
            gram = codes >> 8 * (DEPTH - depth)
            context = gram & ((1 << 8 * depth) - 1)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            place = np.minimum(np.searchsorted(seen, gram), len(seen) - 1)
            n = np.where(seen[place] == gram, counts[place], 0)
            smoothed = (n + SHORTER_WEIGHT * p) / (totals[at] + SHORTER_WEIGHT)
            p = np.where(contexts[at] == context, smoothed, p)
        return np.log10(p)

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """Log-probability of each text, given as its words."""
        raw = [spelled(words) for words in texts]
        place, found = pd.factorize(grams(raw))
        order = np.argsort(found)  # neighbours share contexts, which makes looking them up fast
        pair = (found[order] >> 8 * (DEPTH - 2)) & 0xFFFF
        order = order[(pair >= self.first) & (pair < self.until)]
        logs = np.zeros(len(found))
        logs[order] = self.log_probability(found[order])
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        return np.add.reduceat(logs[place], np.cumsum(lengths) - lengths)


def scores_by(docs: DataFrame, key: str, tree: Broadcast) -> DataFrame:
    """(key, text_hash, further): what a further portion of the tree adds to the score of each row."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches):
            yield rows[["key", "text_hash"]].assign(further=tree.value.score([tokens(t) for t in rows["text"]]))

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInPandas(scored, f"key {kind}, text_hash long, further double"))


def score(docs: DataFrame, key: str, training: DataFrame, common_share: float = 2.5e-7) -> DataFrame:
    """Scores of the column ``text`` of ``docs``, by a tree trained on that of ``training``.

    A tree of over :data:`PORTION` rows is used in portions, each with a pass over the texts, so that no context is
    left out and no task holds the whole tree.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (by word counts alone, add-one smoothed) and ``score`` (by the tree), one row per row of ``docs``.
    Words that make up at least ``common_share`` of the tokens, so at most ``1 / common_share`` words, are
    looked up where the text is read. The counts of all others come from a join, which no frequent word
    can make uneven.
    """
    context = docs.sparkSession.sparkContext
    corpus = count_corpus(training).checkpoint()
    counts = corpus.where("word is not null").select("word", "n")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    common = counts.where(F.col("n") >= common_share * size.tokens).toArrow().to_pandas()
    trees = (context.broadcast(SuffixTree(portion.toArrow().to_pandas(), first, until))
             for first, until, portion in portions_of(fit(corpus.where("word is null").select("gram", "n")), PORTION))
    tree_part = next(trees)
    # The words go out as one string, which takes far less memory on the driver than a dictionary.
    shared = context.broadcast((
                                " ".join(common["word"]).encode(), np.log10(common["n"].to_numpy() + 1)))
    del common

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, (words, logs_of_words) = tree_part.value, shared.value
        known = dict(zip(words.split(b" "), logs_of_words.tolist()))
        for rows in portions(batches):
            texts = [tokens(t) for t in rows["text"]]
            flat = [w for words in texts for w in (*words, END)]
            lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
            starts = np.cumsum(lengths) - lengths
            logs = np.fromiter((known.get(w, 0.0) for w in flat), dtype=np.float64, count=len(flat))
            rare = np.flatnonzero(logs == 0)
            ends = np.searchsorted(rare, starts + lengths)
            yield pd.DataFrame({
                "key": rows["key"], "text_hash": rows["text_hash"], "n_tokens": lengths,
                "n_known": np.add.reduceat((logs > 0).astype(np.int64), starts),
                "base": np.add.reduceat(logs, starts), "score": tree.score(texts),
                "rare": [[flat[i].decode() for i in rare[a:b]] for a, b in zip(np.append(0, ends), ends)]})

    kind = docs.schema[key].dataType.simpleString()
    fields = "n_tokens:bigint,n_known:bigint,base:double,score:double"
    first = (docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
             .mapInPandas(scored, f"key {kind}, text_hash long, {fields.replace(':', ' ')}, rare array<string>"))
    # One row per rare word, and one that carries what is known of the text. Its word is one that no
    # text holds, and differs from text to text so that these rows spread over the join.
    whole = F.struct("n_tokens", "n_known", "base", "score").cast(f"struct<{fields}>")
    parts = F.concat(
        F.array(F.struct(F.concat(F.lit("\n"), F.col("text_hash")).alias("word"), whole.alias("whole"))),
        F.transform("rare", lambda w: F.struct(w.alias("word"), F.lit(None).cast(f"struct<{fields}>").alias("whole"))))
    rows = (first.select("key", "text_hash", F.explode_outer(parts).alias("part")).select("key", "text_hash", "part.*")
            .withColumn("further", F.lit(0.0)))
    for further in trees:
        rows = rows.unionByName(scores_by(docs, key, further), allowMissingColumns=True)
    # Equal rows meet in one group; each of their sums holds every copy.
    sums = (rows.join(counts, "word", "left").groupBy("key", "text_hash")
            .agg(F.count("whole").alias("copies"), F.max("whole").alias("whole"), F.count("n").alias("n_known"),
                 F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0)).alias("base"),
                 F.sum("further").alias("further")))
    total: Column = F.col("whole.n_tokens") * math.log10(size.tokens + size.words + 1)
    return sums.select(
        F.col("key").alias(key), "whole.n_tokens",
        (F.col("whole.n_known") + F.expr("n_known div copies")).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("whole.base") + F.col("base") / F.col("copies") - total).alias("base_score"),
        (F.col("whole.score") + F.col("further") / F.col("copies")).alias("score"),
        F.explode_outer(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).drop("copy")
