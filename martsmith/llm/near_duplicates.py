"""Joining texts whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

1. Texts with equal shingle sets are one member of the join; copies are never compared.
2. Each set gets a label of eight MinHash values in each of ``TREES`` prefix tries. Members whose labels start
   with the same values form a bucket; equal buckets of several trees are taken once. The whole labels are
   matched first. The similarities of the links found so far tell how many a prefix of this length misses, and
   it is shortened by one value at a time until the target recall is reached.
3. Every pair of a bucket is verified exactly, at the longest prefix and in the first tree that bring it together.
   Large buckets are dealt into blocks, and tasks take pairs of blocks, so that no task holds a whole bucket. A task
   returns one row per member, with its number of links and the first member that it is linked with, never pairs.
4. The few similar pairs that share no prefix are found by their rare shingles. With the shingles of all sets
   in one order, rare ones first, two similar sets of n and m shingles have one in common among the first
   ``n - 0.8 n + 1`` and ``m - 0.8 m + 1``. Pairs with such a shingle that never met, and that their sizes
   and counts don't rule out, are verified exactly. So no link is lost.
5. Linked members are joined to classes by the smallest label, in rounds.

Words are runs of anything but ASCII white space, with A to Z lower-cased. A text of fewer than five words
is one shingle. Texts are read whole, whatever their length. A text without words, or NULL, is alone in its class.
Repeated rows are members of one set, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martsmith.llm.text import broadcast_up_to, portions

SHINGLE, THRESHOLD = 5, 0.8
TREES, RECALL = 16, 0.99
#: Values of a label, one byte each, and the shortest prefix that is matched.
LONGEST, SHORTEST = 8, 5
#: Members that a block of a large bucket holds on average.
BLOCK = 400
#: The same for buckets of a rare shingle, whose members are compared without their texts.
RARE_BLOCK = 2000
#: One of so many texts is read to learn which shingles are common, and most shingles that are ranked by it.
#: Both only change how many pairs share a rare shingle: any order of the shingles finds all similar pairs.
SAMPLED, MOST_RANKED = 16, 1_000_000
#: Counters that a set's shingles are dealt to by their highest bits.
COUNTERS = 128
#: Text hashes, of 8 bytes each, that are sent to every executor to pick the texts to compare. If there are more,
#: all texts are shuffled to find them.
BROADCAST_HASHES = 2_000_000


_RANDOM = np.random.default_rng(5)
_BYTES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(0, 2**63, (TREES * LONGEST, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=16)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the text's runs of :data:`SHINGLE` words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    n = 1 << max(16, len(raw).bit_length())
    # A rolling hash: sums of byte values times powers give the hash of any run of bytes at once.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _powers(_BASE, n)[:len(raw)])])
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    run = min(SHINGLE, len(words))
    first, last = starts[:len(words) - run + 1], ends[run - 1:]
    found = (sums[last] - sums[first]) * _powers(_INVERSE, n)[first]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]


def labels(found: np.ndarray) -> np.ndarray:
    """The set's label in each tree: a byte of each of :data:`LONGEST` MinHash values, the first one highest."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 4096):
        np.minimum(least, (_FACTORS * found[at:at + 4096]).min(axis=1), out=least)
    least ^= least >> np.uint64(29)
    return ((least * np.uint64(_BASE)) >> np.uint64(56)).astype(np.uint8).view(">i8").astype(np.int64)


def prefixes(trees: np.ndarray, length: int) -> np.ndarray:
    return trees.view(np.uint64) >> np.uint64(8 * (LONGEST - length))


def common_shingles(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found more than once in a sample of the texts, sorted, and how often each was."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(np.concatenate([shingles(None), *map(shingles, batch["text"])]), return_counts=True)
            yield pd.DataFrame({"shingle": found.view(np.int64), "n": n})

    rows = (docs.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
            .mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "shingle").limit(MOST_RANKED).toArrow().to_pandas().sort_values("shingle"))
    return rows["shingle"].to_numpy(), rows["n"].to_numpy()


def rarest(found: np.ndarray, common: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """The first shingles of a set, rare ones first, of which any similar set has one among its own first."""
    values = found.view(np.int64)
    n = np.zeros(len(values), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        n = np.where(common[at] == values, counts[at], 0)
    return values[np.argsort(n, kind="stable")[:len(values) - math.ceil(threshold * len(values) - 1e-6) + 1]]


def counters(found: np.ndarray) -> bytes:
    """How many shingles fall to each counter, up to 255; two sets differ in at least the sum of differences."""
    place = (found >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)
    return np.minimum(np.bincount(place, minlength=COUNTERS), 255).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, key: str, text: str, threshold: float) -> DataFrame:
    """(key, text_hash, set_id, size, trees, rare, counters) of every row.

    All but the first two are NULL for a text without words.
    """
    ranked = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.list_(pa.int64())
        kinds = {"set_id": pa.binary(), "size": pa.int64(), "trees": numbers, "rare": numbers, "counters": pa.binary()}
        for batch in portions(batches):
            rows = []
            for found in (shingles(text.as_py()) for text in batch["text"]):
                rows.append((hashlib.md5(found.tobytes()).digest(), len(found), labels(found),
                             rarest(found, *ranked.value, threshold), counters(found)) if len(found) else (None,) * 5)
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "text_hash": batch["text_hash"],
                **{name: pa.array(values, type=kind) for (name, kind), values in zip(kinds.items(), zip(*rows))}})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
            .mapInArrow(sign, f"key {kind}, text_hash long, set_id binary, size long, trees array<long>, "
                               "rare array<long>, counters binary"))


def block_links(length: int, tree: int, within: bool, second: np.ndarray, trees: np.ndarray, sets: list[np.ndarray],
                threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each member of a pair of blocks: its links, the first member that it is connected with, and how many
    links there would be to find for each length of prefix, if those of its links' similarities are found by chance.

    ``second`` tells the members of the second block; ``within`` is set where both blocks are one.
    """
    m = len(sets)
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=m)
    values, row, shared = np.concatenate(sets), np.repeat(np.arange(m), sizes), np.zeros((m, m), dtype=np.float32)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    # Only shingles of several sets can be shared. They get a column each.
    several = np.bincount(column) > 1
    row, column = row[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    columns = int(several.sum())
    step = max(1, min(columns, max(256, 4_000_000 // m)))
    for low in range(0, columns, step):
        a, b = np.searchsorted(column, [low, low + step])
        held = np.zeros((m, step), dtype=np.float32)
        held[row[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
    for t in range(TREES):
        # Pairs that met before: at a longer prefix in any tree, or at this one in an earlier tree.
        before = length if t < tree else length + 1
        if before <= LONGEST:
            prefix = prefixes(trees[:, t], before)
            linked &= prefix[:, None] != prefix
    if not within:
        linked &= second[:, None] != second
    np.fill_diagonal(linked, False)
    one, other = np.nonzero(linked)
    similarity = np.minimum(shared[one, other] / (sizes[one] + sizes[other] - shared[one, other]), 1)
    to_find = np.stack([np.bincount(one, 1 / (1 - (1 - similarity ** n) ** TREES), minlength=m)
                        for n in range(SHORTEST, LONGEST + 1)], axis=1)
    label = np.arange(m)
    while True:
        least = np.minimum(label, np.where(linked, label, m).min(axis=1))
        if (least == label).all():
            return linked.sum(axis=1), label, to_find
        label = least


def groups(batches: Iterator[pd.DataFrame], place: list[str]) -> Iterator[list[pd.DataFrame]]:
    """The groups of two and more rows with equal values in ``place``, which stand together."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = batch if held is None else pd.concat([held, batch])
        if held is None or not len(held):
            continue
        # The last group may go on in the next batch.
        starts = np.flatnonzero((held[place] != held[place].shift()).any(axis=1).to_numpy())
        whole = starts if batch is None else starts[:-1]
        ends = np.append(starts[1:], len(held))[:len(whole)]
        yield [held.iloc[a:b] for a, b in zip(whole, ends) if b - a > 1]
        held = held.iloc[len(held) if batch is None else starts[-1]:]


def block_pairs(members: DataFrame) -> DataFrame:
    """Each member once per pair (``a``, ``b``) of blocks of its bucket that its own ``block`` is part of."""
    return members.withColumn("pair", F.explode_outer(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b"))))
    ).select("*", "pair.*").drop("pair", "blocks")


def verified_links(members: DataFrame, length: int, threshold: float) -> DataFrame:
    """(set_id, leader, links, to_find) from the members of all pairs of blocks, with their texts."""
    place = ["tree", "prefix", "a", "b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in groups(batches, place):
            for rows in found:
                first = rows.iloc[0]
                links, label, to_find = block_links(
                    length, first["tree"], first["a"] == first["b"], (rows["block"] == first["b"]).to_numpy(),
                    np.stack(rows["trees"].to_list()), [shingles(t) for t in rows["text"]], threshold)
                ids, some = rows["set_id"].to_numpy(), np.flatnonzero(links)
                if not len(some):
                    continue
                yield pd.DataFrame({"set_id": ids[some], "leader": ids[label[some]], "links": links[some],
                                    "to_find": list(to_find[some])})

    return (members.repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(compare, "set_id binary, leader binary, links long, to_find array<double>"))


def forest_links(sets: DataFrame, texts: Callable[[DataFrame], DataFrame], threshold: float) -> tuple[DataFrame, int]:
    """The links of sets that share a prefix in some tree, and the length to which the prefix was shortened."""
    links, length = None, LONGEST
    while True:
        def prefix(n: int, label: str = "label") -> Column:
            return F.shiftrightunsigned(label, 8 * (LONGEST - n))

        placed = sets.select("set_id", F.posexplode_outer("trees").alias("tree", "label")).withColumn("prefix", prefix(length))
        longer = prefix(min(length + 1, LONGEST))
        # A bucket in which all members share a longer prefix brings no new pairs together.
        new = F.lit(True) if length == LONGEST else F.min(longer) != F.max(longer)
        buckets = (placed.groupBy("tree", "prefix")
                   .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("held"), new.alias("new"))
                   .where("n > 1 and new").groupBy("n", "held").agg(F.min(F.struct("tree", "prefix")).alias("at")).select("n", "at.*"))
        members = (placed.join(buckets, ["tree", "prefix"]).drop("label")
                   .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
                   .withColumn("block", F.pmod(F.xxhash64("set_id", "tree"), F.col("blocks")))).checkpoint()
        found = verified_links(block_pairs(members).join(texts(members.select("set_id")), "set_id"), length, threshold).checkpoint()
        links = found if links is None else links.unionByName(found)
        n, to_find = links.agg(F.sum("links"), F.sum(F.get("to_find", F.lit(length - SHORTEST)))).first()
        if length == SHORTEST or not n or n >= RECALL * to_find:
            return links.drop("to_find"), length
        length -= 1


def block_candidates(within: bool, second: np.ndarray, trees: np.ndarray, sizes: np.ndarray, counted: np.ndarray,
                     threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all pairs that share no prefix and can be similar by their sizes and counters."""
    m = len(sizes)
    for low in range(0, m, 64):
        rows = np.arange(low, min(low + 64, m))[:, None]
        apart = (np.arange(m) > rows) & (np.minimum(sizes[rows], sizes) >= threshold * np.maximum(sizes[rows], sizes) - 1e-6)
        if not within:
            apart &= second[rows] != second
        for tree in trees.T:
            apart &= tree[rows] != tree
        a, b = np.nonzero(apart)
        a += low
        for at in range(0, len(a), 10_000):
            i, j = a[at:at + 10_000], b[at:at + 10_000]
            differ = np.abs(counted[i] - counted[j]).sum(axis=1)
            near = differ * (1 + threshold) <= (1 - threshold) * (sizes[i] + sizes[j]) + 1e-5
            yield i[near], j[near]


def unmet_candidates(signed: DataFrame, sets: DataFrame, length: int, threshold: float) -> DataFrame:
    """(one, other): hashes of the ids of sets that have a rare shingle in common and share no prefix of ``length``."""
    rare = (signed.where("set_id is not null")
            .select(F.xxhash64("set_id").alias("id"), F.explode_outer("rare").alias("shingle")))
    # Every set has other rare shingles beside one that many share, so no shingle holds a large part of these rows.
    alike = Window.partitionBy("shingle")
    held = (rare.withColumn("shared", F.min("id").over(alike) != F.max("id").over(alike)).where("shared").drop("shared")
            .distinct().checkpoint())
    buckets = (held.groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("held"))
               .groupBy("n", "held").agg(F.min("shingle").alias("shingle")).select("n", "shingle"))
    members = (held.join(buckets, "shingle").withColumn("blocks", F.ceil(F.col("n") / RARE_BLOCK)).drop("n")
               .withColumn("block", F.pmod(F.xxhash64("id", "shingle"), F.col("blocks"))))
    place = ["shingle", "a", "b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in groups(batches, place):
            for rows in found:
                first, ids = rows.iloc[0], rows["id"].to_numpy()
                counted = np.frombuffer(b"".join(rows["counters"]), dtype=np.uint8).reshape(len(rows), COUNTERS)
                for i, j in block_candidates(
                        first["a"] == first["b"], (rows["block"] == first["b"]).to_numpy(),
                        prefixes(np.stack(rows["trees"].to_list()), length), rows["size"].to_numpy(), counted.astype(np.int16), threshold):
                    if len(i):
                        yield pd.DataFrame({"one": np.minimum(ids[i], ids[j]), "other": np.maximum(ids[i], ids[j])})

    known = sets.select(F.xxhash64("set_id").alias("id"), "size", "trees", "counters")
    return (block_pairs(members).join(known, "id").repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(compare, "one long, other long").distinct())


def texts_of(docs: DataFrame, text: str, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, trees, text) of the sets whose ids are in ``wanted``, each with one of its texts."""
    located = sets.join(wanted.distinct(), "set_id").select(
        "set_id", "trees", F.col("first.text_hash").alias("text_hash")).checkpoint()
    hashed = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    picked = hashed.join(broadcast_up_to(located.select("text_hash"), located.count(), BROADCAST_HASHES), "text_hash", "left_semi")
    return picked.dropDuplicates(["text_hash"]).join(located, "text_hash").drop("text_hash")


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label): the smallest node of the component of every node of ``edges``."""
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # Take the label's own label too, which halves the way to the smallest node.
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = closer.join(further, "label").select("node", "old", F.least("label", "further").alias("label")).checkpoint()
        labels = step.select("node", "label")
        if step.where("old != label").isEmpty():
            return labels


@F.pandas_udf(DoubleType())
def similarity(one: pd.Series, other: pd.Series) -> pd.Series:
    """The Jaccard similarity of the shingle sets of two texts that have words."""
    found, text, b = [], None, None
    for first, second in zip(one, other):
        # The pairs of one text mostly stand together.
        if second != text:
            text, b = second, shingles(second)
        a = shingles(first)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        found.append(shared / (len(a) + len(b) - shared))
    return pd.Series(found, dtype=float)


def sets_of(signed: DataFrame) -> DataFrame:
    """One row for each shingle set of the signed rows, with its ``first`` row."""
    return (signed.where("set_id is not null").groupBy("set_id")
            .agg(F.min(F.struct(F.col("key").isNull().alias("missing"), "key", "text_hash")).alias("first"),
                 *(F.any_value(c).alias(c) for c in ["size", "trees", "counters"])))


def classify(docs: DataFrame, key: str, text: str, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signed rows, the links of each set, and (set_id, first, label) of each set.

    ``first`` is the row of the set with the smallest key and text hash; rows without a key come last.
    """
    signed = signatures(docs, key, text, threshold).checkpoint()
    sets = sets_of(signed)
    met, length = forest_links(sets, partial(texts_of, docs, text, sets), threshold)
    candidates = unmet_candidates(signed, sets, length, threshold).checkpoint()
    ids = candidates.select(F.explode(F.array("one", "other")).alias("id")).distinct()
    unmet = (texts_of(docs, text, sets, sets.select("set_id").join(ids, F.xxhash64("set_id") == F.col("id")).drop("id"))
             .select(F.xxhash64("set_id").alias("id"), "set_id", "text").checkpoint())
    one, other = (unmet.select(F.col("id").alias(side), F.struct("set_id", "text").alias(f"_{side}"))
                  for side in ["one", "other"])
    found = (broadcast_up_to(candidates, candidates.count(), BROADCAST_HASHES).join(one, "one").join(other, "other")
             .where(similarity("_one.text", "_other.text") >= threshold - 1e-9)
             .select(F.explode(F.array("_one.set_id", "_other.set_id")).alias("set_id"),
                     F.col("_one.set_id").alias("leader"), F.lit(1).cast("long").alias("links")))
    links = met.unionByName(found).checkpoint()
    labels = connected(links, "set_id", "leader")
    classes = (sets.select("set_id", "first")
               .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("label", F.coalesce("label", "set_id")))
    return signed, links, classes


def join_similar(docs: DataFrame, key: str, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """(key, class_id, n_links) for every row of ``docs``.

    ``class_id`` is the smallest key of the row's class that isn't NULL, and ``n_links`` the number of
    different shingle sets in the table that are similar to the row's own. Rows may repeat, and keys may be NULL.
    """
    signed, links, classes = classify(docs, key, text, threshold)
    least = classes.groupBy("label").agg(F.min("first")["key"].alias("class_id"))
    counts = links.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    known = classes.join(least, "label").join(counts, "set_id", "left").select("set_id", "class_id", "n_links")
    return (signed.select("key", "set_id").join(known, "set_id", "left")
            .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_first(docs: DataFrame, key: str, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class of similar texts: that with the smallest key.

    Rows without a key are kept only where their class has no other. Of equal rows without words one is kept.
    """
    signed, _, classes = classify(docs, key, text, threshold)
    first = classes.groupBy("label").agg(F.min("first").alias("first")).select("first.key", "first.text_hash")
    alone = signed.where("set_id is null").select("key", "text_hash").distinct()
    # A row is known by the hash of its key and text.
    copies = signed.groupBy(F.xxhash64("key", "text_hash").alias("_row")).agg(F.count("*").alias("_copies"))
    kept = first.unionByName(alone).select(F.xxhash64("key", "text_hash").alias("_row")).join(copies, "_row").checkpoint()
    rows = docs.withColumn("_row", F.xxhash64(key, F.xxhash64(text)))
    if kept.count() > BROADCAST_HASHES:
        return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
    # With so few rows only those that repeat have to be moved.
    once, repeated = (rows.join(F.broadcast(kept.where(which).select("_row")), "_row", "left_semi")
                      for which in ("_copies = 1", "_copies > 1"))
    return once.unionByName(repeated.dropDuplicates(["_row"])).select(docs.columns)
