"""Ranked search for the words of given items in all documents.

The score of a document sums, over the words of an item, a weight that is high for words few documents hold,
times a gain that grows with the word's share of the document. All scores are whole numbers, so results don't
depend on the order of addition.

1. One pass over the texts keeps, of every document, its length and its counts of the items' words. From
   these follow the number of documents that hold each word, and the average length.
2. Each task groups its documents, for one item after the other, by the set of the item's words that they
   hold. These sets are bit masks, cut from one bitmap per word. The most that any document with a mask can
   score is known from the mask alone, so masks are scored from the highest bound down, until no other
   mask can reach the best documents found. This drops no document that could be in the result.
3. The best documents of all tasks are ranked once more per item.

The items are a set of queries that is small beside the documents. They are taken in blocks, so no task holds
more than the words of one block. Words are runs of digits, letters and non-ASCII characters, with A to Z
lower-cased. Texts are read whole, whatever their length. A NULL or empty text has no words: as a document it is
never found, as an item it finds nothing. Repeated items are answered one by one, repeated documents are ranked
one by one, and equal scores are ordered by key, NULL last. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items whose words are searched in one pass over the documents.
ITEM_BLOCK = 1000
#: Cells (words times documents) of the table that a task holds at a time.
CELLS = 1 << 23
#: Masks that are scored before the bounds are looked at again.
MASKS_AT_ONCE = 64

_KEPT = set((digits + ascii_lowercase).encode()) | set(range(128, 256))
_FOLD = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
_SPACED = bytes(b if b in _KEPT else 32 for b in _FOLD)
#: Sums over the bits of a byte, first bit highest: row ``b`` has a 1 for every bit set in ``b``.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SPACED).split()


def count_words(docs: DataFrame, key: str, text: str, places: dict[bytes, int]) -> DataFrame:
    """(key, length, words, counts) of every document with a word; ``words`` holds ``places`` of the wanted ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in map(words, batch["text"]):
                held = Counter(map(places.get, found))
                held.pop(None, None)
                rows.append((len(found), list(held), list(held.values())))
            counted = pd.DataFrame(rows, columns=["length", "words", "counts"], index=batch.index)
            yield pd.concat([batch[["key"]], counted], axis=1)[counted["length"] > 0]

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(count, f"key {kind}, length long, words array<int>, counts array<int>"))


class Best:
    """The best documents of one item so far: highest scores first, equal ones by key."""

    def __init__(self, most: int):
        self.most, self.rows = most, []

    def least(self) -> int:
        """The lowest score that can still enter."""
        return self.rows[-1][0] if len(self.rows) == self.most else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        in_reach = scores >= self.least()
        scores, keys = scores[in_reach], keys[in_reach]
        if len(scores) > self.most:
            last = np.partition(scores, -self.most)[-self.most]
            scores, keys = scores[scores >= last], keys[scores >= last]
        rows = [*self.rows, *zip(scores.tolist(), keys.tolist())]
        self.rows = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1]))[:self.most]


def search_by_masks(held: np.ndarray, gains: np.ndarray, most_gain: np.ndarray, weights: np.ndarray,
                    keys: np.ndarray, best: Best) -> None:
    """Add the documents of a table to the ``best`` of one item.

    ``held`` and ``gains`` have a row per word of the item and a column per document, and ``most_gain`` is
    the highest gain of each word.
    """
    masks = np.packbits(held, axis=0)
    bounds = np.zeros(len(masks) * 8, dtype=np.int64)
    bounds[:len(weights)] = weights * most_gain
    by_byte = bounds.reshape(-1, 8) @ _BITS.T
    reach = by_byte[np.arange(len(masks))[:, None], masks].sum(axis=0)
    within = np.flatnonzero(reach >= best.least())
    if not len(within):
        return
    within = within[np.argsort(-reach[within], kind="stable")]
    rows = np.ascontiguousarray(masks[:, within].T)
    _, first, group = np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
    # Documents are in order of their bounds, so the first document of a mask tells the mask's rank.
    rank = np.argsort(np.argsort(first))[group]
    order = np.argsort(rank, kind="stable")
    within, rank = within[order], rank[order]
    for low in range(0, len(first), MASKS_AT_ONCE):
        a, b = np.searchsorted(rank, [low, low + MASKS_AT_ONCE])
        if reach[within[a]] < best.least():
            return
        best.add(weights @ gains[:, within[a:b]], keys[within[a:b]])


def search_block(docs: DataFrame, key: str, text: str, items: list[tuple[int, Counter]], most: int) -> DataFrame:
    """(item, key, score) of the ``most`` best documents for each of the numbered ``items``."""
    vocabulary = sorted(set().union(*(counts for _, counts in items)))
    counted = count_words(docs, key, text, {word: i for i, word in enumerate(vocabulary)}).checkpoint()
    n_docs, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = {r.word: r.n for r in counted.select(F.explode("words").alias("word"))
               .groupBy("word").agg(F.count("*").alias("n")).toLocalIterator()}
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
              for i in range(len(vocabulary))]
    place = {word: i for i, word in enumerate(vocabulary)}
    wanted = []
    for number, counts in items:
        at = np.array([place[w] for w in counts if place[w] in holding], dtype=np.int64)
        times = np.array([n for w, n in counts.items() if place[w] in holding], dtype=np.int64)
        wanted.append((number, at, times * np.array(weight, dtype=np.int64)[at]))
    step = max(64, CELLS // max(1, len(vocabulary)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {number: Best(most) for number, _, _ in wanted}
        for batch in batches:
            for low in range(0, len(batch), step):
                part = batch.iloc[low:low + step]
                sizes = part["words"].map(len).to_numpy()
                column = np.repeat(np.arange(len(part)), sizes)
                row = np.concatenate(part["words"].to_list()).astype(np.int64)
                times = np.concatenate(part["counts"].to_list()).astype(np.int64)
                length = 25 + (75 * part["length"].to_numpy() * n_docs) // total
                gain = (1_000_000_000 * times) // (1000 * times + 8 * length[column])
                held = np.zeros((len(vocabulary), len(part)), dtype=bool)
                gains = np.zeros(held.shape, dtype=np.int32)
                held[row, column], gains[row, column] = True, gain
                most_gain, keys = gains.max(axis=1, initial=0).astype(np.int64), part["key"].to_numpy(dtype=object)
                for number, at, weights in wanted:
                    if len(at):
                        search_by_masks(held[at], gains[at], most_gain[at], weights, keys, best[number])
        yield pd.DataFrame([(number, k, score) for number, b in best.items() for score, k in b.rows],
                           columns=["item", "key", "score"]).astype({"key": object})

    kind = docs.schema[key].dataType.simpleString()
    return counted.mapInPandas(search, f"item long, key {kind}, score long")


def search_documents(docs: DataFrame, key: str, text: str, items: DataFrame, item_id: str, item_text: str,
                     most: int = 10) -> DataFrame:
    """(item_id, rank, key, score) of the ``most`` best documents with a score above 0 for each row of ``items``."""
    spark = docs.sparkSession
    rows = enumerate(items.select(item_id, item_text).toLocalIterator())
    kind = items.schema[item_id].dataType.simpleString()
    found = []
    while block := list(islice(rows, ITEM_BLOCK)):
        names = spark.createDataFrame([(number, r[0]) for number, r in block], f"item long, _item_id {kind}")
        found.append(search_block(docs, key, text, [(number, Counter(words(r[1]))) for number, r in block], most)
                     .join(F.broadcast(names), "item"))  # one row per item of the block
    if not found:
        return (docs.join(items.select(item_id), F.lit(False)).select(
            items[item_id], F.lit(0).alias("rank"), docs[key], F.lit(0).cast("long").alias("score")))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most)
            .select(F.col("_item_id").alias(item_id), "rank", F.col("key").alias(key), "score"))
