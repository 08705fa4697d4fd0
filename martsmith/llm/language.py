"""Language identification by words first, then by ever shorter character n-grams.

The model holds, per language, the log frequency of frequent words and of character n-grams. A known
word adds its log frequencies. An unknown word is read piece by piece: at each position the longest
known n-gram is taken, falling back to shorter ones. The language with the highest sum wins.

Words are runs of letters, lower-cased. A text without letters, or NULL, gets the language ``und`` and
the score 0. Ties go to the language that sorts first. Rows are judged one by one, so repeated rows get equal
results. Texts are read whole, whatever their length, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.text import PORTION

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Shortest n-gram that counts as familiar: any language has most of the shorter ones.
LONG_GRAM = 3
#: Letters taken for familiar in every text, so that one rare word doesn't speak against a short one.
GIVEN_LETTERS = 10
_LETTERS = regex.compile(r"\p{L}+")


def letter_words(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of the word between word marks."""
    marked = f"_{word}_"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, size, term, n): words have the size 0, n-grams their length."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            words.setdefault(lang, Counter()).update(letter_words(text))
        rows = []
        for lang, counts in words.items():
            terms = Counter({(0, w): n for w, n in counts.items()})
            for w, n in counts.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for g in grams(w, size):
                        terms[size, g] += n
            rows += [(lang, size, term, n) for (size, term), n in terms.items()]
        yield pd.DataFrame(rows, columns=["lang", "size", "term", "n"])


def fit(labelled: DataFrame, text: str, lang: str, docs_per_language: int = 3_000) -> LanguageModel:
    """Train on about ``docs_per_language`` whole texts of each language.

    The sample is drawn by a hash of the text, and bounds the size of the model. Rows without a language or text
    are not used.
    """
    docs = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (sample.mapInPandas(_count_terms, "lang string, size int, term string, n long")
              .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")))
    by_size = Window.partitionBy("lang", "size")
    key = F.concat(F.when(F.col("size") > 0, F.col("size").cast("string")).otherwise(""), "term")
    # A word seen once says less than its n-grams, which are shared with other words.
    kept = (counts.withColumn("total", F.sum("n").over(by_size)).where("size > 0 or n > 1")
            .select("lang", "size", key.alias("key"), "n", "total").toArrow())
    if not len(kept):
        return LanguageModel([], {}, np.zeros((0, 0)))
    langs, keys = (kept[c].combine_chunks().dictionary_encode() for c in ("lang", "key"))
    order = np.argsort(np.argsort(langs.dictionary.to_pylist()))
    lang_at, key_at = order[langs.indices.to_numpy()], keys.indices.to_numpy()
    size, n, total = (kept[c].to_numpy() for c in ("size", "n", "total"))
    key_size = np.zeros(len(keys.dictionary), dtype=int)
    key_size[key_at] = size
    # Every term of a size has half an occurrence more than was counted, so that unseen terms
    # don't speak for a language with few texts.
    totals = np.zeros((LONGEST_GRAM + 1, len(order)))
    totals[size, lang_at] = total
    totals += 0.5 * np.maximum(1, np.bincount(key_size, minlength=LONGEST_GRAM + 1))[:, None]
    counted = np.zeros((len(key_size), len(order)))
    counted[key_at, lang_at] = n
    places = {k: i for i, k in enumerate(keys.dictionary.to_pylist())}
    return LanguageModel(sorted(langs.dictionary.to_pylist()), places, np.log((counted + 0.5) / totals[key_size]))


class LanguageModel:
    """Log frequencies per language: words under themselves, n-grams under their length and text."""

    #: Words whose scores a task remembers before it starts afresh.
    REMEMBERED = 100_000

    def __init__(self, languages: list[str], places: dict[str, int], frequencies: np.ndarray):
        self.languages, self.places, self.frequencies = languages, places, frequencies

    def word_scores(self, word: str) -> tuple[np.ndarray, float]:
        """The word's score in each language, and the letters that were read as a known word or a long n-gram."""
        known = self.places.get(word)
        if known is not None:
            return self.frequencies[known], len(word)
        marked, at, found, familiar = f"_{word}_", 0, [], 0
        while at < len(marked):
            for n in range(min(LONGEST_GRAM, len(marked) - at), 0, -1):
                place = self.places.get(f"{n}{marked[at:at + n]}")
                if place is not None:
                    found.append(place)
                    familiar += n if n >= LONG_GRAM else 0
                    break
            at += n
        return self.frequencies[found].sum(axis=0), familiar * len(word) / len(marked)

    def predict(self, texts: Iterator[str | None]) -> Iterator[tuple[str, float, float]]:
        """The language of each text, its probability among the learned ones, and the share of familiar letters."""
        places: dict[str, int] = {}
        table = np.zeros((self.REMEMBERED, len(self.languages) + 1))
        for text in texts:
            words = letter_words(text)
            if not words or not self.languages:
                yield UNKNOWN, 0.0, 0.0
                continue
            if len(places) + len(words) > len(table):
                places.clear()
                table = np.zeros((max(self.REMEMBERED, len(words)), len(self.languages) + 1))
            for w in words:
                if w not in places:
                    table[len(places), :-1], table[len(places), -1] = self.word_scores(w)
                    places[w] = len(places)
            *scores, familiar = table[[places[w] for w in words]].sum(axis=0)
            best = int(np.argmax(scores))
            yield (self.languages[best], float(1 / np.exp(np.array(scores) - scores[best]).sum()),
                   min(1.0, (familiar + GIVEN_LETTERS) / (sum(map(len, words)) + GIVEN_LETTERS)))


def identify(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_familiar``; columns with these names are replaced.

    The score tells the languages apart and nears 1 with the length of a text. The share of familiar letters
    doesn't depend on the length, and tells whether a text is in any of the languages.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_familiar")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, familiar double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = shared.value.predict(text.as_py() for batch in batches for text in batch)
        for rows in batched(found, PORTION):
            yield pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "score", "familiar"])

    return (docs.withColumn("_predicted", predicted(F.col(text)))
            .withColumn("lang_pred", F.col("_predicted.lang"))
            .withColumn("lang_score", F.col("_predicted.score"))
            .withColumn("lang_familiar", F.col("_predicted.familiar")).drop("_predicted"))
