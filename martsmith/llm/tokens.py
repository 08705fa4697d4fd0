"""Byte-level BPE encoding of texts of any length, and decoding.

Long texts are cut into overlapping chunks that different tasks take on. Each chunk is split into
pre-tokens from its own start, so neighbours can disagree where the later one begins. A place that is a
boundary in both, after a letter and before anything else, is a boundary however the text before it is
split, since no pre-token goes on after its letters. The chunks are stitched there and each piece is
encoded by itself. Where an overlap holds no such place, as in a very long run of letters, the piece goes
on into the next chunk. Decoding joins the raw bytes of the tokens.

NULL reads as the empty text, which has no tokens. Equal long texts are encoded once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.llm.text import portions, whole_text

#: Contractions; letters, digits or other signs after at most one space; white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRE_TOKEN = regex.compile(PATTERN)
_LETTER_END = regex.compile(r"(?<=\p{L})(?=\P{L})")
#: Characters by which chunks advance, and by which each reaches into the next one.
CHUNK, OVERLAP = 32_768, 512


def read_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    """The vocabulary file (lines of a base64 token and its rank), for every executor."""
    with open(ranks_file, encoding="ascii") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=4)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _encoded(text: Column, ranks: Broadcast) -> Column:
    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value)
        for texts in portions(batches):
            yield pa.array([np.array(encoding.encode_ordinary(x.as_py()), dtype=np.int32) for x in texts],
                           type=pa.list_(pa.int32()))
    return encode_texts(text)


def _boundaries(chunks: pd.Series) -> pd.DataFrame:
    """Boundaries fit for a stitch in the first ``OVERLAP`` characters, and past ``CHUNK`` (from there)."""
    heads, tails = [], []
    for chunk in chunks:
        ends = {m.end() for m in _PRE_TOKEN.finditer(chunk)}
        fit = sorted(m.start() for m in _LETTER_END.finditer(chunk) if m.start() in ends)
        heads.append([p for p in fit if p < OVERLAP])
        tails.append([p - CHUNK for p in fit if p >= CHUNK])
    return pd.DataFrame({"head": heads, "tail": tails})


def pieces(texts: DataFrame) -> DataFrame:
    """(sha, place, piece): each text of (sha, text) as pieces that can be encoded separately."""
    boundaries = F.pandas_udf(_boundaries, "head array<int>, tail array<int>")
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(CHUNK))
    chunks = (texts.select("sha", F.posexplode_outer(F.transform(
        starts, lambda at: F.substring("text", at + 1, F.lit(CHUNK + OVERLAP)))).alias("chunk_no", "chunk"))
        .repartition("sha", "chunk_no").withColumn("b", boundaries("chunk")))
    order = Window.partitionBy("sha").orderBy("chunk_no")
    stitched = (chunks.withColumn("last", F.lead("chunk_no").over(order).isNull())
                .withColumn("cut", F.array_min(F.array_intersect("b.tail", F.lead("b.head").over(order))))
                .withColumn("begin", F.lag("cut").over(order)))
    end = F.when(F.col("last"), F.length("chunk")).otherwise(CHUNK + F.coalesce("cut", F.lit(0)))
    begin = F.coalesce("begin", F.lit(0))
    return (stitched.select("sha", "chunk_no", F.count("begin").over(order).alias("place"),
                            F.substring("chunk", begin + 1, end - begin).alias("part"))
            .groupBy("sha", "place")
            .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "part"))).alias("parts"))
            .select("sha", "place", F.array_join("parts.part", "").alias("piece")))


def encode(docs: DataFrame, text: str, ranks: Broadcast, out: str = "ids") -> DataFrame:
    """``docs`` with ``out``: the token ids of the whole text."""
    docs = docs.drop(out)
    whole = whole_text(F.col(text))
    short = docs.where(F.length(whole) <= CHUNK).withColumn(out, _encoded(whole, ranks))
    long = docs.where(F.length(whole) > CHUNK).withColumn("_sha", F.sha2(text, 256))
    distinct = long.select(F.col("_sha").alias("sha"), F.col(text).alias("text")).dropDuplicates(["sha"])
    ids = (pieces(distinct).repartition("sha", "place").withColumn("ids", _encoded(F.col("piece"), ranks))
           .groupBy("sha").agg(F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("parts"))
           .select(F.col("sha").alias("_sha"), F.flatten("parts.ids").alias(out)))
    return short.unionByName(long.join(ids, "_sha").drop("_sha"))


def decode(docs: DataFrame, ids: str, ranks: Broadcast, out: str = "decoded") -> DataFrame:
    """``docs`` with ``out``: the bytes of the tokens in ``ids``, one after the other."""
    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value)
        for lists in portions(batches):
            yield pa.array([encoding.decode_bytes(x.values.to_numpy().tolist()) for x in lists], type=pa.binary())
    return docs.withColumn(out, joined(F.col(ids)))
