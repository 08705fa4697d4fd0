"""Preparing a text corpus for training: each stage applies one text operator and keeps its decisions.

``run(spark, tables_dir)`` applies :data:`STAGES` to the ``documents`` table. A stage takes the session, the
documents that are left and the folder of tables. Its result is written as Parquet and read by the next one.
All stages but the last return the columns of ``documents``. Texts are read whole, whatever their length. Repeated rows
are treated alike, but for the near copies stage, which keeps one of them. Empty tables stay empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import decontamination, language, near_duplicates, secrets, tokens
from martsmith.llm.jobs import VOCABULARY, table
from martsmith.session import new_run_dir

#: Least share of its letters that are familiar from the learned languages. Texts in these languages are above 0.9
#: also where they weren't learned from, texts in others below 0.4, and random letters below 0.2.
LEAST_FAMILIAR = 0.6


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters, NULL ones included, and texts that are in none of the learned languages."""
    model = language.fit(docs, "text", "lang")
    return (language.identify(docs, "text", model)
            .where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_familiar") >= LEAST_FAMILIAR))
            .select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, once."""
    return near_duplicates.keep_first(docs, "doc_id", "text")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that hold ten words in a row of a benchmark item."""
    return decontamination.remove_contaminated(docs, "text", table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in each text by a mark; no document is dropped, and NULL texts stay NULL."""
    ratios = secrets.fit_character_models(secrets.labelled_strings(docs, "text"))
    redacted = docs.withColumn("_text", secrets.redact(F.col("text"), ratios))
    return redacted.select(*(
        F.col("_text").alias(c) if c == "text"
        else F.when(F.col("_text") != F.col("text"), F.length("_text")).otherwise(F.col(c)).alias(c) if c == "n_chars"
        else c for c in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, none for NULL."""
    ranks = tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return tokens.encode(docs, "text", ranks, "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the encoded documents."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
