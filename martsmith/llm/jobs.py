"""Named jobs: each applies one text operator to the whole tables in a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import (decontamination, html_text, language, lexical_search, near_duplicates, quality, secrets,
                           sharding, suffix_tree, tokens, warc, whitening)
from martsmith.llm.text import whole_text
from martsmith.session import new_run_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def remainder(doc_id, divisor: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def sha256(text):
    return F.sha2(text, 256)


def run_score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document, by a suffix tree trained on six of seven folds."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = suffix_tree.score(docs, "doc_id", docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language.fit(docs.where(~held_out), "text", "lang")
    return (language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), "text", model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def run_encode_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = tokens.read_ranks(spark, os.path.join(folder, VOCABULARY))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode(docs, "text", ranks).select("doc_id", "ids")
    return tokens.decode(encoded, "ids", ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join("ids", ",")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def run_find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words from the benchmark."""
    marked = decontamination.mark_contamination(
        table(spark, tables_dir, "documents").select("doc_id", "text"), "text",
        table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", "n_items",
                         sha256(F.array_join("items", ",")).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, with cutoffs proven per language."""
    measured = (quality.measure(table(spark, tables_dir, "documents").select("doc_id", "lang", "text"), "text")
                .drop("text").checkpoint())
    good = table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = quality.fit_cutoffs(measured.join(good, "doc_id", "left_semi"), "lang")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality.apply_cutoffs(measured, "lang", cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("passes")).alias("kept"))


def run_deal_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place after a uniform shuffle into shards of equal row counts."""
    text = whole_text(F.col("text"))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.deal(docs, shards, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, and the places of all that were found."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secrets.fit_character_models(secrets.labelled_strings(docs, "text"))
    found = secrets.find_secrets(docs, "text", ratios)
    known = F.filter("secrets", lambda m: m["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind in secrets.PATTERNS),
                        sha256(secrets.listed(known)).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def run_join_similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many different texts are similar to it."""
    return near_duplicates.join_similar(table(spark, tables_dir, "documents"), "doc_id", "text")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written to a new shared folder."""
    pages = warc.with_originals(table(spark, tables_dir, "pages"), "page_id", "html")
    archives = warc.write_archives(pages, "page_id", "url", "html", new_run_dir(spark, "archives"))
    return warc.read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def run_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search_documents(table(spark, tables_dir, "documents"), "doc_id", "text",
                                           table(spark, tables_dir, "benchmark"), "item_id", "text")


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 16 main axes, one row each, with the quality of the whitening."""
    rows, learned = whitening.whiten(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    n, error, explained = (learned.n, learned.identity_error, learned.explained.tolist()) if learned else (0, 0.0, [])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def run_extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"), "url", "html").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
