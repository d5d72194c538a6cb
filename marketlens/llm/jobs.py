"""Runnable text jobs: each takes a Spark session and the folder holding the tables
(``<dir>/<table>.parquet``) and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    bpe, language_model, main_text, packing, personal, quality, repeats, shingle_join, toxicity, urls,
)
from marketlens.llm.rows import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoding."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    weights = toxicity.fit(toxicity.training_rows(docs, read_table(spark, source_dir, "labels")))
    return toxicity.score(docs, weights).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    docs = read_table(spark, source_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rule cascade keeps it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the spans themselves."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal.find(docs, personal.fit(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in personal.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"),
                        F.col("all_spans").alias("spans"))


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return urls.judge(read_table(spark, source_dir, "pages"))


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read_table(spark, source_dir, "pages"))


def link_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of similar documents, by 4-word shingles at 85 % similarity."""
    return shingle_join.similar_groups(read_table(spark, source_dir, "documents"), size=4, percent=85)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    cut = repeats.remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_fluency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from nine in ten of them."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", (remainder != 0).alias("learn"))
    return language_model.score(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                                             "train_tokens", "base_score", "score")
