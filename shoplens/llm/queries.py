"""Training-data jobs over a folder of tables (``documents``, ``benchmark``, ``conversations``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination,
    language_model,
    lexical_search,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    suffix_dedup,
    token_counts,
    token_files,
)
from shoplens.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the keep decision for every document."""
    measured = quality_rules.judge(quality_rules.repetition_measures(read_table(spark, data_dir, "documents")))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "line_coverage", "ngram_coverage",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats test items, with a digest of the items' ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_phrases(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed_lines", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reports each document's place and checksum as read back."""
    path = work_dir(spark, "token_files", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence families and where their notices stand."""
    found = licenses.find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document by a model of nine tenths of the corpus; the other tenth is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = language_model.is_held_out(F.col("doc_id"))
    return language_model.score(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to strings of 50 bytes that earlier documents have, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def closest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each test item, from a new index of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = work_dir(spark, "lexical_index", uuid.uuid4().hex)
    lexical_search.write_index(docs, path)
    return lexical_search.search(path, docs, read_table(spark, data_dir, "benchmark"))
