"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before kept, and its result is
stored before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from shoplens.llm.queries import read_table, tokenizer_file
from shoplens.session import work_dir


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with their character counts brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves too much."""
    return quality_rules.filter_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out the lines that many sources share."""
    return _counted(line_dedup.remove_boilerplate(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_test_phrases(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out every phrase of the benchmark's items."""
    return _counted(decontamination.remove_phrases(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in training sequences of even attention cost."""
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_test_phrases),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences' pieces."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
