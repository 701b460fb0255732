"""Prepares a corpus for training: quality filter, near-duplicates, repeated passages, benchmark leaks, tokens.

Each stage takes the session, the documents that the one before it kept, and the
folder of the source tables. All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, decontaminate, quality, repeats, simhash
from marketlake.llm.frames import spare_name
from marketlake.llm.queries import KEPT_FROM, quality_model, read, tokenizer_path
from marketlake.settings import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is low."""
    score = spare_name(docs, "score")
    return quality.with_scores(docs, quality_model(spark, docs, sf_dir), score).where(F.col(score) >= KEPT_FROM).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document that loses all its words goes."""
    words, removed = spare_name(docs, "n_words"), spare_name(docs, "n_removed")
    cut = repeats.without_repeats(docs, words_col=words, removed_col=removed)
    cut = cut.where((F.col(removed) == 0) | (F.col(removed) < F.col(words)))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return cut.select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = spare_name(docs, "leaks")
    return decontaminate.with_leaks(docs, read(spark, sf_dir, "benchmark"), leaks).where(F.size(leaks) == 0).drop(leaks)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's token ids."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", new_passages),
    ("benchmark_leaks", clean_of_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the table documents, each result written to the shared checkpoint folder and read again."""
    folder, docs = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}", read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
