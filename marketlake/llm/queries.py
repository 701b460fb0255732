"""Corpus jobs: each takes a session and a folder of tables, or prepared rows, and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, centroids, chat, decontaminate, infill, licenses, minhash, neighbours, quality, repeats, simhash, token_counts, warc
from marketlake.settings import checkpoint_dir

TOKENIZER = "byte_bpe_50k.json"
KEPT_FROM = 0.3  # quality score from which a document is good


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def held_out(doc_id: Column | str) -> Column:
    """A fifth of the documents, by their ids, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and digests of its ids and of the text decoded from them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, tokenizer_path(), decoded_col="decoded")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), sha256(ids).alias("ids_sha256"), sha256("decoded").alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_path())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id and the edits between them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    leaks = decontaminate.with_leaks(docs, read(spark, folder, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.groupBy("doc_id", "leak.item_id").agg(F.min("leak.edits").alias("edits"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted and read back: turns and text under the loss mask, with digests."""
    done = chat.format_conversations(rows)
    turns, trained = chat.parsed(F.col("formatted")), chat.trained_text(F.col("formatted"), F.col("loss_spans"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), sha256(told).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), sha256(trained).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC archive and read back through its index."""
    pages = read(spark, folder, "pages")
    archive = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    directory = warc.write_archive(pages, archive)
    return warc.read_captures(pages, directory, archive).drop("url", "payload")


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Model:
    return quality.fit(docs.where(~held_out("doc_id")), read(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labels that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_scores(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one already has, and a digest of the others."""
    cut = repeats.without_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", sha256(words).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return licenses.find_licenses(read(spark, folder, "documents"), licenses.known_licenses(spark))


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for filling in its middle, with digests of the new text and of the source restored from it."""
    made = infill.with_infill(read(spark, folder, "documents").select("doc_id", "text"))
    source = infill.restored(F.col("infill"), F.col("form"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        sha256("infill").alias("output_sha256"), sha256(source).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance after ten rounds of k-means with eight centroids."""
    found = centroids.clusters(read(spark, folder, "embeddings"))
    digest = sha256(F.concat_ws(",", F.col("centroid").cast("array<string>")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def documents_with_common_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by its four-word shingles."""
    return minhash.near_duplicates(read(spark, folder, "documents"))
