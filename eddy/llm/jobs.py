"""The language-data jobs over the stored tables: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import (decontaminate, language, lines, near_duplicates, nearest, packing, personal_data, ranked_search,
                      scoring, secrets, token_files)
from eddy.session import fresh_path
from eddy.sources.tables import read_table


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the known forms, all spans."""
    return secrets.secret_digests(secrets.find_secrets(read_table(spark, base_dir, "documents")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.piece_digests(packing.pack_documents(read_table(spark, base_dir, "documents")))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per document, how many were dropped as repeated, and a digest of the rest."""
    kept = lines.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    models = language.train(docs.where(language.learning_part(F.col("doc_id"))))
    return language.identify(docs, models).select(
        "doc_id", (~language.learning_part(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact-copy class and the near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the similarity of the passage."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the sure spans, all spans."""
    return personal_data.personal_data_digests(personal_data.find_personal_data(read_table(spark, base_dir, "documents")))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    return scoring.score_documents(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth vector, among all vectors."""
    return nearest.nearest_vectors(read_table(spark, base_dir, "embeddings"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and read each document back."""
    folder = fresh_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), folder)
    return token_files.document_digests(token_files.read_token_files(spark, folder))
