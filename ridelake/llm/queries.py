"""Each operator applied to whole tables of a data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.bpe import token_digests
from ridelake.llm.centroids import cluster_vectors
from ridelake.llm.decontamination import find_leaks
from ridelake.llm.language import detect_language, train_language_model
from ridelake.llm.licenses import scan_licenses
from ridelake.llm.near_vectors import link_near_vectors
from ridelake.llm.pages import extract_articles
from ridelake.llm.repeats import remove_repeats


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return token_digests(documents_of(spark, folder), byte_vocabulary())


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(documents_of(spark, folder))


def held_out(doc: str = "doc_id"):
    """A fixed quarter of all documents, by their id, that no model learns from."""
    return F.crc32(F.col(doc).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learned from three quarters of them."""
    documents = documents_of(spark, folder)
    model = train_language_model(documents.where(~held_out()))
    rows = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return detect_language(rows, model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a copy of a benchmark item: one row per document and item."""
    found = find_leaks(documents_of(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and a digest of the words kept."""
    kept = remove_repeats(documents_of(spark, folder).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_articles(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates every embedding has, and which one of its group is kept."""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
