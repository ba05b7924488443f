"""Turn raw documents into token ids for training, in five stages.

Each stage takes and returns documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) and works on what the one before it kept; the last
returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.bpe import encode_documents
from ridelake.llm.decontamination import find_leaks
from ridelake.llm.language import UNKNOWN, detect_language, train_language_model
from ridelake.llm.near_copies import drop_near_copies
from ridelake.llm.repeats import remove_repeats
from ridelake.llm.tables import saved

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled ones have.

    Where no document is labelled there is nothing to tell languages by, and all stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    found = detect_language(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat across documents; a document with nothing left goes."""
    kept = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a copy of a benchmark item."""
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte-level vocabulary in TOKENIZER_DIR."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
