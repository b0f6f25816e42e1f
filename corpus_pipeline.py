"""Preparation of a training corpus: from raw documents to token ids.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with their columns; the last one returns their
token ids.  ``run`` applies them to the ``documents`` table, writing each stage's
result to the shared folder, so that a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import bpe, decontamination, exact_dedup, language_id, ngram_join
from motorlake.llm.queries import table, tokenizer_path
from motorlake.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language; the model learns from the documents' own labels."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each text."""
    return exact_dedup.drop_known_texts(docs, **exact_dedup.new_index(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts with a five-word-shingle similarity of 0.8 or more."""
    return ngram_join.keep_first_of_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return bpe.encode(docs, tokenizer_path(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
