"""The corpus operations applied to a folder of tables, one function per report.

Each takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import (bpe, decontamination, embedding_dedup, exact_dedup, filter_audit, language_id, lexical_search,
                           license_scan, ngram_join, pii_surrogates, suffix_dedup, token_files, url_filter)
from motorlake.llm.url_filter import Rule
from motorlake.sources.sinks import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them."""
    return bpe.encode(table(spark, data_dir, "documents"), tokenizer_path(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, the number of its copies, and the text's digest."""
    docs = table(spark, data_dir, "documents")
    return exact_dedup.deduplicate(docs, **exact_dedup.new_index(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each one's ids."""
    folder = work_dir(spark, "corpus/token_files")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_path(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder, raw=True).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled two thirds that are not held out."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and where the names stand."""
    found = license_scan.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("name_starts").cast("long").alias("n_base"),
        F.array_min("name_starts").alias("first_word"), F.array_max("name_starts").alias("last_word"),
        F.array_join("name_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document in the five-word-shingle similarity join at 0.8."""
    return ngram_join.similar_texts(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item found and where."""
    return decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 bytes that occur elsewhere."""
    left = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    length = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["hi"] - r["lo"])
    return left.select("doc_id", "n_bytes", F.coalesce(length, F.lit(0)).alias("n_removed"),
                       F.coalesce(F.array_size("runs"), F.lit(0)).cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), F.length("kept").cast("long").alias("n_kept"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text.

    The key comes from the environment variable SURROGATE_KEY; without it each
    run draws its own, so that nobody can tell which surrogates are whose.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pii_surrogates.replace_personal_data(docs, key)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector to those with a cosine of 0.9 or more, its group, and whether it stays."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes, in every order, per language of the documents."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels").withColumnRenamed("doc_id", "id")
    filters = filter_audit.text_filters(F.coalesce("text", F.lit("")))
    parts, failing = filter_audit.failing_ids(docs, filters, copies="E")
    return filter_audit.audit(parts, failing, [*filters, "E"], labels.where("quality = 1").select("id"),
                              labels.where("toxic = 1").select("id"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    return lexical_search.search(lexical_search.build_index(table(spark, data_dir, "documents")), table(spark, data_dir, "benchmark"))
