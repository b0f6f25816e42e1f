"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row for each text
ever kept.  A batch of documents is reduced to one row per distinct digest and
anti-joined to the index by sort-merge, which reads the index in place; what
remains is appended.  Texts themselves never leave their scan: only digests
and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.sources.sinks import work_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _buckets(docs: DataFrame, index: str, wanted: int | None) -> int:
    spark = docs.sparkSession
    if spark.catalog.tableExists(index):
        row = spark.sql(f"DESCRIBE FORMATTED {index}").where("col_name = 'Num Buckets'").first()
        return int(row.data_type)
    return wanted or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _append(new: DataFrame, index: str, buckets: int, path: str | None) -> None:
    writer = new.repartition(buckets, "digest").write.mode("append").format("parquet") \
        .bucketBy(buckets, "digest").sortBy("digest")
    (writer.option("path", path) if path else writer).saveAsTable(index)


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text",
                buckets: int | None = None, index_path: str | None = None) -> DataFrame:
    """Find the documents of a batch whose text is already known, and add the new texts to ``index``.

    Returns one row per document: ``id_col``, ``keep_id`` (the document that
    stays for this text), ``group_size`` (rows of the batch with the text),
    ``kept`` and ``digest`` (binary).  Of equal texts in a batch the smallest id
    stays; a text from an earlier batch keeps its document.  Rows that repeat
    an id and its text share one fate, and a null id gives way to any other.
    Running a batch again appends nothing and gives the same result, so a job
    that broke off can simply be repeated.  ``buckets`` counts for a new index
    only, as does ``index_path``, its folder.
    """
    spark = docs.sparkSession
    buckets = _buckets(docs, index, buckets)
    rows = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    if not spark.catalog.tableExists(index):
        _append(groups.select("digest", F.col("first_id").alias("keep_id")).limit(0), index, buckets, index_path)
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    _append(new.select("digest", F.col("first_id").alias("keep_id")), index, buckets, None)
    # Texts with one row, first seen in this batch, need no lookup: only the others are joined back to the rows.
    # Reading them from files lets Spark split the partition of a text with very many copies.
    repeated = saved(groups.join(spark.table(index).hint("merge"), "digest")
                     .where((F.col("group_size") > 1) | ~F.col("keep_id").eqNullSafe(F.col("first_id"))), "repeated")
    found = rows.join(repeated, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "digest")


def drop_known_texts(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text",
                     **options: object) -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all their columns."""
    gone = deduplicate(docs, index, id_col, text_col, **options).where(~F.col("kept")) \
        .select(F.col(id_col).alias("gone_id"), F.col("digest").alias("gone_digest")).distinct()
    same = docs[id_col].eqNullSafe(gone.gone_id) & (text_digest(docs[text_col]) == gone.gone_digest)
    return docs.join(gone, same, "left_anti")


def new_index(docs: DataFrame) -> dict[str, str]:
    """Name and folder of an index of its own for one run over ``docs``."""
    path = work_dir(docs.sparkSession, "corpus/text_index")
    return {"index": f"text_index_{path.rsplit('/', 1)[-1]}", "index_path": path}
