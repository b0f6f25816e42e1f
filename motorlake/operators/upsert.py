"""A stored table with one row per key, into which batches are merged bucket by bucket.

The table is cut into buckets by a hash of the key.  A merge reads and rewrites
only the buckets that its batch touches, into a folder of its own
(``merge=N/bucket=B``); the newest finished merge of a bucket holds its rows.  A
merge that broke off is ignored, so it can simply be run again, and readers never
see half of one.  Folders of earlier merges are left for readers that still use
them.  One merge runs at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.sources.sinks import list_paths

BUCKETS = 64


def current_buckets(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder that holds each bucket's rows now."""
    finished = {path.rsplit("/", 1)[0] for path in list_paths(spark, f"{table}/merge=*/_SUCCESS")}
    folders = [path for path in list_paths(spark, f"{table}/merge=*/bucket=*") if path.rsplit("/", 1)[0] in finished]
    return {int(path.rsplit("=", 1)[1]): path for path in folders}  # sorted, so later merges win


def read_current(spark: SparkSession, table: str, like: DataFrame, buckets: set[int] | None = None) -> DataFrame:
    """The table's rows, of all or of some buckets, with the columns of ``like``."""
    paths = [path for b, path in current_buckets(spark, table).items() if buckets is None or b in buckets]
    return spark.read.schema(like.schema).parquet(*paths) if paths else spark.createDataFrame([], like.schema)


def upsert(new: DataFrame, table: str, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``new`` rows into ``table`` and return it.

    ``combine`` reduces rows to one per ``key``; it must not matter in which order or
    how often it sees a row.  ``buckets`` holds for a table's first merge and must stay
    the same; a bucket should be some hundred megabytes.
    """
    spark = new.sparkSession
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    touched = {r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()}
    merges = [int(re.search("merge=([0-9]+)$", path)[1]) for path in list_paths(spark, f"{table}/merge=*")]
    if touched:
        merged = combine(read_current(spark, table, new, touched).unionByName(new))
        merged.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{table}/merge={max(merges, default=0) + 1:08d}")
    return read_current(spark, table, new)
