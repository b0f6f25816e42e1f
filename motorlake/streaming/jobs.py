"""Incremental jobs on Structured Streaming.

Each job reads its table as a file stream with the declared schema, keeps
its progress in a checkpoint folder (so a restart resumes exactly where it
stopped: no row lost, none counted twice) and maintains a result table that
the function returns once every available file is processed
(``trigger(availableNow=True)``).  Pass the same ``out_dir`` to resume; the
default is a stable folder per input and library version under the shared
checkpoint folder, so a new library version starts from a fresh state.

* ``quote_funnel_stream``: daily quote/view/sale counts per channel.  Each
  batch stores the counts of its own rows per (day, channel) and the result
  adds them up, so a late quote updates its own day however late it arrives
  and replaying a batch after a failure rewrites the same files.
* ``invoice_ledger_stream``: each batch stores the sums of its own rows per
  invoice and month; the ledger adds them up.  Earlier rows are never read
  again, a new copy or version of an invoice changes that invoice's months
  only, and replaying a batch after a failure rewrites the same files.
* ``claims_watch_stream``: claims de-duplicated by ``claim_id`` in the stream
  state, joined to a static policy and watch-list snapshot written once per
  run, flagged with the batch rules, appended to a file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake import __version__
from motorlake.operators import accounting as A
from motorlake.operators import claims as C
from motorlake.operators import quotes as Q
from motorlake.plans.jobs import job_dir
from motorlake.sources.sinks import is_folder, path_exists, write_parquet
from motorlake.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A table read as a file stream: the ``name.parquet`` folder, or the file of that name.

    Files that wait are read together, up to about ``batch_bytes`` in a batch: every batch has a fixed
    cost (its tasks' reports, a pass over joined tables), so their number must not follow that of the files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def quote_funnel_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily quotes, views and sales per channel, maintained as quotes arrive.

    The counts are plain files instead of stream state: every task of a stateful stream reports on every
    state partition, which sends the driver the square of their number with each batch.
    """
    out = job_dir(spark, f"quote_funnel_stream-v{__version__}", data_dir, out_dir)
    progress, counts, result = (os.path.join(out, name) for name in ("progress", "counts", "result"))
    if path_exists(spark, os.path.join(progress, "state")):
        raise ValueError(f"{out} holds the progress of an earlier version, which kept its counts elsewhere: use a new folder")
    flags = Q.funnel_flag_columns()
    quotes = table_stream(spark, data_dir, "quotes").select(
        Q.quote_date().alias("quote_date"), flags["channel"].alias("channel"),
        flags["viewed"].alias("viewed"), flags["bound"].alias("bound"))

    def add(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.groupBy("quote_date", "channel")
                           .agg(F.count(F.lit(1)).alias("quotes"), F.count_if("viewed").alias("viewed"),
                                F.count_if("bound").alias("bound")), os.path.join(counts, f"batch={batch_id}"))
        write_parquet(spark.read.parquet(counts).groupBy("quote_date", "channel")
                           .agg(*(F.sum(c).alias(c) for c in ("quotes", "viewed", "bound"))), result)

    _run(quotes.writeStream.foreachBatch(add).option("checkpointLocation", progress))
    return spark.read.parquet(result)


def invoice_ledger_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          calendar: A.Calendar = A.DEFAULT_CALENDAR) -> DataFrame:
    """Written and earned premium per invoice and month, kept current as invoice rows arrive."""
    out = job_dir(spark, f"invoice_ledger_stream-v{__version__}", data_dir, out_dir)
    sums = os.path.join(out, "sums")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_parquet(A.premium_sums(batch, calendar), os.path.join(sums, f"batch={batch_id}"))

    invoices = table_stream(spark, data_dir, "invoices")
    _run(invoices.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(out, "progress")))
    if not path_exists(spark, sums):
        return A.premium_from_sums(A.premium_sums(spark.createDataFrame([], SCHEMAS["invoices"]), calendar))
    return A.premium_from_sums(spark.read.parquet(sums))


def claims_watch_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suspicious open claims flagged as claims arrive; a repeated claim emits nothing new."""
    out = job_dir(spark, f"claims_watch_stream-v{__version__}", data_dir, out_dir)
    from motorlake.sources.tables import read_table

    quotes = read_table(spark, data_dir, "quotes")
    static = os.path.join(out, "policies")
    pol = C.latest_policy_quote(quotes).withColumnRenamed("policy_number", "policy_name")
    wl = C.submission_watchlist(quotes)
    write_parquet(pol.join(wl.select(F.col("policy_number").alias("policy_name"), "submission_count"),
                           "policy_name", "left"), static)
    policies = spark.read.parquet(static)
    watch = policies.select(F.col("policy_name").alias("policy_number"), "submission_count").where(
        F.col("submission_count").isNotNull())
    claims = table_stream(spark, data_dir, "claims").dropDuplicates(["claim_id"])
    attached = claims.join(policies.drop("submission_count"), "policy_name", "left")
    flagged = C.fraud_flags(C.fraud_candidates(attached, watch)).select("claim_id", "reasons")
    sink = os.path.join(out, "flags")
    _run(flagged.writeStream.outputMode("append").format("parquet").option("path", sink)
         .option("checkpointLocation", os.path.join(out, "progress")))
    return spark.read.schema("claim_id string, reasons string").parquet(sink)
