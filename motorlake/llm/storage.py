"""Tables that a job writes for its own later steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motorlake.sources.sinks import work_dir


def saved(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    upstream is computed twice.  ``options`` are those of the writer.
    """
    path = work_dir(df.sparkSession, f"corpus/{name}")
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
