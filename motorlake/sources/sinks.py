"""Writers and the shared working folder.

Side outputs (ledgers, quarantine tables, per-channel reports) are written
with ``mode("overwrite")`` so a rerun over the same input replaces, never
appends.  Their default home is a sub-folder of the cluster's shared
``spark.checkpoint.dir`` -- never a machine-local temporary folder -- so the
files survive the loss of any executor and every executor can read them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local session that names none gets a fresh scratch folder, registered as
    its checkpoint folder; on a cluster the setting is required, as executors
    do not see each other's folders.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf = tempfile.mkdtemp(prefix="motorlake-")
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def _matches(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match ``pattern``, sorted."""
    return sorted(str(found.getPath()) for found in _matches(spark, pattern))


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches ``pattern``, in whatever store its scheme names."""
    return bool(_matches(spark, pattern))


def is_folder(spark: SparkSession, path: str) -> bool:
    return any(found.isDirectory() for found in _matches(spark, path))


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for job ``name`` under the shared folder.

    ``fresh`` gives a new, unique sub-folder per call so concurrent runs never
    overwrite each other; pass ``fresh=False`` for a stable location that a
    later run resumes from (streaming progress, snapshots).
    """
    base = os.path.join(shared_dir(spark), "motorlake", name)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


# Timestamps keep their microseconds in CSV text (the default format drops them).
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "timestampFormat": TIMESTAMP_TEXT, "timestampNTZFormat": TIMESTAMP_TEXT}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "csv") -> None:
    """One output folder per value of ``by`` (``by=value/``), replacing earlier output.

    Rows are clustered on ``by`` first so each folder is written by few tasks
    instead of every task writing a small file into every folder.
    """
    writer = df.repartition(by).write.mode("overwrite").partitionBy(by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
