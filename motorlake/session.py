"""Session settings the library is designed for.

Jobs run on any session; these are the settings they assume on a cluster:
adaptive execution (partition coalescing and skew-join splitting at run
time), UTC for timestamps, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "motorlake",
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
