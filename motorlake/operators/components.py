"""Connected components of a graph given as an edge table, in few passes at any chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.sources.sinks import work_dir


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge to another one.

    Edges are rewired to point at ever smaller neighbours, in turn those towards
    larger and those towards smaller nodes, until nothing changes.  That takes a
    number of rounds that grows with the logarithm of the longest chain.  Every
    round is written to the shared folder; as both sides of its join are read
    from files, Spark can split the partition of a node with very many edges.
    Null ends, loops and repeated edges are ignored.
    """
    folder = work_dir(edges.sparkSession, "components")

    def rewire(links: DataFrame, name: str, larger: bool) -> DataFrame:
        """Point the larger (else the not larger) neighbours of each node at its smallest neighbour."""
        both = links.union(links.select("b", "a")) if larger else links
        least = _saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), f"{folder}/{name}_least")
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")) if larger \
            else joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return _saved(moved.where("a <> b").distinct(), f"{folder}/{name}")

    def fingerprint(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    links = _saved(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(),
                   f"{folder}/start")
    before, n = None, 0
    while (now := fingerprint(links)) != before:
        before, n = now, n + 1
        links = rewire(rewire(links, f"{n}_large", True), f"{n}_small", False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
