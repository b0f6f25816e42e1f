"""Allow and block rules for URLs, found by hash joins.

A rule is a host and the start of a path.  It fits a URL on its host or any
subdomain.  Every URL is expanded into the expressions under which a rule for
it could be listed: each suffix of its host with each start of its path that
is as long as some rule's path.  Expressions meet the rules on a short hash
prefix, which keeps the join key small; the full digest then confirms the
match, and the longest rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved

PREFIX_BYTES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column) -> Column:
    """The host and its parent domains: ``a.b.c``, ``b.c``, ``c``; none for an empty host."""
    parts = F.split(host, r"\.", -1)
    all_ = F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(all_)


def judge_urls(pages: DataFrame, rules: list[Rule] | DataFrame, url_col: str = "url", default: str = "allow",
               no_host: str = "block") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of columns so named.

    ``rules`` are Rules or a table with their fields.  The longest rule (host
    and path together, then the longer host, then the text) wins; of two rules
    for the same host and path, ``block`` does.  Where no rule fits, ``rule`` is
    null and the verdict is ``default``, or ``no_host`` for a URL that is null or
    names no host, as nothing can be fetched from it.
    """
    spark = pages.sparkSession
    if isinstance(rules, list):
        rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules],
                                      "verdict string, host string, path string")
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("h"), F.col("path").alias("p"), "verdict") \
        .groupBy("h", "p").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict"))
    lengths = [r.n for r in rules.select(F.length("p").alias("n")).distinct().collect()]  # as many as path lengths
    digest = lambda host, path: F.unhex(F.sha2(F.concat_ws("\n", host, path), 256))
    rules = rules.select(F.concat("h", "p").alias("rule"), F.length("h").alias("host_length"), "verdict",
                         digest(F.col("h"), F.col("p")).alias("rule_digest")) \
        .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_BYTES))

    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    places = pages.select(host.alias("host"), path.alias("path")).distinct()
    sizes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    each = F.flatten(F.transform(host_suffixes(F.col("host")), lambda h: F.transform(
        sizes, lambda n: digest(h, F.substring(F.col("path"), F.lit(1), n)))))
    best = places.select("host", "path", F.explode(each).alias("digest")) \
        .join(rules, (F.substring("digest", 1, PREFIX_BYTES) == F.col("rule_prefix"))
              & (F.col("digest") == F.col("rule_digest"))) \
        .groupBy("host", "path") \
        .agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "rule", "verdict")).alias("best"))
    # Read from files, so that Spark can split the partition of a place with very many pages.
    best = saved(best.select(F.col("host").alias("best_host"), F.col("path").alias("best_path"),
                             F.col("best.rule").alias("best_rule"), F.col("best.verdict").alias("best_verdict")),
                 "url_rules")
    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(F.struct(*others).alias("page"), host.alias("host"), path.alias("path"))
    other = F.when(F.col("host") == "", no_host).otherwise(default)
    return urls.join(best, (F.col("host") == F.col("best_host")) & (F.col("path") == F.col("best_path")), "left") \
        .select("page.*", "host", "path", F.col("best_rule").alias("rule"),
                F.coalesce("best_verdict", other).alias("verdict"))
