"""How the filters of a cleaning chain interact, for every order they could run in.

Each filter has a table with the ids of the rows that fail it.  What a filter
removes after others have run is its table without the rows of theirs, by left-anti
joins; what it takes from labelled rows is found by left-semi joins with the
labels' ids.  Only failing rows take part, so clean documents are read once.

Which filters ran before matters, not their order: n filters have n * 2^(n-1)
such cases, found by n joins, each of which extends all cases known so far.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.sources.sinks import work_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_filters(text: Column, min_words: int = 100, min_distinct_percent: int = 80, max_capital_percent: int = 10,
                 symbols: str = "#$%&*|") -> dict[str, Column]:
    """Conditions under which a text fails: few words (A), repeated words (B), many capitals (C), odd symbols (D)."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < min_distinct_percent * F.size(words),
        "C": 100 * capitals > max_capital_percent * F.length(text),
        "D": text.rlike("[" + "".join(f"\\{c}" for c in symbols) + "]"),
    }


def failing_ids(docs: DataFrame, filters: dict[str, Column], copies: str | None = None, id_col: str = "doc_id",
                text_col: str = "text", part_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """The rows per part, and the relation of failing rows: one table for each ``filter``, read from one scan of the texts.

    ``copies`` names a further filter, failed by a text that a smaller id has too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in filters.items()]), lambda x: x.isNotNull())
    facts = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "filter_facts")
    failing = facts.select("row", "id", "part", F.explode("failed").alias("filter"))
    if copies:
        first = saved(facts.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "first_copies")
        again = facts.join(first, "digest").where("id > first_id")
        failing = failing.union(again.select("row", "id", "part", F.lit(copies).alias("filter")))
    failing.write.partitionBy("filter").parquet(path := work_dir(docs.sparkSession, "corpus/failing_ids"))
    return facts.groupBy("part").count(), docs.sparkSession.read.schema(failing.schema).parquet(path)


def _removals(failing: DataFrame, labelled: dict[str, DataFrame], filters: list[str]) -> DataFrame:
    """``n`` rows of each part that ``filter`` removes after the filters in the bit set ``before``: all, and by label."""
    counted = failing.select("row", "part", "filter", F.lit("").alias("label"))
    for label, ids in labelled.items():
        counted = counted.union(failing.join(ids, "id", "left_semi").select("row", "part", "filter", F.lit(label)))
    cases = counted.withColumn("before", F.lit(0))
    for bit, name in enumerate(filters):
        table = failing.where(F.col("filter") == name).select(F.col("row").alias("gone"))
        tried = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        cases = cases.withColumn("ran", F.explode(tried)) \
            .join(table, (F.col("row") == F.col("gone")) & F.col("ran"), "left_anti") \
            .withColumn("before", F.col("before") + F.col("ran").cast("int") * (1 << bit)).drop("ran")
    return cases.groupBy("part", "filter", "before", "label").agg(F.count("*").alias("n"))


def audit(parts: DataFrame, failing: DataFrame, filters: list[str], good_ids: DataFrame, toxic_ids: DataFrame) -> DataFrame:
    """Effect of each filter at each step of each order, per part.

    ``parts`` has the rows (``count``) of each ``part``; ``failing`` the rows that
    fail each of ``filters``; the others one column ``id`` with the ids of a label.
    Returns ``part``, ``filter_order``, ``step``, ``kept`` (rows left after the
    step), ``removed`` (by it), ``redundant`` (they fail its filter but were gone
    before), ``unique_fails`` (they fail this filter only), ``good_lost`` and
    ``toxic_lost`` (removed rows with the label), ``shapley`` (what the filter
    removes, summed over all orders).

    Every part has a row per order and step, with zeros where nothing fails; no
    parts give no rows.  Repeated rows count one by one, repeated label ids once,
    and a row without id has no label.
    """
    spark, n, bit = parts.sparkSession, len(filters), {f: 1 << i for i, f in enumerate(filters)}
    steps = [("".join(order), k + 1, f, sum(bit[g] for g in order[:k])) for order in permutations(filters) for k, f in enumerate(order)]
    grid = spark.createDataFrame(steps, "filter_order string, step int, filter string, before int")
    found = saved(_removals(failing, {"good": good_ids, "toxic": toxic_ids}, filters)
                  .groupBy("part", "filter", "before").agg(*[F.sum(F.when(F.col("label") == label, F.col("n"))).alias(name) for label, name
                                                             in (("", "removed"), ("good", "good_lost"), ("toxic", "toxic_lost"))]), "removals")
    # Of all orders, |before|! * (n - 1 - |before|)! have exactly these filters before this one.
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before").cast("int") + 1)
    full = (1 << n) - 1
    others = F.lit(full) - F.element_at(F.create_map(*[F.lit(x) for pair in bit.items() for x in pair]), F.col("filter"))
    alone = found.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.when(F.col("before") == others, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).alias("shapley"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    table = parts.join(F.broadcast(grid)).join(found, ["part", "filter", "before"], "left").join(alone, ["part", "filter"], "left") \
        .na.fill(0, ["removed", "good_lost", "toxic_lost", "fails", "unique_fails", "shapley"])
    return table.select("part", "filter_order", "step", (F.col("count") - F.sum("removed").over(so_far)).alias("kept"), "removed",
                        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
