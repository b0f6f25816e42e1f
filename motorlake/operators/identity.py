"""Person identity across accounts: connected components over shared identity keys.

Quotes are linked when they share an account (except the technical account
that collects anonymous comparison-site quotes), an e-mail (trimmed,
lower-cased) or a prospect key (standalone keys link nothing).  Rather than
emitting all pairs of quotes sharing a key, each quote is tied to the first
quote of each of its keys, at most three edges per quote; groups are the
connected components of these edges, however long their chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators import quotes as Q
from motorlake.operators.components import connected_components


def identity_edges(quotes: DataFrame, hot_accounts: tuple[str, ...] = (Q.HOT_ACCOUNT,)) -> DataFrame:
    """(job_number, key) edges for account, e-mail and prospect keys."""
    email = F.lower(F.trim("ph_email"))
    pid = Q.prospect_key()
    keys = F.array(
        F.when(F.col("account_id").isNotNull() & ~F.col("account_id").isin(*hot_accounts),
               F.concat(F.lit("a:"), F.col("account_id"))),
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
        F.when(~pid.startswith("Q|"), F.concat(F.lit("p:"), pid)))
    return (quotes.select("job_number", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("key"))
                  .distinct())


def prospect_identity_graph(quotes: DataFrame) -> DataFrame:
    """Per quote: its person (smallest job number in its linked group) and the group size."""
    edges = identity_edges(quotes)
    first = edges.groupBy("key").agg(F.min("job_number").alias("first_job"))
    groups = connected_components(edges.join(first, "key").select("job_number", "first_job"), "job_number", "first_job")
    comp = quotes.select("job_number").join(groups.withColumnRenamed("node", "job_number"), "job_number", "left") \
        .select("job_number", F.coalesce("component", "job_number").alias("person_id"))
    sizes = comp.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "person_id").select("job_number", "person_id", "group_size")
