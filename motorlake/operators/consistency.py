"""Policies on which the tables disagree.

All five tables are stacked and reduced to one row per policy number with the
number of records in each, so a check costs no join between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.columns import is_bound

# What a bound policy lacks when it has no record in a table, and what a record is without a bound quote.
MISSING = {"invoices": "not_invoiced", "issued_policies": "not_issued", "policy_documents": "no_documents"}
UNBOUND = {"invoices": "invoice_unbound", "issued_policies": "issued_unbound", "policy_documents": "document_unbound",
           "claims": "claim_unbound"}


def policy_issues(quotes: DataFrame, invoices: DataFrame, issued: DataFrame, documents: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per policy number and issue, with the number of distinct ``records`` that show it.

    Numbers compare exactly as stored; null ones are left out and repeated rows
    count once.
    """
    def records(df: DataFrame, table: str, *key: str, number: str = "policy_number") -> DataFrame:
        return df.select(F.col(number).alias("policy_number"), F.lit(table).alias("table"),
                         F.to_json(F.struct(*[F.col(k).cast("string") for k in key], F.lit(table))).alias("key"))

    stacked = records(quotes.where(is_bound("period_status")), "quotes", "job_number") \
        .union(records(invoices, "invoices", "invoice_id", "update_time")).union(records(issued, "issued_policies")) \
        .union(records(documents, "policy_documents", "document_id")).union(records(claims, "claims", "claim_id", number="policy_name"))
    tables = ("quotes", *UNBOUND)
    policies = stacked.where(F.col("policy_number").isNotNull()).distinct().groupBy("policy_number").agg(
        *[F.count_if(F.col("table") == t).alias(t) for t in tables])
    bound = F.col("quotes") > 0

    def issue(applies: Column, name: str, shown_by: str) -> Column:
        return F.when(applies, F.struct(F.lit(name).alias("issue"), F.col(shown_by).alias("records")))

    issues = [issue(bound & (F.col(t) == 0), name, "quotes") for t, name in MISSING.items()] + \
        [issue(~bound & (F.col(t) > 0), name, t) for t, name in UNBOUND.items()]
    return policies.select("policy_number", F.explode(F.array_compact(F.array(*issues))).alias("i")).select("policy_number", "i.*")
