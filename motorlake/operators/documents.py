"""Document compliance: which supporting documents of bound policies are still pending.

Types and statuses compare trimmed, case-insensitive, with curly and straight
apostrophes equal.  The per-policy pending count is an aggregation joined
back on the policy number (no window), so a policy with very many document
rows is pre-aggregated inside each task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.columns import flag, is_bound, text_key

RUN_DATE = _dt.date(2024, 6, 30)
# Days after the period start by which missing documents lead to cancellation.
CANCELLATION_DAYS = 55

# Document types, normalised (lower case, straight apostrophe).
ALWAYS_REQUIRED = ("driver's licence", "vehicle registration certificate", "signed contract")
HISTORY_STATEMENT = "insurance history statement"
SECOND_DRIVER_LICENCE = "second driver's licence"
SIGNED_CONTRACT = "signed contract"
# Profiles exempt from the history statement when their bonus-malus is exactly 1.
HISTORY_EXEMPT_PROFILES = ("young", "no_history")

QUOTE_FIELDS = ("policy_risk_profile", "md_crm_coefficient", "sd_driver_id", "ph_email")


def bound_policy_quotes(quotes: DataFrame, fields: tuple[str, ...] = QUOTE_FIELDS) -> DataFrame:
    """Per policy number of a bound quote: ``fields`` of its latest bound quote."""
    b = quotes.where(is_bound("period_status") & F.col("policy_number").isNotNull())
    g = b.groupBy("policy_number").agg(
        F.max_by(F.struct(*fields), F.struct("submission_created_at", "job_number")).alias("q"))
    return g.select("policy_number", *[F.col(f"q.{c}").alias(c) for c in fields])


def document_base(documents: DataFrame, quotes: DataFrame, issued: DataFrame) -> DataFrame:
    """Documents of bound policies with the quote's profile fields and an ``issued`` flag."""
    issued_keys = issued.select("policy_number").distinct().withColumn("_issued", F.lit(True))
    j = documents.join(bound_policy_quotes(quotes), "policy_number")
    j = j.join(issued_keys, "policy_number", "left")
    return j.withColumn("issued", flag("_issued")).drop("_issued")


def deadline_columns(run_date: _dt.date = RUN_DATE) -> dict[str, Column]:
    deadline = F.date_add(F.col("period_start"), CANCELLATION_DAYS)
    return {"deadline": deadline, "days_left": F.datediff(deadline, F.lit(run_date))}


def cancellation_deadline(documents: DataFrame, run_date: _dt.date = RUN_DATE) -> DataFrame:
    """Deadline (period start + 55 days) and days left at the run date, per document."""
    return documents.withColumns(deadline_columns(run_date)).select("document_id", "period_start", "deadline",
                                                                     "days_left")


def completed_signers(envelopes: DataFrame) -> DataFrame:
    """Distinct e-mail keys (trimmed, lower-cased) with a completed envelope."""
    return (envelopes.where(text_key("envelope_status") == "completed")
                     .select(F.lower(F.trim("recipient_email")).alias("_email"))
                     .where(F.col("_email").isNotNull()).distinct()
                     .withColumn("_signed", F.lit(True)))


def with_validated(base: DataFrame, envelopes: DataFrame) -> DataFrame:
    """``validated``: status validated, or a signed contract whose e-mail completed an envelope.

    Signers are distinct e-mail keys, so several matching envelopes still give
    one row per document.
    """
    j = base.withColumn("_email", F.lower(F.trim("ph_email"))).join(completed_signers(envelopes), "_email", "left")
    validated = flag(text_key("document_status") == "validated") | (
        flag(text_key("document_type") == SIGNED_CONTRACT) & flag("_signed"))
    return j.withColumn("validated", validated).drop("_email", "_signed")


def required_expr() -> Column:
    t = text_key("document_type")
    exempt = flag(F.lower(F.trim("policy_risk_profile")).isin(*HISTORY_EXEMPT_PROFILES)) & flag(
        F.col("md_crm_coefficient") == 1)
    return (F.when(t.isin(*ALWAYS_REQUIRED), F.lit(True))
             .when(t == HISTORY_STATEMENT, ~exempt)
             .when(t == SECOND_DRIVER_LICENCE, F.col("sd_driver_id").isNotNull())
             .otherwise(F.lit(False)))


def with_required(base: DataFrame) -> DataFrame:
    """``required`` by type, driver profile, bonus-malus and second driver."""
    return base.withColumn("required", required_expr())


def with_pending(flagged: DataFrame) -> DataFrame:
    """``pending`` (required and not validated) and the policy's count of pending documents."""
    p = flagged.withColumn("pending", F.col("required") & ~F.col("validated"))
    per = p.groupBy("policy_number").agg(F.count_if("pending").alias("pending_in_policy"))
    return p.join(per, "policy_number")


def document_status(documents: DataFrame, quotes: DataFrame, issued: DataFrame, envelopes: DataFrame,
                    run_date: _dt.date = RUN_DATE) -> DataFrame:
    """Every document of a bound policy with deadline, validation, requirement and pending counts."""
    base = document_base(documents, quotes, issued)
    return with_pending(with_required(with_validated(base, envelopes))).withColumns(deadline_columns(run_date))


# Types that a policy may need, as named on letters to customers.
REQUESTED_TYPES = ("Driver's licence", "Vehicle registration certificate", "Signed contract", "Insurance history statement",
                   "Second driver's licence")


def missing_documents(quotes: DataFrame, documents: DataFrame, envelopes: DataFrame, run_date: _dt.date = RUN_DATE) -> DataFrame:
    """Required documents that a bound policy still lacks, also those that nobody has asked for yet.

    The documents to expect follow from the policy alone; those on file are then
    looked up by policy and type.
    """
    expected = bound_policy_quotes(quotes, (*QUOTE_FIELDS, "period_start")).withColumn(
        "document_type", F.explode(F.array(*map(F.lit, REQUESTED_TYPES)))).where(required_expr()).withColumn("_type", text_key("document_type"))
    on_file = documents.groupBy("policy_number", text_key("document_type").alias("_type")).agg(
        F.count("*").alias("document_rows"), F.max(F.when(text_key("document_status") == "validated", "validated")).alias("document_status"))
    found = with_validated(expected.join(on_file, ["policy_number", "_type"], "left"), envelopes)
    return found.where(~F.col("validated")).withColumns(deadline_columns(run_date)).select(
        "policy_number", "document_type", F.coalesce("document_rows", F.lit(0)).alias("document_rows"), "deadline", "days_left")
