"""Claims experience over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators import accounting as A
from motorlake.operators import claims as C
from motorlake.operators import experience as E
from motorlake.sources.tables import read_table


def exposure_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earned policy-years per risk profile and month: the denominator of claim frequency."""
    months = E.exposure_months(A.policy_terms(read_table(spark, data_dir, "invoices")))
    policies = A.latest_segment(read_table(spark, data_dir, "quotes"), "policy_risk_profile")
    return E.exposure_by(months, policies, "policy_risk_profile")


def claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per earned policy-year, by reinsurer segment and occurrence month."""
    quotes = read_table(spark, data_dir, "quotes")
    months = E.exposure_months(A.policy_terms(read_table(spark, data_dir, "invoices")))
    claims = C.attach_policy(read_table(spark, data_dir, "claims"), quotes)
    return E.claim_frequency(E.exposure_by(months, A.latest_segment(quotes), "reinsurer_segment"),
                             E.claims_by(claims, "reinsurer_segment"))


def loss_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cost and reserve against earned premium, by reinsurer segment and month."""
    quotes = read_table(spark, data_dir, "quotes")
    allocated = A.allocate_premium(A.ledger(read_table(spark, data_dir, "invoices")))
    claims = C.attach_policy(read_table(spark, data_dir, "claims"), quotes)
    return E.loss_ratio(allocated, A.latest_segment(quotes), E.claims_by(claims, "reinsurer_segment"))


def ultimate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final claims per occurrence month, once those reported late have arrived."""
    return E.ultimate_claims(read_table(spark, data_dir, "claims"))


EXPOSURE_BY_PROFILE_SQL = """
WITH last AS (
  SELECT policy_period_id, max_by(struct_pack(p := policy_number, s := policy_period_effective_date,
           e := coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1),
         struct_pack(u := update_time, i := invoice_id)) AS r
  FROM invoices GROUP BY 1
), days AS (
  SELECT policy_period_id, r.p AS policy_number, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS days
  FROM last, range(greatest(r.s, DATE '2023-01-01')::TIMESTAMP, (least(r.e, DATE '2026-12-31') + 1)::TIMESTAMP,
                   INTERVAL 1 DAY) t(d)
  WHERE r.s IS NOT NULL AND r.e IS NOT NULL GROUP BY ALL
), policies AS (
  SELECT policy_number, policy_risk_profile FROM quotes WHERE policy_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC NULLS LAST, job_number DESC) = 1
)
SELECT month, policy_risk_profile, count(*) AS periods, sum(days) / 365.2425 AS earned_years
FROM days LEFT JOIN policies USING (policy_number) GROUP BY ALL
"""
