"""Claims reports over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators import claims as C
from motorlake.plans import accounting as PA
from motorlake.sources.tables import read_table


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def attach_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims with their policy's attributes."""
    a = C.attach_policy(_claims(spark, data_dir), _quotes(spark, data_dir))
    return a.select("claim_id", "policy_name", "claim_date", "date_opened", "cost", "status", "job_number",
                    "period_start", "reinsurer_segment", "policy_risk_profile")


def monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per month and segment, zero-filled over the calendar."""
    return C.monthly_claims(C.attach_policy(_claims(spark, data_dir), _quotes(spark, data_dir)))


def submission_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes made by each bound policy's prospect."""
    return C.submission_watchlist(_quotes(spark, data_dir))


def fraud_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _quotes(spark, data_dir)
    return C.fraud_candidates(C.attach_policy(_claims(spark, data_dir), q), C.submission_watchlist(q))


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open claims with at least one warning sign and the reason text."""
    return C.fraud_flags(fraud_candidates(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts by occurrence and opening month."""
    return C.reporting_delay(_claims(spark, data_dir))


def claim_cost_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative claim cost by occurrence month and development."""
    return C.claim_cost_triangle(_claims(spark, data_dir))


def technical_account(spark: SparkSession, data_dir: str, cutoff: str = "2024-06") -> DataFrame:
    """Reinsurer premium statement beside monthly claims."""
    return C.technical_account(PA.reinsurer_statement(spark, data_dir, cutoff), monthly_claims(spark, data_dir))


REPORTING_DELAY_SQL = """
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS occurrence_month,
       CAST(date_trunc('month', date_opened) AS DATE) AS opened_month,
       count(*) AS claim_count, avg(date_diff('day', claim_date, date_opened)) AS mean_delay_days
FROM (SELECT DISTINCT * FROM claims) GROUP BY 1, 2
"""

CLAIM_COST_TRIANGLE_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', claim_date) AS DATE) AS occurrence_month,
         CAST((year(date_opened) * 12 + month(date_opened)) - (year(claim_date) * 12 + month(claim_date)) AS INTEGER)
           AS development, cost
  FROM (SELECT DISTINCT * FROM claims) WHERE claim_date IS NOT NULL
), g AS (
  SELECT occurrence_month, development, count(*) AS claim_count, sum(cost) AS cost FROM c GROUP BY 1, 2
)
SELECT *, sum(cost) OVER (PARTITION BY occurrence_month ORDER BY development
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost
FROM g
"""

ATTACH_POLICY_SQL = """
WITH p AS (
  SELECT policy_number, job_number, period_start, reinsurer_segment, policy_risk_profile FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM quotes WHERE policy_number IS NOT NULL) WHERE rn = 1
)
SELECT c.claim_id, c.policy_name, c.claim_date, c.date_opened, c.cost, c.status,
       p.job_number, p.period_start, p.reinsurer_segment, p.policy_risk_profile
FROM (SELECT DISTINCT * FROM claims) c LEFT JOIN p ON c.policy_name = p.policy_number
"""

MONTHLY_CLAIMS_SQL = """
WITH p AS (
  SELECT policy_number, reinsurer_segment FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM quotes WHERE policy_number IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT d.*, p.reinsurer_segment, CAST(date_trunc('month', d.claim_date) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM claims) d LEFT JOIN p ON d.policy_name = p.policy_number
  WHERE d.claim_date IS NOT NULL
), cal AS (
  SELECT CAST(m AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), grid AS (
  SELECT cal.month, s.reinsurer_segment FROM cal CROSS JOIN (SELECT DISTINCT reinsurer_segment FROM c) s
)
SELECT g.month, g.reinsurer_segment,
       count(c.claim_id) AS claim_count,
       coalesce(sum(c.cost), 0.0) AS claim_cost,
       coalesce(sum(coalesce(c.reserved, 0.0)), 0.0) AS claim_reserve,
       count(c.claim_id) FILTER (WHERE upper(trim(c.phase)) = 'CLOS') AS closed_count,
       coalesce(sum(c.cost) FILTER (WHERE upper(trim(c.phase)) = 'CLOS'), 0.0) AS closed_cost,
       count(c.claim_id) FILTER (WHERE c.nature IS NULL OR upper(trim(c.nature)) <> 'MATÉRIEL') AS injury_count,
       coalesce(sum(c.cost) FILTER (WHERE c.nature IS NULL OR upper(trim(c.nature)) <> 'MATÉRIEL'), 0.0) AS injury_cost,
       count(c.claim_id) FILTER (WHERE upper(trim(c.accident_type)) IN
            ('BRIS DE GLACE - REMPLACEMENT', 'BRIS DE GLACE - RÉPARATION')) AS windscreen_count,
       coalesce(sum(c.cost) FILTER (WHERE upper(trim(c.accident_type)) IN
            ('BRIS DE GLACE - REMPLACEMENT', 'BRIS DE GLACE - RÉPARATION')), 0.0) AS windscreen_cost
FROM grid g LEFT JOIN c ON g.month = c.month AND g.reinsurer_segment IS NOT DISTINCT FROM c.reinsurer_segment
GROUP BY 1, 2
"""

SUBMISSION_WATCHLIST_SQL = """
WITH q AS (
  SELECT *, CASE WHEN md_birthdate IS NOT NULL AND vh_make IS NOT NULL AND vh_model IS NOT NULL AND postcode IS NOT NULL
     THEN strftime(md_birthdate, '%Y-%m-%d') || '|' || upper(trim(vh_make)) || '|' || upper(trim(vh_model)) || '|'
          || CASE WHEN length(trim(postcode)) < 5 THEN lpad(trim(postcode), 5, '0') ELSE trim(postcode) END
     ELSE 'Q|' || job_number END AS prospect_id
  FROM quotes
), b AS (
  SELECT policy_number, prospect_id FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM q WHERE lower(trim(period_status)) = 'bound' AND policy_number IS NOT NULL) WHERE rn = 1
)
SELECT b.policy_number, b.prospect_id, (SELECT count(*) FROM q WHERE q.prospect_id = b.prospect_id) AS submission_count
FROM b
"""

FRAUD_FLAGS_SQL = """
WITH q AS (
  SELECT *, CASE WHEN md_birthdate IS NOT NULL AND vh_make IS NOT NULL AND vh_model IS NOT NULL AND postcode IS NOT NULL
     THEN strftime(md_birthdate, '%Y-%m-%d') || '|' || upper(trim(vh_make)) || '|' || upper(trim(vh_model)) || '|'
          || CASE WHEN length(trim(postcode)) < 5 THEN lpad(trim(postcode), 5, '0') ELSE trim(postcode) END
     ELSE 'Q|' || job_number END AS prospect_id
  FROM quotes
), wl AS (
  SELECT policy_number, (SELECT count(*) FROM q q2 WHERE q2.prospect_id = b.prospect_id) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM q WHERE lower(trim(period_status)) = 'bound' AND policy_number IS NOT NULL) b WHERE rn = 1
), p AS (
  SELECT policy_number, period_start FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM quotes WHERE policy_number IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT d.claim_id, d.policy_name, coalesce(d.claim_date, d.date_opened) AS claim_date, d.date_opened,
         upper(trim(d.status)) AS st, upper(trim(d.accident_type)) AS acc_type, p.period_start, wl.n
  FROM (SELECT DISTINCT * FROM claims) d LEFT JOIN p ON d.policy_name = p.policy_number
  LEFT JOIN wl ON d.policy_name = wl.policy_number
), f AS (
  SELECT claim_id, policy_name, claim_date,
         coalesce(date_diff('day', period_start, claim_date) < 5, false) AS early,
         coalesce(date_diff('day', claim_date, date_opened) > 10, false) AS late_report,
         coalesce(acc_type IN ('DÉLIT DE FUITE', 'COLLISION ANIMAL SAUVAGE'), false) AS no_third_party,
         coalesce(n > 10, false) AS many_quotes, st
  FROM c
)
SELECT claim_id, policy_name, claim_date, early, late_report, no_third_party, many_quotes,
       concat_ws(', ', CASE WHEN early THEN 'early' END, CASE WHEN late_report THEN 'late_report' END,
                 CASE WHEN no_third_party THEN 'no_third_party' END, CASE WHEN many_quotes THEN 'many_quotes' END)
         AS reasons
FROM f WHERE st = 'OUVERT' AND (early OR late_report OR no_third_party OR many_quotes)
"""

TECHNICAL_ACCOUNT_SQL = """
SELECT s.month, s.reinsurer_segment, s.written_premium, s.earned_premium, s.earned_exposure, s.unearned_reserve,
       c.claim_count, c.claim_cost, c.claim_reserve
FROM (""" + PA.REINSURER_STATEMENT_SQL + """) s
LEFT JOIN (""" + MONTHLY_CLAIMS_SQL + """) c
  ON s.month = c.month AND s.reinsurer_segment IS NOT DISTINCT FROM c.reinsurer_segment
"""
