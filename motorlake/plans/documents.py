"""Document compliance reports over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Run date defaults to 2024-06-30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators import documents as D
from motorlake.sources.tables import read_table


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.document_base(read_table(spark, data_dir, "policy_documents"), read_table(spark, data_dir, "quotes"),
                           read_table(spark, data_dir, "issued_policies"))


def document_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of bound policies with profile fields and the issued flag."""
    return _base(spark, data_dir).select("document_id", "policy_number", "document_type", "document_status",
                                         "policy_risk_profile", "md_crm_coefficient", "sd_driver_id", "issued")


def cancellation_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation deadline and days left per document."""
    return D.cancellation_deadline(read_table(spark, data_dir, "policy_documents"))


def document_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document counts as validated."""
    v = D.with_validated(_base(spark, data_dir), read_table(spark, data_dir, "esign_envelopes"))
    return v.select("document_id", "document_type", "validated")


def document_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is required."""
    return D.with_required(_base(spark, data_dir)).select("document_id", "document_type", "required")


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending flag per document and pending count per policy."""
    v = D.with_validated(_base(spark, data_dir), read_table(spark, data_dir, "esign_envelopes"))
    return D.with_pending(D.with_required(v)).select("document_id", "policy_number", "pending", "pending_in_policy")


DOCUMENT_STATUS_COLUMNS = ("document_id", "policy_number", "document_type", "issued", "deadline", "days_left",
                           "validated", "required", "pending", "pending_in_policy")


def document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document compliance status (the job's result, without writing it)."""
    s = D.document_status(read_table(spark, data_dir, "policy_documents"), read_table(spark, data_dir, "quotes"),
                          read_table(spark, data_dir, "issued_policies"),
                          read_table(spark, data_dir, "esign_envelopes"))
    return s.select(*DOCUMENT_STATUS_COLUMNS)


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required documents that each bound policy still lacks, asked for or not."""
    return D.missing_documents(*[read_table(spark, data_dir, t) for t in ("quotes", "policy_documents", "esign_envelopes")])


_BASE_SQL = """
WITH q AS (
  SELECT policy_number, policy_risk_profile, md_crm_coefficient, sd_driver_id, ph_email FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM quotes WHERE lower(trim(period_status)) = 'bound' AND policy_number IS NOT NULL) WHERE rn = 1
), b AS (
  SELECT d.*, q.policy_risk_profile, q.md_crm_coefficient, q.sd_driver_id, q.ph_email,
         d.policy_number IN (SELECT policy_number FROM issued_policies) AS issued,
         lower(trim(replace(replace(d.document_type, '’', ''''), '‘', ''''))) AS t
  FROM policy_documents d JOIN q ON d.policy_number = q.policy_number
), s AS (
  SELECT DISTINCT lower(trim(recipient_email)) AS e FROM esign_envelopes
  WHERE lower(trim(envelope_status)) = 'completed' AND recipient_email IS NOT NULL
), f AS (
  SELECT b.*,
    coalesce(lower(trim(document_status)) = 'validated', false)
      OR (t = 'signed contract' AND lower(trim(ph_email)) IN (SELECT e FROM s)) AS validated,
    CASE WHEN t IN ('driver''s licence', 'vehicle registration certificate', 'signed contract') THEN true
         WHEN t = 'insurance history statement' THEN NOT coalesce(lower(trim(policy_risk_profile)) IN ('young', 'no_history')
                                                        AND md_crm_coefficient = 1, false)
         WHEN t = 'second driver''s licence' THEN sd_driver_id IS NOT NULL
         ELSE false END AS required
  FROM b
)
"""

DOCUMENT_STATUS_SQL = _BASE_SQL + """
SELECT document_id, policy_number, document_type, issued,
       CAST(period_start + INTERVAL 55 DAY AS DATE) AS deadline,
       CAST(date_diff('day', DATE '2024-06-30', CAST(period_start + INTERVAL 55 DAY AS DATE)) AS INTEGER) AS days_left,
       coalesce(validated, false) AS validated, required,
       required AND NOT coalesce(validated, false) AS pending,
       count(*) FILTER (WHERE required AND NOT coalesce(validated, false)) OVER (PARTITION BY policy_number)
         AS pending_in_policy
FROM f
"""

CANCELLATION_DEADLINE_SQL = """
SELECT document_id, period_start, CAST(period_start + INTERVAL 55 DAY AS DATE) AS deadline,
       CAST(date_diff('day', DATE '2024-06-30', CAST(period_start + INTERVAL 55 DAY AS DATE)) AS INTEGER) AS days_left
FROM policy_documents
"""

DOCUMENT_BASE_SQL = _BASE_SQL + """
SELECT document_id, policy_number, document_type, document_status, policy_risk_profile, md_crm_coefficient,
       sd_driver_id, issued
FROM f
"""

DOCUMENT_VALIDATED_SQL = _BASE_SQL + """
SELECT document_id, document_type, coalesce(validated, false) AS validated FROM f
"""

DOCUMENT_REQUIRED_SQL = _BASE_SQL + """
SELECT document_id, document_type, required FROM f
"""

PENDING_DOCUMENTS_SQL = _BASE_SQL + """
SELECT document_id, policy_number, required AND NOT coalesce(validated, false) AS pending,
       count(*) FILTER (WHERE required AND NOT coalesce(validated, false)) OVER (PARTITION BY policy_number)
         AS pending_in_policy
FROM f
"""

MISSING_DOCUMENTS_SQL = """
WITH q AS (
  SELECT *, lower(trim(ph_email)) AS e FROM quotes WHERE lower(trim(period_status)) = 'bound' AND policy_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) = 1
), wanted AS (
  SELECT *, unnest(['Driver''s licence', 'Vehicle registration certificate', 'Signed contract'] || CASE WHEN coalesce(
           lower(trim(policy_risk_profile)) IN ('young', 'no_history') AND md_crm_coefficient = 1, false) THEN [] ELSE ['Insurance history statement'] END
         || CASE WHEN sd_driver_id IS NULL THEN [] ELSE ['Second driver''s licence'] END) AS document_type
  FROM q
), filed AS (
  SELECT policy_number, lower(trim(replace(replace(document_type, '’', ''''), '‘', ''''))) AS t, count(*) AS n,
         coalesce(bool_or(lower(trim(document_status)) = 'validated'), false) AS ok
  FROM policy_documents GROUP BY 1, 2
), signed AS (SELECT DISTINCT lower(trim(recipient_email)) AS e FROM esign_envelopes WHERE lower(trim(envelope_status)) = 'completed')
SELECT w.policy_number, document_type, coalesce(n, 0) AS document_rows, CAST(period_start + INTERVAL 55 DAY AS DATE) AS deadline,
       CAST(date_diff('day', DATE '2024-06-30', CAST(period_start + INTERVAL 55 DAY AS DATE)) AS INTEGER) AS days_left
FROM wanted w LEFT JOIN filed f ON w.policy_number = f.policy_number AND lower(document_type) = t
WHERE NOT coalesce(ok, false) AND NOT (document_type = 'Signed contract' AND e IS NOT NULL AND e IN (SELECT e FROM signed WHERE e IS NOT NULL))
"""
