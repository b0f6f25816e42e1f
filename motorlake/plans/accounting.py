"""Accounting reports over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each function reads the tables it needs with their declared schemas and
runs the operators of :mod:`motorlake.operators.accounting` with the default
calendar (2023-01 to 2026-12) and cut-off (2024-06).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators import accounting as acc
from motorlake.operators import consistency
from motorlake.sources.tables import read_table


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def ledger_with_net(spark: SparkSession, data_dir: str,
                    calendar: acc.Calendar = acc.DEFAULT_CALENDAR) -> DataFrame:
    inv = _invoices(spark, data_dir)
    return acc.with_net_exposure(acc.ledger(inv, calendar), acc.policy_terms(inv))


def policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real end date, real cancellation and duration of each policy period."""
    return acc.policy_terms(_invoices(spark, data_dir))


def check_calendar(spark: SparkSession, data_dir: str, first_month: str = "2023-01",
                   last_month: str = "2026-12") -> DataFrame:
    """Calendar check; evaluating it fails when the calendar ends too early."""
    return acc.check_calendar(_invoices(spark, data_dir), acc.Calendar.of(first_month, last_month))


def allocate_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written and earned premium per invoice and calendar month."""
    return acc.premium_from_sums(acc.premium_sums(_invoices(spark, data_dir)))


def policy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written, net written and earned exposure per policy period and month."""
    return acc.policy_exposure(ledger_with_net(spark, data_dir))


def monthly_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals and a total row with the control total before allocation."""
    inv = _invoices(spark, data_dir)
    return acc.monthly_premium(acc.ledger(inv), inv)


def premium_snapshot(spark: SparkSession, data_dir: str, reporting_month: str = "2024-06") -> DataFrame:
    """Position at one reporting month per reinsurer segment, with the unearned reserve."""
    segs = acc.latest_segment(read_table(spark, data_dir, "quotes"))
    return acc.premium_snapshot(ledger_with_net(spark, data_dir), segs, reporting_month)


def reinsurer_statement(spark: SparkSession, data_dir: str, cutoff: str = "2024-06") -> DataFrame:
    """Month x segment statement up to the cut-off with the unearned reserve."""
    segs = acc.latest_segment(read_table(spark, data_dir, "quotes"))
    return acc.reinsurer_statement(ledger_with_net(spark, data_dir), segs, cutoff)


def reconcile_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy periods earning more than was written."""
    return acc.reconcile_policies(acc.ledger(_invoices(spark, data_dir)))


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose written and earned totals differ."""
    return acc.reconcile_invoices(acc.ledger(_invoices(spark, data_dir)))


def policy_fault_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and quotes behind every policy period that earns more than was written."""
    inv = _invoices(spark, data_dir)
    return acc.fault_records(acc.reconcile_policies(acc.ledger(inv)), inv, read_table(spark, data_dir, "quotes"))


def policy_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies on which quotes, invoices, issued policies, documents and claims disagree."""
    return consistency.policy_issues(*[read_table(spark, data_dir, t) for t in (
        "quotes", "invoices", "issued_policies", "policy_documents", "claims")])


def invoice_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per invoice, latest update winning."""
    return acc.invoice_current_state(_invoices(spark, data_dir))


# Reference results in plain SQL, written the way the rules read: every invoice
# row crossed with every calendar month, then filtered.  Tests compare the
# Spark ledger (sparse month expansion) with it.
ALLOCATE_PREMIUM_SQL = """
WITH cal AS (
  SELECT CAST(m AS DATE) AS b, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), rows AS (
  SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS pend
  FROM invoices
), x AS (
  SELECT r.policy_number, r.invoice_number, r.premium_ht_to_insurer AS p, c.b,
         CASE WHEN date_diff('day', r.policy_period_effective_date, r.pend) = 0 THEN 1
              WHEN date_diff('day', r.policy_period_effective_date, r.pend) < 0 THEN 0
              ELSE date_diff('day', r.policy_period_effective_date, r.pend) END AS d,
         date_diff('day', greatest(c.b, r.policy_period_effective_date), least(c.e, r.pend)) AS e0,
         CASE WHEN r.policy_period_bound_date >= c.b AND r.policy_period_bound_date < c.e THEN 1.0 ELSE 0.0 END AS w
  FROM rows r CROSS JOIN cal c
), y AS (
  SELECT *, CASE WHEN e0 = 0 AND d = 1 THEN 1 WHEN e0 < 0 THEN 0 ELSE e0 END AS ed FROM x
), z AS (
  SELECT *, coalesce(CASE WHEN d = 0 THEN 0.0 ELSE ed / d END, 0.0) AS er FROM y
), n AS (
  SELECT *, sum(w) OVER (PARTITION BY policy_number, invoice_number) AS sw,
            sum(er) OVER (PARTITION BY policy_number, invoice_number) AS se
  FROM z
), k AS (
  SELECT policy_number, invoice_number, b AS month, p,
         CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END AS wr,
         CASE WHEN se = 0 THEN (CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END) ELSE er / se END AS err
  FROM n WHERE (ed > 0 AND d > 0) OR w > 0
)
SELECT policy_number, invoice_number, month,
       sum(p * wr) AS written_premium, sum(p * err) AS earned_premium
FROM k GROUP BY policy_number, invoice_number, month
"""

POLICY_TERMS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY policy_period_id ORDER BY update_time DESC, invoice_id DESC) AS rn,
         bool_or(coalesce(is_cancellation, false)) OVER (PARTITION BY policy_period_id) AS any_flag
  FROM invoices
)
SELECT policy_period_id, policy_number, policy_period_effective_date AS effective_date,
       CAST(coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS DATE) AS end_date,
       (policy_period_cancellation_date IS NOT NULL OR any_flag) AS really_cancelled,
       CAST(CASE WHEN d = 0 THEN 1 WHEN d < 0 THEN 0 ELSE d END AS INTEGER) AS duration_days
FROM (SELECT *, date_diff('day', policy_period_effective_date,
                          CAST(coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS DATE)) AS d
      FROM latest WHERE rn = 1)
"""

INVOICE_CURRENT_STATE_SQL = """
SELECT invoice_id, invoice_number, policy_number, premium_ht_to_insurer, invoice_amount, update_time, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY update_time DESC, invoice_number DESC,
                               policy_number DESC, premium_ht_to_insurer DESC, invoice_amount DESC) AS rn,
            count(DISTINCT update_time) OVER (PARTITION BY invoice_id) AS versions
  FROM invoices
) WHERE rn = 1
"""

POLICY_EXPOSURE_SQL = """
WITH cal AS (
  SELECT CAST(m AS DATE) AS b, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), rows AS (
  SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS pend FROM invoices
), x AS (
  SELECT r.policy_number, r.invoice_number, r.policy_period_id, c.b,
         CASE WHEN date_diff('day', r.policy_period_effective_date, r.pend) = 0 THEN 1
              WHEN date_diff('day', r.policy_period_effective_date, r.pend) < 0 THEN 0
              ELSE date_diff('day', r.policy_period_effective_date, r.pend) END AS d,
         date_diff('day', greatest(c.b, r.policy_period_effective_date), least(c.e, r.pend)) AS e0,
         CASE WHEN r.policy_period_bound_date >= c.b AND r.policy_period_bound_date < c.e THEN 1.0 ELSE 0.0 END AS w
  FROM rows r CROSS JOIN cal c
), y AS (
  SELECT *, CASE WHEN e0 = 0 AND d = 1 THEN 1 WHEN e0 < 0 THEN 0 ELSE e0 END AS ed FROM x
), z AS (
  SELECT *, coalesce(CASE WHEN d = 0 THEN 0.0 ELSE ed / d END, 0.0) AS er FROM y
), n AS (
  SELECT *, sum(w) OVER (PARTITION BY policy_number, invoice_number) AS sw,
            sum(er) OVER (PARTITION BY policy_number, invoice_number) AS se
  FROM z
), f AS (
  SELECT *, CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END AS wr,
         CASE WHEN se <> 0 THEN er / se WHEN sw = 0 THEN 0.0 ELSE w / sw END AS err
  FROM n
), g AS (
  SELECT *, sum(wr) OVER (PARTITION BY policy_period_id) AS pw, sum(err) OVER (PARTITION BY policy_period_id) AS pe FROM f
), t AS (
  SELECT policy_period_id,
         (arg_max({'c': policy_period_cancellation_date}, [epoch_us(update_time), invoice_id]).c IS NOT NULL)
           OR bool_or(coalesce(is_cancellation, false)) AS cancelled
  FROM invoices GROUP BY policy_period_id
), kept AS (
  SELECT policy_period_id, b AS month, CASE WHEN pw = 0 THEN 0.0 ELSE wr / pw END AS we,
         CASE WHEN pe = 0 THEN 0.0 ELSE err / pe END AS ee
  FROM g WHERE (ed > 0 AND d > 0) OR w > 0
)
SELECT kept.policy_period_id, month, sum(we) AS written_exposure,
       sum(CASE WHEN t.cancelled THEN 0.0 ELSE we END) AS net_written_exposure, sum(ee) AS earned_exposure
FROM kept JOIN t ON kept.policy_period_id = t.policy_period_id
GROUP BY 1, 2
"""

REINSURER_STATEMENT_SQL = """
WITH cal AS (
  SELECT CAST(m AS DATE) AS b, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), rows AS (
  SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS pend FROM invoices
), x AS (
  SELECT r.policy_number, r.invoice_number, r.policy_period_id, r.premium_ht_to_insurer AS p, c.b,
         CASE WHEN date_diff('day', r.policy_period_effective_date, r.pend) = 0 THEN 1
              WHEN date_diff('day', r.policy_period_effective_date, r.pend) < 0 THEN 0
              ELSE date_diff('day', r.policy_period_effective_date, r.pend) END AS d,
         date_diff('day', greatest(c.b, r.policy_period_effective_date), least(c.e, r.pend)) AS e0,
         CASE WHEN r.policy_period_bound_date >= c.b AND r.policy_period_bound_date < c.e THEN 1.0 ELSE 0.0 END AS w
  FROM rows r CROSS JOIN cal c
), y AS (
  SELECT *, CASE WHEN e0 = 0 AND d = 1 THEN 1 WHEN e0 < 0 THEN 0 ELSE e0 END AS ed FROM x
), z AS (
  SELECT *, coalesce(CASE WHEN d = 0 THEN 0.0 ELSE ed / d END, 0.0) AS er FROM y
), n AS (
  SELECT *, sum(w) OVER (PARTITION BY policy_number, invoice_number) AS sw,
            sum(er) OVER (PARTITION BY policy_number, invoice_number) AS se
  FROM z
), f AS (
  SELECT *, CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END AS wr,
         CASE WHEN se <> 0 THEN er / se WHEN sw = 0 THEN 0.0 ELSE w / sw END AS err
  FROM n
), g AS (
  SELECT *, sum(wr) OVER (PARTITION BY policy_period_id) AS pw, sum(err) OVER (PARTITION BY policy_period_id) AS pe FROM f
), t AS (
  SELECT policy_period_id,
         (arg_max({'c': policy_period_cancellation_date}, [epoch_us(update_time), invoice_id]).c IS NOT NULL)
           OR bool_or(coalesce(is_cancellation, false)) AS cancelled
  FROM invoices GROUP BY policy_period_id
), seg AS (
  SELECT policy_number, reinsurer_segment AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM quotes WHERE policy_number IS NOT NULL) WHERE rn = 1
), led AS (
  SELECT g.policy_number, g.b AS month, seg.s AS segment, p * wr AS wp, p * err AS ep,
         CASE WHEN pw = 0 THEN 0.0 ELSE wr / pw END AS we, CASE WHEN pe = 0 THEN 0.0 ELSE err / pe END AS ee,
         t.cancelled
  FROM g JOIN t ON g.policy_period_id = t.policy_period_id
  LEFT JOIN seg ON g.policy_number = seg.policy_number
  WHERE (ed > 0 AND d > 0) OR w > 0
), upto AS (
  SELECT month, segment, coalesce(sum(wp), 0.0) AS written_premium, coalesce(sum(ep), 0.0) AS earned_premium,
         coalesce(sum(we), 0.0) AS written_exposure,
         coalesce(sum(CASE WHEN cancelled THEN 0.0 ELSE we END), 0.0) AS net_written_exposure,
         coalesce(sum(ee), 0.0) AS earned_exposure
  FROM led WHERE month <= DATE '2024-06-01' GROUP BY 1, 2
), segs AS (SELECT DISTINCT segment FROM led),
reserve AS (
  SELECT segs.segment, coalesce(sum(led.ep), 0.0) AS r
  FROM segs LEFT JOIN led ON segs.segment IS NOT DISTINCT FROM led.segment AND led.month > DATE '2024-06-01'
  GROUP BY 1
), grid AS (
  SELECT month, segment FROM upto
  UNION SELECT DATE '2024-06-01', segment FROM segs
)
SELECT g.month, g.segment AS reinsurer_segment,
       coalesce(u.written_premium, 0.0) AS written_premium, coalesce(u.earned_premium, 0.0) AS earned_premium,
       coalesce(u.written_exposure, 0.0) AS written_exposure,
       coalesce(u.net_written_exposure, 0.0) AS net_written_exposure,
       coalesce(u.earned_exposure, 0.0) AS earned_exposure,
       CASE WHEN g.month = DATE '2024-06-01' THEN r.r END AS unearned_reserve
FROM grid g
LEFT JOIN upto u ON g.month = u.month AND g.segment IS NOT DISTINCT FROM u.segment
LEFT JOIN reserve r ON g.segment IS NOT DISTINCT FROM r.segment
"""

PREMIUM_SNAPSHOT_SQL = """
WITH cal AS (
  SELECT CAST(m AS DATE) AS b, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), rows AS (
  SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS pend FROM invoices
), x AS (
  SELECT r.policy_number, r.invoice_number, r.policy_period_id, r.premium_ht_to_insurer AS p, c.b,
         r.policy_period_bound_date AS bound, r.is_cancellation AS flag,
         CASE WHEN date_diff('day', r.policy_period_effective_date, r.pend) = 0 THEN 1
              WHEN date_diff('day', r.policy_period_effective_date, r.pend) < 0 THEN 0
              ELSE date_diff('day', r.policy_period_effective_date, r.pend) END AS d,
         date_diff('day', greatest(c.b, r.policy_period_effective_date), least(c.e, r.pend)) AS e0,
         CASE WHEN r.policy_period_bound_date >= c.b AND r.policy_period_bound_date < c.e THEN 1.0 ELSE 0.0 END AS w
  FROM rows r CROSS JOIN cal c
), y AS (
  SELECT *, CASE WHEN e0 = 0 AND d = 1 THEN 1 WHEN e0 < 0 THEN 0 ELSE e0 END AS ed FROM x
), z AS (
  SELECT *, coalesce(CASE WHEN d = 0 THEN 0.0 ELSE ed / d END, 0.0) AS er FROM y
), n AS (
  SELECT *, sum(w) OVER (PARTITION BY policy_number, invoice_number) AS sw,
            sum(er) OVER (PARTITION BY policy_number, invoice_number) AS se
  FROM z
), f AS (
  SELECT *, CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END AS wr,
         CASE WHEN se <> 0 THEN er / se WHEN sw = 0 THEN 0.0 ELSE w / sw END AS err
  FROM n
), g AS (
  SELECT *, sum(wr) OVER (PARTITION BY policy_period_id) AS pw, sum(err) OVER (PARTITION BY policy_period_id) AS pe FROM f
), t AS (
  SELECT policy_period_id,
         (arg_max({'c': policy_period_cancellation_date}, [epoch_us(update_time), invoice_id]).c IS NOT NULL)
           OR bool_or(coalesce(is_cancellation, false)) AS cancelled
  FROM invoices GROUP BY policy_period_id
), seg AS (
  SELECT policy_number, reinsurer_segment AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) rn
    FROM quotes WHERE policy_number IS NOT NULL) WHERE rn = 1
), led AS (
  SELECT g.policy_number, g.b AS month, seg.s AS segment, p * wr AS wp, p * err AS ep,
         CASE WHEN pw = 0 THEN 0.0 ELSE wr / pw END AS we, CASE WHEN pe = 0 THEN 0.0 ELSE err / pe END AS ee,
         t.cancelled, g.p, g.bound, g.flag
  FROM g JOIN t ON g.policy_period_id = t.policy_period_id
  LEFT JOIN seg ON g.policy_number = seg.policy_number
  WHERE (ed > 0 AND d > 0) OR w > 0
)
SELECT segment AS reinsurer_segment,
       coalesce(sum(wp) FILTER (WHERE month = DATE '2024-06-01'), 0.0) AS written_premium,
       coalesce(sum(ep) FILTER (WHERE month = DATE '2024-06-01'), 0.0) AS earned_premium,
       coalesce(sum(ep) FILTER (WHERE month > DATE '2024-06-01' AND bound <= DATE '2024-06-30'), 0.0) AS reserve,
       coalesce(sum(CASE WHEN p IS NULL OR p = 0 THEN 0.0 ELSE we END) FILTER (WHERE month = DATE '2024-06-01'), 0.0)
         AS written_exposure,
       coalesce(sum(CASE WHEN p IS NULL OR p = 0 OR coalesce(flag, false) THEN 0.0 ELSE we END)
                FILTER (WHERE month = DATE '2024-06-01'), 0.0) AS net_written_exposure,
       coalesce(sum(ee) FILTER (WHERE month = DATE '2024-06-01'), 0.0) AS earned_exposure
FROM led GROUP BY 1
"""

RECONCILE_INVOICES_SQL = """
SELECT policy_number, invoice_number, sum(written_premium) AS written_premium,
       sum(earned_premium) AS earned_premium, sum(written_premium) - sum(earned_premium) AS gap
FROM (""" + ALLOCATE_PREMIUM_SQL + """) a
GROUP BY 1, 2
HAVING abs(sum(written_premium) - sum(earned_premium)) > 0.01
"""

RECONCILE_POLICIES_SQL = """
WITH cal AS (
  SELECT CAST(m AS DATE) AS b, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
  FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), rows AS (
  SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1 AS pend FROM invoices
), x AS (
  SELECT r.policy_number, r.invoice_number, r.policy_period_id, r.premium_ht_to_insurer AS p, c.b,
         CASE WHEN date_diff('day', r.policy_period_effective_date, r.pend) = 0 THEN 1
              WHEN date_diff('day', r.policy_period_effective_date, r.pend) < 0 THEN 0
              ELSE date_diff('day', r.policy_period_effective_date, r.pend) END AS d,
         date_diff('day', greatest(c.b, r.policy_period_effective_date), least(c.e, r.pend)) AS e0,
         CASE WHEN r.policy_period_bound_date >= c.b AND r.policy_period_bound_date < c.e THEN 1.0 ELSE 0.0 END AS w
  FROM rows r CROSS JOIN cal c
), y AS (
  SELECT *, CASE WHEN e0 = 0 AND d = 1 THEN 1 WHEN e0 < 0 THEN 0 ELSE e0 END AS ed FROM x
), z AS (
  SELECT *, coalesce(CASE WHEN d = 0 THEN 0.0 ELSE ed / d END, 0.0) AS er FROM y
), n AS (
  SELECT *, sum(w) OVER (PARTITION BY policy_number, invoice_number) AS sw,
            sum(er) OVER (PARTITION BY policy_number, invoice_number) AS se
  FROM z
), k AS (
  SELECT policy_period_id, policy_number,
         p * CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END AS wp,
         p * CASE WHEN se = 0 THEN (CASE WHEN sw = 0 THEN 0.0 ELSE w / sw END) ELSE er / se END AS ep
  FROM n WHERE (ed > 0 AND d > 0) OR w > 0
)
SELECT policy_period_id, max(policy_number) AS policy_number, sum(wp) AS written_premium,
       sum(ep) AS earned_premium
FROM k GROUP BY 1 HAVING sum(ep) > sum(wp) + 0.1
"""

# Monthly totals over the same row-level ledger as the statement's reference SQL.
MONTHLY_PREMIUM_SQL = REINSURER_STATEMENT_SQL.split("), upto AS (")[0] + """), ctl AS (
  SELECT sum(premium_ht_to_insurer) AS input_premium FROM (
    SELECT DISTINCT policy_number, invoice_number, premium_ht_to_insurer FROM invoices
    WHERE policy_period_bound_date >= DATE '2023-01-01' AND policy_period_bound_date < DATE '2027-01-01')
)
SELECT month, sum(wp) AS written_premium, sum(ep) AS earned_premium, sum(we) AS written_exposure,
       sum(ee) AS earned_exposure, NULL::DOUBLE AS input_premium
FROM led GROUP BY month
UNION ALL
SELECT NULL, sum(wp), sum(ep), sum(we), sum(ee), (SELECT input_premium FROM ctl) FROM led
"""

POLICY_FAULT_DRILLDOWN_SQL = "WITH faulty AS (" + RECONCILE_POLICIES_SQL + """)
SELECT f.policy_period_id, r.* FROM faulty f JOIN (
  SELECT DISTINCT policy_number, 'invoice' AS source, invoice_id::VARCHAR AS record_id, update_time AS recorded_at,
         premium_ht_to_insurer AS premium, policy_period_effective_date AS start_date, policy_period_bound_date AS bound_date
  FROM invoices
  UNION ALL SELECT policy_number, 'quote', job_number, submission_created_at, total_premium_rpt, period_start, bind_date FROM quotes
) r USING (policy_number)
"""

POLICY_CONSISTENCY_SQL = """
WITH b AS (SELECT policy_number, count(*) AS n FROM quotes WHERE lower(trim(period_status)) = 'bound' AND policy_number IS NOT NULL GROUP BY 1),
i AS (SELECT policy_number, count(DISTINCT (invoice_id, update_time)) AS n FROM invoices GROUP BY 1),
s AS (SELECT policy_number, 1 AS n FROM issued_policies GROUP BY 1),
d AS (SELECT policy_number, count(*) AS n FROM policy_documents GROUP BY 1),
c AS (SELECT policy_name AS policy_number, count(DISTINCT claim_id) AS n FROM claims GROUP BY 1)
SELECT policy_number, 'not_invoiced' AS issue, n AS records FROM b ANTI JOIN i USING (policy_number)
UNION ALL SELECT policy_number, 'not_issued', n FROM b ANTI JOIN s USING (policy_number)
UNION ALL SELECT policy_number, 'no_documents', n FROM b ANTI JOIN d USING (policy_number)
UNION ALL SELECT policy_number, 'invoice_unbound', n FROM i ANTI JOIN b USING (policy_number)
UNION ALL SELECT policy_number, 'issued_unbound', n FROM s ANTI JOIN b USING (policy_number)
UNION ALL SELECT policy_number, 'document_unbound', n FROM d ANTI JOIN b USING (policy_number)
UNION ALL SELECT policy_number, 'claim_unbound', n FROM c ANTI JOIN b USING (policy_number)
"""

# Premium of the invoices known on two dates, side by side.
STATEMENT_CHANGES_SQL = """
WITH before AS (""" + ALLOCATE_PREMIUM_SQL.replace("FROM invoices", "FROM invoices WHERE update_time < DATE '2024-07-01'") + """),
now AS (""" + ALLOCATE_PREMIUM_SQL.replace("FROM invoices", "FROM invoices WHERE update_time < DATE '2025-01-01'") + """),
seg AS (
  SELECT policy_number, reinsurer_segment FROM quotes WHERE policy_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY submission_created_at DESC, job_number DESC) = 1
), x AS (
  SELECT policy_number, month, coalesce(b.written_premium, 0) AS wb, coalesce(n.written_premium, 0) AS wn,
         coalesce(b.earned_premium, 0) AS eb, coalesce(n.earned_premium, 0) AS en
  FROM before b FULL JOIN now n USING (policy_number, invoice_number, month) WHERE month < DATE '2024-07-01'
)
SELECT month, reinsurer_segment, count(*) FILTER (abs(wn - wb) > 0.01 OR abs(en - eb) > 0.01) AS changed_invoices,
       sum(wb) AS written_before, sum(wn) AS written_now, sum(eb) AS earned_before, sum(en) AS earned_now
FROM x LEFT JOIN seg USING (policy_number) GROUP BY ALL HAVING changed_invoices > 0
"""
