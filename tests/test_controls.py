"""Controls, restatement, missing documents, leads, experience study and lag models: reference SQL, laws, worked examples."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake.operators import accounting as A
from motorlake.operators import consistency, lag
from motorlake.plans import accounting as PA
from motorlake.plans import documents as PD
from motorlake.plans import funnel as PF
from motorlake.plans import jobs
from motorlake.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same, duck
from tests.test_accounting_rules import frame, invoice

CASES = [(PA.policy_fault_drilldown, PA.POLICY_FAULT_DRILLDOWN_SQL), (PA.policy_consistency_check, PA.POLICY_CONSISTENCY_SQL),
         (PD.missing_documents, PD.MISSING_DOCUMENTS_SQL), (jobs.statement_changes_job, PA.STATEMENT_CHANGES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    assert_same(query(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}", sql))


def test_late_and_corrected_invoices_change_reported_months(spark):
    day = lambda m: dt.datetime(2024, m, 2)
    short = dict(eff=dt.date(2024, 3, 1), exp=dt.date(2024, 4, 2), bound=dt.date(2024, 3, 1))
    rows = [invoice(1, inv="kept", upd=day(3), **short), invoice(2, inv="corrected", upd=day(3), **short),
            invoice(2, inv="corrected", prem=150.0, upd=day(8), **short), invoice(3, inv="late", upd=day(9), **short),
            invoice(4, inv="unknown yet", upd=dt.datetime(2025, 1, 1), **short), invoice(5, inv="unpriced", prem=None, upd=day(9), **short)]
    restated = A.restated_invoices(A.sums_by_run(frame(spark, rows), dt.date(2024, 6, 30), dt.date(2024, 12, 31)))
    got = {r.invoice_number: (r.written_before, r.written_now, r.changed) for r in restated.where("month = '2024-03-01'").collect()}
    assert got == {"kept": (100, 100, False), "corrected": (100, 125, True), "late": (0, 100, True), "unpriced": (0, 0, False)}


def test_every_kind_of_disagreement(spark):
    def table(name, *rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    at = dt.datetime(2024, 1, 1)
    quotes = table("quotes", *[{"job_number": j, "policy_number": p, "period_status": s} for j, p, s in (
        ("q1", "P1", "Bound"), ("q2", "P1", " bound"), ("q3", "P2", "Quoted"), ("q4", None, "Bound"), ("q5", "P3", "Bound"))])
    invoices = table("invoices", *[{"invoice_id": i, "policy_number": p, "update_time": at} for i, p in ((1, "P2"), (1, "P2"), (2, "P2"), (3, "P3"))])
    issued = table("issued_policies", {"policy_number": "P2"}, {"policy_number": "P2"}, {"policy_number": "P3"})
    documents = table("policy_documents", {"document_id": 1, "policy_number": "P2"}, {"document_id": 2, "policy_number": "P3"})
    claims = table("claims", {"claim_id": "c", "policy_name": "P2"}, {"claim_id": "d", "policy_name": "P9"}, {"claim_id": "e", "policy_name": "P3"})
    got = {tuple(r) for r in consistency.policy_issues(quotes, invoices, issued, documents, claims).collect()}
    assert got == {("P1", "not_invoiced", 2), ("P1", "not_issued", 2), ("P1", "no_documents", 2), ("P2", "invoice_unbound", 2),
                   ("P2", "issued_unbound", 1), ("P2", "document_unbound", 1), ("P2", "claim_unbound", 1), ("P9", "claim_unbound", 1)}


def test_leads_have_every_cell_and_add_up(spark, odd_dir, sf_dir):
    for folder in (odd_dir, sf_dir):
        cells = {(r.channel, r.profile, r.bucket): np.array(r[3:]) for r in PF.leads_by_channel(spark, folder).collect()}
        assert len(cells) == 48
        for c, p, b in cells:
            assert np.allclose(cells["all", p, b], cells["aggregator", p, b] + cells["organic", p, b])
            assert np.allclose(cells[c, p, "total"], sum(cells[c, p, k] for k in ("day", "week", "older")))
        weights = PF.prospect_weights(spark, folder)
        total = weights.agg(F.count("*"), F.sum("w_called"), F.sum("w_viewed")).first()
        assert np.allclose(cells["all", "total", "total"][:3], list(total))


def test_experience_totals_agree_in_every_dimension(spark, odd_dir, tmp_path):
    for _ in range(2):  # a second run replaces the first one's output
        study = jobs.experience_study_job(spark, odd_dir, str(tmp_path))
        rows = study.groupBy("dimension").agg(*[F.sum(c) for c in ("earned_years", "earned_premium", "claim_count", "claim_cost")]).collect()
        want = duck(odd_dir, f"""
            SELECT (SELECT sum(earned_premium) FROM ({PA.ALLOCATE_PREMIUM_SQL})) AS premium, count(*) AS n, sum(cost) AS cost
            FROM (SELECT DISTINCT claim_id, claim_date, cost FROM claims) WHERE claim_date BETWEEN '2023-01-01' AND '2026-12-31'""").iloc[0]
        assert len(rows) == 6
        for r in rows:
            assert r[1] == pytest.approx(rows[0][1]) and list(r[2:]) == pytest.approx([want.premium, want.n, want.cost])
    assert study.groupBy("dimension", "value").count().where("count > 1").count() == 0


def test_footprint_export_holds_prospects_together(spark, sf_dir, tmp_path):
    rows = jobs.footprint_model_job(spark, sf_dir, str(tmp_path)).join(PF.prospect_weights(spark, sf_dir), "job_number")
    per = rows.groupBy("prospect_id").agg(F.sum("weight").alias("w"), F.count_distinct("sample", "price_shown").alias("n"))
    assert per.where("abs(w - 1) > 1e-9 or n > 1").count() == 0
    assert rows.count() == PF.recency_bucket(spark, sf_dir).count()
    test = rows.select("prospect_id", "sample").distinct().agg(F.avg((F.col("sample") == "test").cast("int"))).first()[0]
    assert 0.15 < test < 0.25


def test_lag_models_equal_an_exact_solver(spark, sf_dir):
    from motorlake.operators.funnel import prospect_lags

    features = ("not_yet_bought", "anonymous", "quote_count")
    rows = prospect_lags(read_table(spark, sf_dir, "quotes")).toPandas()
    got = {(r.event, r.term): (r.factor, r.n_rows, r.score) for r in PF.event_lag_models(spark, sf_dir).collect()}
    assert {e for e, _ in got} == set(rows.event) == {"viewed", "lead", "bound"}
    for event, own in rows.groupby("event"):
        y = own.lag.to_numpy(float)
        beta, n = lag.solve_poisson([(tuple(map(float, x)), 1, d) for x, d in zip(own[list(features)].to_numpy(), y)])
        mu = np.exp(beta[0] + own[list(features)].to_numpy() @ beta[1:])
        deviance = lambda m: 2 * (np.where(y > 0, y * np.log(np.maximum(y, 1) / m), 0) - y + m).sum()
        score = 1 - deviance(mu) / deviance(np.full(len(y), y.mean()))
        for term, b in zip(("intercept", *features), beta):
            assert got[event, term] == (pytest.approx(np.exp(b), rel=1e-4), n, pytest.approx(score, rel=1e-4))


def test_lag_models_of_constant_and_missing_lags(spark):
    rows = [("never", 0, 1.5), ("never", 0, 2.0), ("same", 3, 1.0), ("same", 3, 1.0), ("same", None, 1.0)]
    got = {(r.event, r.term): r for r in lag.fit_event_lags(spark.createDataFrame(rows, "event string, lag int, x double"), ("x",)).collect()}
    assert got["never", "intercept"].factor == 0 and got["never", "x"].score is None
    assert got["same", "intercept"].factor == pytest.approx(3) and got["same", "x"][2:] == (pytest.approx(1), 2, None)
