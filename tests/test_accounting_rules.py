"""Worked examples and laws of premium allocation, on invoice rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlake.operators import accounting as A
from motorlake.sources.tables import SCHEMAS

D = dt.date
T0 = dt.datetime(2024, 1, 1)


def invoice(iid, pn="PN1", inv="I1", period="P1", prem=100.0, eff=D(2024, 1, 1), exp=D(2025, 1, 1),
            canc=None, bound=D(2024, 1, 1), flag=False, upd=T0):
    return (iid, inv, pn, period, prem, prem, prem, eff, exp, canc, bound, bound, flag, upd)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["invoices"])


def alloc(spark, rows, cal=A.DEFAULT_CALENDAR):
    """Premium by invoice and month, worked out from the ledger and from sums of the first row and of the others."""
    sums = A.premium_sums(frame(spark, rows[:1]), cal).union(A.premium_sums(frame(spark, rows[1:]), cal))
    by_ledger, by_sums = ({(r["invoice_number"], r["month"]): (r["written_premium"], r["earned_premium"])
                           for r in df.collect()}
                          for df in (A.allocate_premium(A.ledger(frame(spark, rows), cal)), A.premium_from_sums(sums)))
    assert by_sums.keys() == by_ledger.keys()
    assert all(by_sums[k] == pytest.approx(v) for k, v in by_ledger.items())
    return by_ledger


def test_full_year_earns_by_days_and_writes_in_bound_month(spark):
    out = alloc(spark, [invoice(1)])
    assert out[("I1", D(2024, 1, 1))][0] == pytest.approx(100.0)
    assert sum(v[1] for v in out.values()) == pytest.approx(100.0)
    # 365-day term: end is 2024-12-31, D = 365 days from 2024-01-01; January earns 31/365
    assert out[("I1", D(2024, 1, 1))][1] == pytest.approx(100.0 * 31 / 365)
    assert len(out) == 12


def test_one_day_term_on_month_boundary_earns_in_both_months(spark):
    # effective Jan 31, expiration Feb 2 -> end Feb 1, D = 1
    out = alloc(spark, [invoice(1, eff=D(2024, 1, 31), exp=D(2024, 2, 2), bound=D(2024, 1, 31))])
    assert set(m for _, m in out) == {D(2024, 1, 1), D(2024, 2, 1)}
    assert out[("I1", D(2024, 1, 1))][1] == pytest.approx(50.0)
    assert out[("I1", D(2024, 2, 1))][1] == pytest.approx(50.0)


def test_one_day_term_starting_on_the_first_also_earns_in_previous_month(spark):
    out = alloc(spark, [invoice(1, eff=D(2024, 2, 1), exp=D(2024, 2, 3), bound=D(2024, 2, 1))])
    assert set(m for _, m in out) == {D(2024, 1, 1), D(2024, 2, 1)}


def test_copies_share_and_cancellation_on_start_day_earns_at_written_month(spark):
    rows = [invoice(1, canc=D(2024, 3, 10), eff=D(2024, 3, 10), bound=D(2024, 3, 10))] * 3
    out = alloc(spark, rows)
    # three exact copies share one premium: each carries a third
    assert out == {("I1", D(2024, 3, 1)): (pytest.approx(100.0), pytest.approx(100.0))}


def test_bound_before_calendar_earns_whole_premium_inside(spark):
    cal = A.Calendar.of("2024-01", "2024-12")
    out = alloc(spark, [invoice(1, eff=D(2023, 7, 1), exp=D(2024, 7, 1), bound=D(2023, 6, 20))], cal)
    assert sum(v[0] for v in out.values()) == 0.0
    assert sum(v[1] for v in out.values()) == pytest.approx(100.0)


def test_negative_premium_and_null_premium(spark):
    out = alloc(spark, [invoice(1, prem=-40.0), invoice(2, inv="I2", prem=None)])
    assert sum(v[1] for k, v in out.items() if k[0] == "I1") == pytest.approx(-40.0)
    assert all(v[1] is None for k, v in out.items() if k[0] == "I2")


def test_exposure_totals_one_per_period(spark, sf_dir):
    from motorlake.plans import accounting as PA
    e = PA.policy_exposure(spark, sf_dir).groupBy("policy_period_id").agg(
        F.sum("written_exposure").alias("w"), F.sum("earned_exposure").alias("e")).collect()
    for r in e:
        assert r["w"] == pytest.approx(1.0) or r["w"] == pytest.approx(0.0)
        assert r["e"] == pytest.approx(1.0) or r["e"] == pytest.approx(0.0)


def test_premium_conserved_per_invoice_bound_in_calendar(spark, sf_dir):
    from motorlake.plans import accounting as PA
    from motorlake.sources.tables import read_table
    inv = read_table(spark, sf_dir, "invoices")
    outside = (inv.where(F.col("policy_period_bound_date").isNull()
                         | (F.col("policy_period_bound_date") < F.lit(D(2023, 1, 1)))
                         | (F.col("policy_period_bound_date") > F.lit(D(2026, 12, 31))))
                  .select("policy_number", "invoice_number").distinct())
    gaps = PA.reconcile_invoices(spark, sf_dir).join(outside, ["policy_number", "invoice_number"], "left_anti")
    assert gaps.count() == 0


def test_short_calendar_fails_naming_both_dates(spark):
    df = frame(spark, [invoice(1, exp=D(2027, 6, 1))])
    with pytest.raises(Exception) as e:
        A.check_calendar(df, A.Calendar.of("2023-01", "2026-12")).collect()
    assert "2026-12-31" in str(e.value) and "2027-05-31" in str(e.value)


def test_policy_terms_latest_row_and_any_flag(spark):
    rows = [invoice(1, exp=D(2025, 1, 1), upd=T0), invoice(2, inv="I2", exp=D(2024, 7, 1), flag=True,
                                                           upd=T0 + dt.timedelta(days=3))]
    t = A.policy_terms(frame(spark, rows)).first()
    assert t["end_date"] == D(2024, 6, 30) and t["really_cancelled"] is True


def test_statement_reserve_only_on_cutoff(spark, sf_dir):
    from motorlake.plans import accounting as PA
    rows = PA.reinsurer_statement(spark, sf_dir).collect()
    for r in rows:
        if r["month"] != D(2024, 6, 1):
            assert r["unearned_reserve"] is None
        else:
            assert r["unearned_reserve"] is not None


def test_merged_invoices_keep_the_latest_update_in_any_order(spark, tmp_path):
    from motorlake.plans.jobs import merge_invoices
    old, new = invoice(1, prem=10.0), invoice(1, prem=20.0, upd=T0 + dt.timedelta(days=1))
    for name, rows in (("a", [new, new]), ("b", [old, invoice(2, inv="I2")])):
        frame(spark, rows).write.parquet(f"file://{tmp_path}/{name}/invoices.parquet")
    for name in ("a", "b", "a"):
        got = merge_invoices(spark, f"file://{tmp_path}/{name}", f"file://{tmp_path}/table")
    assert {r["invoice_id"]: (r["premium_ht_to_insurer"], r["versions"]) for r in got.collect()} == {1: (20.0, 2), 2: (100.0, 1)}
    assert got.count() == 2


def test_each_invoice_of_a_period_weighs_the_same_in_its_exposure(spark):
    # A year's invoice and one for its second half: 366 days from 2024-01-01 and 184 from 2024-07-01, less the last day.
    rows = [invoice(1, inv="year", exp=D(2025, 1, 2)), invoice(2, inv="half", eff=D(2024, 7, 1), exp=D(2025, 1, 2), bound=D(2024, 7, 1))]
    inv = frame(spark, rows)
    got = {r.month: r for r in A.policy_exposure(A.with_net_exposure(A.ledger(inv), A.policy_terms(inv))).collect()}
    assert got[D(2024, 2, 1)].earned_exposure == pytest.approx(29 / 366 / 2)
    assert got[D(2024, 8, 1)].earned_exposure == pytest.approx((31 / 366 + 31 / 184) / 2)
    assert got[D(2024, 7, 1)].written_exposure == pytest.approx(0.5)
    assert sum(r.earned_exposure for r in got.values()) == pytest.approx(1)
