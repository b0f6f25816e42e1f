"""Exposure, frequency, loss ratios and late claims on rows worked out by hand."""

import datetime as dt
import os

import pytest

from motorlake.operators import experience as E
from motorlake.plans import experience as PE
from tests.compare import assert_same, duck

D = dt.date
TERMS = "policy_period_id string, policy_number string, effective_date date, end_date date"
CLAIMS = "claim_id string, reinsurer_segment string, claim_date date, date_opened date, cost double, reserved double"


@pytest.fixture()
def exposure(spark):
    terms = spark.createDataFrame([
        ("P1", "N1", D(2024, 1, 31), D(2024, 2, 2)), ("P2", "N2", D(2024, 2, 1), D(2024, 2, 1)),
        ("P3", "N1", D(2024, 3, 2), D(2024, 3, 1)), ("P4", None, D(2024, 1, 1), None),
        ("P5", "N9", D(2022, 12, 1), D(2023, 1, 1))], TERMS)
    return E.exposure_months(terms)


def test_days_on_risk_count_both_ends_inside_the_calendar(exposure):
    assert sorted((r["policy_period_id"], r["month"], r["days"]) for r in exposure.collect()) == [
        ("P1", D(2024, 1, 1), 1), ("P1", D(2024, 2, 1), 2), ("P2", D(2024, 2, 1), 1), ("P5", D(2023, 1, 1), 1)]


def test_frequency_keeps_claims_without_exposure_and_null_segments(spark, exposure):
    policies = spark.createDataFrame([("N1", "a"), ("N2", None)], "policy_number string, reinsurer_segment string")
    claims = spark.createDataFrame([
        ("C1", "a", D(2024, 2, 9), None, 1.0, None), ("C2", None, D(2024, 2, 9), None, None, None),
        ("C3", "b", D(2024, 5, 1), None, 1.0, 1.0), ("C4", "a", None, None, 1.0, 1.0)], CLAIMS)
    out = E.claim_frequency(E.exposure_by(exposure, policies, "reinsurer_segment"),
                            E.claims_by(claims, "reinsurer_segment"))
    got = {(r["month"], r["reinsurer_segment"]): (r["claim_count"], r["frequency"]) for r in out.collect()}
    assert got == {
        (D(2024, 1, 1), "a"): (0, 0.0), (D(2024, 2, 1), "a"): (1, pytest.approx(365.2425 / 2)),
        (D(2024, 2, 1), None): (1, pytest.approx(365.2425)), (D(2023, 1, 1), None): (0, 0.0),
        (D(2024, 5, 1), "b"): (1, None)}


def test_loss_ratio_is_null_without_premium(spark):
    month = D(2024, 2, 1)
    allocated = spark.createDataFrame([("N1", month, 60.0), ("N1", month, 40.0), ("N2", month, None)],
                                      "policy_number string, month date, earned_premium double")
    policies = spark.createDataFrame([("N1", "a"), ("N2", "b")], "policy_number string, reinsurer_segment string")
    claims = spark.createDataFrame([("C1", "a", D(2024, 2, 9), None, 50.0, 20.0),
                                    ("C2", "b", D(2024, 2, 9), None, 5.0, None)], CLAIMS)
    out = E.loss_ratio(allocated, policies, E.claims_by(claims, "reinsurer_segment")).collect()
    assert {r["reinsurer_segment"]: tuple(r)[2:] for r in out} == {
        "a": (100.0, 50.0, 20.0, 0.5, 0.2), "b": (0.0, 5.0, 0.0, None, None)}


def test_late_claims_follow_the_ladder_of_older_months(spark):
    # January: 2 claims at once, 1 a month later, 1 two months later; February: 2 at once, 1 later; March: 2 at once
    seen = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 2), (2, 2), (2, 3), (3, 3), (3, 3)]
    claims = spark.createDataFrame([(f"C{i}", "a", D(2024, m, 5), D(2024, o, 6), 10.0, None)
                                    for i, (m, o) in enumerate(seen)], CLAIMS)
    got = {r["occurrence_month"].month: r for r in E.ultimate_claims(claims).collect()}
    assert [got[m]["age"] for m in (1, 2, 3)] == [2, 1, 0]
    # factors: month 0 to 1 is (3 + 3) / (2 + 2), month 1 to 2 is 4 / 3
    assert [got[m]["ultimate_count"] for m in (1, 2, 3)] == pytest.approx([4, 4, 4])
    assert [got[m]["ultimate_cost"] for m in (1, 2, 3)] == pytest.approx([40, 40, 40])
    assert got[3]["late_count"] == pytest.approx(2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exposure_matches_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(PE.exposure_by_profile(spark, d), duck(d, PE.EXPOSURE_BY_PROFILE_SQL))


@pytest.mark.parametrize("query", [PE.claim_frequency, PE.loss_ratio_by_segment, PE.ultimate_claims])
def test_reports_run_on_irregular_tables(spark, odd_dir, query):
    assert query(spark, odd_dir).count() > 0
