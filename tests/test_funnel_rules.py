"""Funnel laws and worked examples."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake.functions.columns import poisson_sf
from motorlake.operators import funnel as FN
from motorlake.operators import lag as LG
from motorlake.plans import funnel as PF


def test_weights_sum_to_zero_or_one_per_prospect(spark, sf_dir):
    w = PF.prospect_weights(spark, sf_dir).groupBy("prospect_id").agg(
        *[F.sum(c).alias(c) for c in ("w_called", "w_viewed", "w_lead")]).collect()
    for r in w:
        for c in ("w_called", "w_viewed", "w_lead"):
            assert r[c] == pytest.approx(0.0) or r[c] == pytest.approx(1.0)


def test_scorecard_any_plus_none_is_total(spark, sf_dir):
    rows = PF.rule_scorecard(spark, sf_dir).collect()
    cells = {(r["channel"], r["rule_group"], r["label"], r["bucket"]): r["quotes"] for r in rows}
    assert len(rows) == 3 * 3 * ((3 + 13) + (3 + 14))
    for (ch, g, lab, b), n in cells.items():
        if lab == "total":
            assert cells[(ch, g, "any", b)] + cells[(ch, g, "none", b)] == n
    for g in ("underwriting", "segment"):
        for b in FN.BUCKETS:
            assert cells[("all", g, "total", b)] == cells[("aggregator", g, "total", b)] + cells[("organic", g, "total", b)]


def test_poisson_tail_examples(spark):
    df = spark.createDataFrame([(0, 2.0), (3, 2.0), (None, 2.0), (-1, 2.0), (500, 3.0)], "k int, mu double")
    got = [r[0] for r in df.select(poisson_sf("k", "mu")).collect()]
    assert got[0] == pytest.approx(0.864665, abs=1e-6)
    assert got[1] == pytest.approx(0.142877, abs=1e-6)
    assert got[2] is None and got[3] == 1.0 and got[4] == pytest.approx(0.0, abs=1e-12)


def test_pending_chance_is_the_poisson_tail_of_the_age(spark):
    as_of, coef = dt.date(2024, 6, 30), {"intercept": 1.0, "not_yet_bought": 0.5, "anonymous": -0.3}
    rows = [(as_of - dt.timedelta(days=age), bound, nyb, anon) for age in (-1, 0, 2, 9, 400)
            for bound in (False, True) for nyb in (False, True) for anon in (False, True)] + [(None, False, True, True)]
    df = spark.createDataFrame(rows, "quote_date date, bound boolean, not_yet_bought boolean, anonymous boolean")
    got = df.withColumns(LG.pending_columns(coef, as_of)).withColumn("tail", poisson_sf("age_days", "mu")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["mu"] == pytest.approx(math.exp(1.0 + 0.5 * r["not_yet_bought"] - 0.3 * r["anonymous"]))
        assert r["pending"] == (0.0 if r["bound"] else pytest.approx(r["tail"], abs=1e-12))


def test_lag_fit_is_the_penalised_optimum():
    # made-up cell statistics: (features, rows, total lag)
    cells = [((0.0, 0.0), 50, 120.0), ((1.0, 0.0), 20, 90.0), ((0.0, 1.0), 30, 40.0), ((1.0, 1.0), 5, 30.0)]
    beta, n = LG.solve_poisson(cells, alpha=1.0)
    X = np.array([[1.0, *c[0]] for c in cells])
    cnt = np.array([c[1] for c in cells], float)
    s = np.array([c[2] for c in cells])
    grad = X.T @ (cnt * np.exp(X @ beta) - s) / n + np.array([0.0, 1.0, 1.0]) * beta
    assert n == 105 and np.max(np.abs(grad)) < 1e-9


def test_fit_has_three_terms_and_pending_is_probability(spark, sf_dir):
    m = PF.fit_conversion_lag(spark, sf_dir).collect()
    assert [r["term"] for r in m] == ["intercept", "not_yet_bought", "anonymous"]
    p = PF.pending_conversions(spark, sf_dir).agg(F.min("pending"), F.max("pending")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


def test_compare_conversion_rounding_example(spark):
    cells = spark.createDataFrame([(dt.date(2024, 6, 30), "x", 8, 1, 0)],
                                  "report_date date, dim_value string, quotes long, viewed long, sold long")
    r = FN.compare_conversion(cells).where("NOT is_total").first()
    assert (r["footprint"], r["conversion"]) == (12, 0)


def test_mix_totals_are_100_and_shares_round_half_even(spark):
    cells = spark.createDataFrame([(dt.date(2024, 6, 30), "a", 1, 1, 1), (dt.date(2024, 6, 30), "b", 7, 1, 0),
                                   (dt.date(2024, 6, 30), None, 5, 0, 0)],
                                  "report_date date, dim_value string, quotes long, viewed long, sold long")
    rows = {r["dim_value"]: r for r in FN.compare_mix(cells).collect()}
    assert rows[None]["quote_share"] == 100 and rows["a"]["quote_share"] == 12 and rows["b"]["view_share"] == 50


def test_each_dimension_and_date_has_a_total_row(spark):
    cells = spark.createDataFrame([("crm", dt.date(2024, 6, 30), "a", 4, 2, 1), ("crm", dt.date(2024, 6, 30), None, 5, 0, 0)],
                                  "dimension string, report_date date, dim_value string, quotes long, viewed long, sold long")
    rows = FN.two_date_study(cells, dimensions=("crm", "age")).where("is_total").collect()
    got = {(r["dimension"], r["report_date"].day): (r["quotes"], r["footprint"], r["quote_share"]) for r in rows}
    assert got == {("crm", 30): (4, 50, 100), ("crm", 23): (0, None, 100), ("age", 30): (0, None, 100),
                   ("age", 23): (0, None, 100)}


def test_waterfall_remaining_never_negative(spark, sf_dir):
    for r in PF.rule_waterfall(spark, sf_dir).collect():
        assert r["remaining"] >= 0 and r["eliminated"] >= 0


def test_approx_distinct_within_five_percent(spark, sf_dir):
    from motorlake.operators import quotes as Q
    from motorlake.sources.tables import read_table
    q = FN.with_quote_date(read_table(spark, sf_dir, "quotes")).withColumn("p", Q.prospect_key()).withColumn(
        "channel", Q.funnel_flag_columns()["channel"])
    exact = {(r[0], r[1]): r[2] for r in q.groupBy("quote_date", "channel").agg(F.count_distinct("p")).collect()}
    for r in PF.approx_distinct_prospects(spark, sf_dir).collect():
        e = exact[(r["quote_date"], r["channel"])]
        assert math.isclose(r["prospects"], e, rel_tol=0.05)
