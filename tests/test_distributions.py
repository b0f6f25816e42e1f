"""Quantiles, histograms, densities and profiles against direct computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorlake.operators import distributions as DS
from motorlake.plans import distributions as PDS


def test_exact_quantiles_through_sketch_brackets(spark):
    rng = np.random.default_rng(1)
    # made-up values with many ties and a null group
    vals = [(("g%d" % (i % 3)) if i % 7 else None, float(np.round(rng.normal(), 2))) for i in range(12000)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r["group_value"]: (r["q0"], r["q1"], r["q2"]) for r in DS.exact_quantiles(df, "v", "g", accuracy=300).collect()}
    pdf = pd.DataFrame(vals, columns=["g", "v"])
    for g, sub in pdf.groupby(pdf.g.fillna("~")):
        want = np.quantile(sub.v.to_numpy(), [0.25, 0.5, 0.75])
        assert np.allclose(want, got[None if g == "~" else g])


def test_histogram_counts_every_value_once_per_series(spark, sf_dir):
    h = PDS.histogram(spark, sf_dir)
    totals = {r["series"]: r["n"] for r in h.groupBy("series").agg(F.sum("count").alias("n")).collect()}
    assert totals["all"] == sum(v for k, v in totals.items() if k != "all")
    assert h.where("series = 'all'").count() == 30


def test_density_integrates_to_about_one(spark, sf_dir):
    d = PDS.density_by(spark, sf_dir).toPandas()
    for (_, var), sub in d.groupby(["requested_cover", "variable"]):
        sub = sub.sort_values("point")
        if sub.density.isna().all():
            continue
        area = np.trapezoid(sub.density.to_numpy(), sub.x.to_numpy())
        assert 0.5 < area <= 1.05


def test_profile_counts(spark, odd_dir):
    p = {r["column_name"]: r for r in PDS.profile_columns(spark, odd_dir).collect()}
    q = spark.read.parquet(f"{odd_dir}/quotes.parquet")
    assert p["job_number"]["rows"] == q.count()
    assert p["account_id"]["distinct"] == q.select("account_id").distinct().count()
    assert p["previous_claims"]["min_value"] is None
    assert p["md_crm_coefficient"]["mean"] == pytest.approx(q.agg(F.avg("md_crm_coefficient")).first()[0])


def test_profile_counts_distinct_values_of_every_type(spark):
    rows = [(1, "a", 0.0, None, [1]), (1, "b" * 10_000, -0.0, None, [2]), (None, "", float("nan"), None, None),
            (2, "a", float("nan"), None, [1]), (2, None, 1.5, None, [1])]
    df = spark.createDataFrame(rows, "`a.b` long, s string, d double, none string, l array<int>")
    got = {r["column_name"]: (r["nulls"], r["distinct"]) for r in DS.profile_columns(df).collect()}
    assert got == {"a.b": (1, 2), "s": (1, 3), "d": (0, 3), "none": (5, 0), "l": (1, None)}


def test_density_equals_the_full_sum_of_kernels(spark):
    rng = np.random.default_rng(4)
    rows = [(g, float(v)) for g in ("a", None) for v in rng.normal(1, 0.5, 500)] + [("one", 1.0), ("same", 2.0), ("same", 2.0), ("a", 9.0), ("a", None)]
    got = DS.density_by(spark.createDataFrame(rows, "g string, v double"), "g", (("v", 0.0, 3.0, 0.1),), 50).toPandas()
    assert len(got) == 4 * 50
    grid = np.linspace(0, 3, 50)
    for g in ("a", None):
        v = np.array([x for k, x in rows if k == g and x is not None and 0 <= x <= 3])
        h = 0.1 * v.std(ddof=1) * len(v) ** -0.2
        want = np.exp(-0.5 * ((grid[:, None] - v) / h) ** 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
        own = got[got.g.isna() if g is None else got.g == g].sort_values("point")
        assert np.allclose(own.density, want, rtol=0, atol=1e-9) and np.allclose(own.x, grid)
    assert got[got.g.isin(["one", "same"])].density.isna().all()
