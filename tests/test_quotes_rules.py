"""Quote preparation: stable train/test split, payload records, bands at their edges."""

import json

import pytest
from pyspark.sql import functions as F

from motorlake.operators import quotes as Q
from motorlake.plans import quotes as PQ
from motorlake.sources.tables import read_table


def test_test_share_and_stability(spark, sf_dir, data_root):
    e = PQ.modelling_extract(spark, sf_dir)
    share = e.where(F.col("sample") == "test").count() / e.count()
    assert 0.19 <= share <= 0.21
    small = PQ.modelling_extract(spark, f"{data_root}/sf0.001").select("job_number", "sample")
    joined = small.join(e.select("job_number", F.col("sample").alias("s2")), "job_number")
    assert joined.where(F.col("sample") != F.col("s2")).count() == 0


@pytest.mark.parametrize("age,band", [(17.998, None), (17.999, "18-21"), (21.999, "22-30"), (50.999, "51+")])
def test_driver_age_band_edges(spark, age, band):
    df = spark.createDataFrame([(age,)], "a double")
    got = df.select(Q.left_closed_bands("a", Q.DRIVER_AGE_EDGES, Q.DRIVER_AGE_LABELS)).first()[0]
    assert got == band


@pytest.mark.parametrize("crm,band", [(0.4, "<=0.5"), (0.5, "<=0.5"), (0.55, "<=0.6"), (0.95, "<1"), (1.0, "=1"),
                                      (1.2, ">1"), (None, None)])
def test_crm_band(spark, crm, band):
    df = spark.createDataFrame([(crm,)], "c double")
    assert df.select(Q.crm_band("c")).first()[0] == band
