"""Merging into a stored table: only touched buckets are rewritten, and a merge that broke off can be repeated."""

import shutil

from pyspark.sql import functions as F

from motorlake.operators.upsert import current_buckets, upsert


def latest(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


def test_small_batch_rewrites_its_buckets_only(spark, tmp_path):
    table = str(tmp_path / "t")
    everything = spark.range(500).selectExpr("id AS k", "id AS v")
    assert upsert(everything, table, "k", latest, buckets=16).count() == 500
    before = current_buckets(spark, table)
    got = upsert(spark.createDataFrame([(3, 1000), (3, 5), (900, 1)], "k long, v long"), table, "k", latest, buckets=16)
    assert {r.k: r.v for r in got.collect()} == {i: i for i in range(500)} | {3: 1000, 900: 1}
    after = current_buckets(spark, table)
    assert 1 <= sum(before[b] != after[b] for b in after) <= 2


def test_broken_merge_is_ignored_and_repeated(spark, tmp_path):
    table, batch = str(tmp_path / "t"), spark.createDataFrame([(1, 7)], "k long, v long")
    upsert(spark.createDataFrame([(1, 1), (2, 2)], "k long, v long"), table, "k", latest)
    shutil.copytree(tmp_path / "t/merge=00000001", tmp_path / "t/merge=00000002", ignore=lambda *_: ["_SUCCESS"])
    for _ in range(2):
        assert {tuple(r) for r in upsert(batch, table, "k", latest).collect()} == {(1, 7), (2, 2)}
    assert upsert(batch.limit(0), table, "k", latest).count() == 2
