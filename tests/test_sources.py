"""Write-then-read round trips of the CSV sources and sinks."""

import os
import tempfile

from pyspark.sql import functions as F

from motorlake.plans.jobs import market_position_job
from motorlake.sources.sinks import write_csv
from motorlake.sources.tables import TARIFF_FILE, read_csv, read_files_by_key, read_table
from tests.compare import assert_same


def test_tariff_files_per_cover_round_trip(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="run-")
    t = read_table(spark, sf_dir, "carrier_tariffs")
    paths = {}
    for cover in ("TP", "TPF", "CMP"):
        paths[cover] = os.path.join(work, f"tariffs_{cover}")
        write_csv(t.where(F.col("cover") == cover).drop("cover"), paths[cover])
    back = read_files_by_key(spark, paths, TARIFF_FILE, key="cover")
    # CSV text cannot tell an empty message from a missing one; both come back null.
    want = t.where(F.col("cover").isin("TP", "TPF", "CMP")).withColumn(
        "message", F.when(F.col("message") != "", F.col("message")))
    assert_same(back.select(t.columns), want.toPandas())
    prices = market_position_job(spark, sf_dir, os.path.join(work, "from_files"), tariff_files=paths)
    assert_same(prices, market_position_job(spark, sf_dir, os.path.join(work, "from_table")).toPandas())


def test_semicolon_csv(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="run-")
    t = read_table(spark, sf_dir, "issued_policies")
    t.write.option("header", True).option("sep", ";").csv(os.path.join(work, "issued"))
    back = read_csv(spark, os.path.join(work, "issued"), t.schema, sep=";")
    assert_same(back, t.toPandas())
