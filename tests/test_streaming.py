"""Streaming jobs fed in two arrivals equal the batch results, and a restart adds nothing."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from motorlake.plans import accounting as PA
from motorlake.plans import claims as PC
from motorlake.streaming import jobs as S
from tests.compare import assert_same


def _split_copy(src_dir, name, dst_dir, parts=2):
    """Write the table into ``dst_dir/name.parquet/`` as several files, as if it arrived in pieces."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dst_dir, f"{name}.parquet", f"part-{i}.parquet"))


def test_invoice_ledger_stream_incremental_equals_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-")
    data = os.path.join(work, "data")
    t = pq.read_table(os.path.join(odd_dir, "invoices.parquet"))
    os.makedirs(os.path.join(data, "invoices.parquet"))
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(data, "invoices.parquet", "part-0.parquet"))
    S.invoice_ledger_stream(spark, data, os.path.join(work, "out"))
    pq.write_table(t.slice(half), os.path.join(data, "invoices.parquet", "part-1.parquet"))
    got = S.invoice_ledger_stream(spark, data, os.path.join(work, "out"))
    assert_same(got, PA.allocate_premium(spark, odd_dir).toPandas())
    again = S.invoice_ledger_stream(spark, data, os.path.join(work, "out"))
    assert_same(again, PA.allocate_premium(spark, odd_dir).toPandas())
    shutil.rmtree(work)


def test_claims_watch_and_funnel_streams(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-")
    data = os.path.join(work, "data")
    _split_copy(odd_dir, "claims", data, 3)
    shutil.copy(os.path.join(odd_dir, "quotes.parquet"), os.path.join(data, "quotes.parquet"))
    got = S.claims_watch_stream(spark, data, os.path.join(work, "cw"))
    assert_same(got, PC.fraud_flags(spark, odd_dir).select("claim_id", "reasons").toPandas())
    funnel = S.quote_funnel_stream(spark, data, os.path.join(work, "qf"))
    assert funnel.groupBy().sum("quotes").first()[0] == spark.read.parquet(
        os.path.join(odd_dir, "quotes.parquet")).count()
    shutil.rmtree(work)


def test_waiting_files_are_read_in_one_batch(spark, odd_dir, tmp_path):
    data = str(tmp_path / "data")
    _split_copy(odd_dir, "claims", data, 5)
    _split_copy(odd_dir, "quotes", data, 5)
    S.claims_watch_stream(spark, data, str(tmp_path / "cw"))
    S.quote_funnel_stream(spark, data, str(tmp_path / "qf"))
    for job in ("cw", "qf"):
        assert [p.name for p in (tmp_path / job / "progress" / "commits").glob("[0-9]*")] == ["0"]


def test_funnel_stream_adds_late_quotes_without_stream_state(spark, odd_dir, tmp_path):
    data, late, out = str(tmp_path / "data"), str(tmp_path / "late"), tmp_path / "out"
    _split_copy(odd_dir, "quotes", data, 2)
    _split_copy(odd_dir, "quotes", late, 2)
    os.remove(os.path.join(late, "quotes.parquet", "part-1.parquet"))
    whole = S.quote_funnel_stream(spark, data, str(tmp_path / "whole")).toPandas()
    S.quote_funnel_stream(spark, late, str(out))
    shutil.copy(os.path.join(data, "quotes.parquet", "part-1.parquet"), os.path.join(late, "quotes.parquet"))
    for _ in range(2):  # the second run finds nothing new
        assert_same(S.quote_funnel_stream(spark, late, str(out)), whole)
    # Tasks of a stateful stream report on all of its partitions to the driver.
    assert not (out / "progress" / "state").exists()


def test_funnel_stream_refuses_progress_without_its_counts(spark, odd_dir, tmp_path):
    (tmp_path / "progress" / "state").mkdir(parents=True)
    with pytest.raises(ValueError, match="earlier version"):
        S.quote_funnel_stream(spark, odd_dir, str(tmp_path))
