"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["quotes", "invoices", "claims", "market_offers", "carrier_tariffs", "policy_documents",
          "esign_envelopes", "issued_policies", "vehicle_catalog"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).isoformat()
        except Exception:
            return str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    g, e = rows(got, cols), rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
