"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

from folio.schemas import SHOP_TABLES


def duckdb_frame(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, places) for x in v.tolist())
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) if places is not None else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), places)
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "date") and hasattr(v, "year") and not isinstance(v, (str,)):
        try:
            return v.date() if hasattr(v, "hour") else v
        except TypeError:
            return v
    return v


def rows_of(pdf, columns, places=4):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x, places) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str, places: int = 4):
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, list(got.columns), places), rows_of(want, list(want.columns), places)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
