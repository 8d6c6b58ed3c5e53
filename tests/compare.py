"""Compare a Spark DataFrame with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ("meter_readings", "household_info", "landing_csv_lines", "anomaly_labels")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    """Render one object cell; arrays become lists of floats to 12 significant digits."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return str([None if x is None or (isinstance(x, float) and math.isnan(x)) else float(f"{x:.12g}") for x in v])
    return str(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype("string")
        elif s.dtype == object:
            out[c] = s.map(_cell)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got, expected = _normalise(got), _normalise(expected)
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(expected[c])]
    others = [c for c in got.columns if c not in floats]
    order = others + floats
    g = got.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in others:
        gv = g[c].astype("string").fillna("<NULL>").tolist()
        ev = e[c].astype("string").fillna("<NULL>").tolist()
        if gv != ev:
            bad = next(i for i, (a, b) in enumerate(zip(gv, ev)) if a != b)
            raise AssertionError(f"column {c} differs at sorted row {bad}: {gv[bad]!r} != {ev[bad]!r}\n{g.iloc[bad]}\n{e.iloc[bad]}")
    for c in floats:
        a = g[c].astype("float64").to_numpy()
        b = e[c].astype("float64").to_numpy()
        ok = np.isclose(a, b, rtol=rel, atol=abs_tol, equal_nan=True)
        if not ok.all():
            bad = int(np.flatnonzero(~ok)[0])
            raise AssertionError(f"column {c} differs at sorted row {bad}: {a[bad]!r} != {b[bad]!r}\n{g.iloc[bad]}\n{e.iloc[bad]}")
