"""Compare a Spark result with DuckDB running the expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import re

import duckdb
import pandas as pd

TABLES = ["reviews", "artists", "artist_csv_lines", "insurance", "quotes", "points",
          "linear_models", "documents", "embeddings"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        first = next((v for v in s if v is not None and v is not pd.NaT), None)
        if isinstance(first, datetime.date) and not isinstance(first, datetime.datetime):
            out[c] = pd.to_datetime(s)
            s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype("int64")
    return out


def _plain(v):
    """Comparable form of a cell: lists element-wise, every kind of missing value as None."""
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _is_float(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rel: float = 1e-9,
                     abs_: float = 1e-9) -> None:
    """Multiset equality; floats within tolerance, NULL equal to NULL."""
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    exp = exp[list(got.columns)]
    got, exp = _normalise(got), _normalise(exp)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if len(got) == 0:
        return
    exact = [c for c in got.columns if not _is_float(got[c]) and not _is_float(exp[c])]
    floats = [c for c in got.columns if c not in exact]

    def key(df):
        k = df.copy()
        for c in exact:
            k[c] = k[c].map(lambda v: repr(_plain(v)))
        for c in floats:
            k[c] = k[c].astype("float64").round(6).fillna(-1e300)
        return k.sort_values(exact + floats, kind="mergesort").index

    g = got.loc[key(got)].reset_index(drop=True)
    e = exp.loc[key(exp)].reset_index(drop=True)
    for c in exact:
        gv = [_plain(v) for v in g[c]]
        ev = [_plain(v) for v in e[c]]
        bad = [i for i, (a, b) in enumerate(zip(gv, ev)) if a != b and str(a) != str(b)]
        assert not bad, f"column {c} differs at {len(bad)} rows, e.g. {gv[bad[0]]!r} vs {ev[bad[0]]!r}"
    for c in floats:
        for i, (a, b) in enumerate(zip(g[c].astype("float64"), e[c].astype("float64"))):
            if math.isnan(a) and math.isnan(b):
                continue
            assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), f"{c} row {i}: {a} vs {b}"


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9):
    assert_same_rows(df.toPandas(), duck(sql, data_dir), rel, abs_)
