"""Compare a Spark result with DuckDB over the same tables, as sets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["archive_fetches", "archive_lines", "hour_store", "star_feed", "repo_lookups",
          "model_replies", "model_chain"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.infer_dtype(s, skipna=True) == "date":
            out[c] = pd.to_datetime(s)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def rows(df: pd.DataFrame) -> list[tuple]:
    df = _norm(df)
    recs = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is None else v
                  for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when equal as multisets (floats to ``rel``); else a short description."""
    if list(left.columns) != list(right.columns):
        return f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = rows(left), rows(right)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return f"value differs: {x} vs {y}"
            elif pd.isna(u) and pd.isna(v):
                continue
            elif u != v:
                return f"row differs: {x} vs {y}"
    return None
