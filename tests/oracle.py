"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ais_reports", "position_store", "ingest_log", "search_areas")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(rows: list[tuple], order: list[int]) -> list[tuple]:
    return [tuple(_norm(row[i]) for i in order) for row in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets of rows, floats within a relative tolerance."""
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duckdb_rows(folder, sql)
    if sorted(cols) != sorted(want_cols):
        return False, f"columns differ: {cols} vs {want_cols}"
    g = sorted(_rows(got, list(range(len(cols)))), key=_key)
    w = sorted(_rows(want, [want_cols.index(c) for c in cols]), key=_key)
    if len(g) != len(w):
        return False, f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        if not _close(a, b, rel):
            return False, f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return True, f"{len(g)} rows equal"
