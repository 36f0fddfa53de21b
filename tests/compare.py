"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import numpy as np

TABLES = ("songs", "track_files", "ingest_ledger")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, f"{round(v, 6):+.6e}"))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_cols, spark_rows, duck_cols, duck_rows, rel=1e-9, abs_tol=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark  {a}\n duckdb {b}"
