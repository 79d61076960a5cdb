"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from revcycle.schema import ALL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*ALL_TABLES, "contract_rates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple("" if v is None else (f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets (columns matched by name). Returns the row count."""
    cols, d_rows = duckdb_rows(folder, sql)
    s_cols = spark_df.columns
    assert set(cols) == set(s_cols), (cols, s_cols)
    idx = [cols.index(c) for c in s_cols]
    d = sorted((tuple(_norm(r[i]) for i in idx) for r in d_rows), key=_key)
    s = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    assert len(d) == len(s), f"row count differs: spark {len(s)} vs sql {len(d)}"
    for a, b in zip(s, d):
        assert _close(a, b, rel), f"row differs:\n spark {a}\n sql   {b}"
    return len(s)
