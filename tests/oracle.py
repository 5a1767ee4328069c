"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "bank_customers",
    "accounts",
    "cards",
    "bank_transactions",
    "loans",
    "crm_profiles",
    "app_events",
    "market_data",
    "change_log",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _eq(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_eq(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of_spark(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[dict]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def compare(spark_df, con, sql: str, key: list[str], tol: float = 1e-9, columns: list[str] | None = None):
    """Assert that both sides hold the same rows, matched on ``key``."""
    left = rows_of_spark(spark_df)
    right = rows_of_duck(con, sql)
    cols = columns or list(spark_df.columns)
    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r.get(c)) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = {c: _norm(r.get(c)) for c in cols}
        return out
    li, ri = index(left), index(right)
    missing = set(ri) - set(li)
    extra = set(li) - set(ri)
    assert not missing and not extra, f"missing {len(missing)} e.g. {list(missing)[:3]}, extra {len(extra)} e.g. {list(extra)[:3]}"
    bad = []
    for k, lr in li.items():
        rr = ri[k]
        for c in cols:
            if not _eq(lr[c], rr.get(c), tol):
                bad.append((k, c, lr[c], rr.get(c)))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
    return len(li)
