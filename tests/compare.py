"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["ball_feed", "team_sheets", "batting_careers", "bowling_careers"]


def duckdb_result(sql: str, tables: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(v):
    if hasattr(v, "year") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "year") and hasattr(b, "year") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, sql: str, tables: str, key: list[str], tol: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows (by key); returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    cols = list(got.columns)
    idx = [cols.index(k) for k in key]

    def keyed(frame):
        out = {}
        for row in frame.itertuples(index=False, name=None):
            norm = tuple(_norm(v) for v in row)
            out[tuple(_key(norm[i]) for i in idx)] = norm
        return out

    rows_got, rows_want = keyed(got), keyed(want)
    assert len(rows_got) == len(got), "key not unique in spark result"
    missing = set(rows_want) - set(rows_got)
    extra = set(rows_got) - set(rows_want)
    assert not missing and not extra, f"key sets differ: missing {list(missing)[:3]} extra {list(extra)[:3]}"
    bad = []
    for k, r in rows_got.items():
        w = rows_want[k]
        for c, a, b in zip(cols, r, w):
            if not _close(a, b, tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(got)
