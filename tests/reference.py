"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("probe_results", "check_runs", "hosts", "clusters")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, folder: str, sql: str, digits: int = 3) -> None:
    """Equal as multisets of rows; floats equal to a tolerance."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalized(s_rows, 12), normalized(d_rows, 12)
    key = lambda r: repr(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    a, b = sorted(a, key=key), sorted(b, key=key)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        sa, sb = set(a), set(b)
        only_s = sorted(sa - sb, key=repr)[:5]
        only_d = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows; only Spark: {only_s}; only SQL: {only_d}"
        )
