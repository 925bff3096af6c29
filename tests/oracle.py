"""Compare a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("constituents", "daily_bars", "exchange_quotes", "quote_pages", "quote_feed")


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if isinstance(x, float) else x)) for x in row)


def compare(spark_rows: list[tuple], ref_rows: list[tuple], rel_tol: float = 1e-9) -> list[str]:
    """Differences between two row multisets, doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        for vx, vy in zip(x, y):
            if isinstance(vx, float) and isinstance(vy, float):
                if not math.isclose(vx, vy, rel_tol=rel_tol, abs_tol=1e-12):
                    problems.append(f"{x} != {y}")
                    break
            elif vx != vy:
                problems.append(f"{x} != {y}")
                break
        if len(problems) > 5:
            break
    return problems
