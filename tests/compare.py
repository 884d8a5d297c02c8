"""Compare a DataFrame with the rows of a DuckDB statement, as multisets."""

from __future__ import annotations

import decimal
import os

import duckdb


def duck_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table below `base_dir` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{base_dir}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return ("decimal", str(v.normalize()) if v != 0 else "0")
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def differences(df, con, sql: str) -> str | None:
    """None when the DataFrame and the SQL give the same columns and rows."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    if df.columns != columns:
        return f"columns differ: {df.columns} vs {columns}"
    a, b = rows_of(df.collect()), rows_of(result.fetchall())
    if a == b:
        return None
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in SQL: {only_b}"
