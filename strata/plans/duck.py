"""Text builders for the reference SQL (DuckDB dialect) that tests run against the jobs.

The reference SQL restates, independently of the Spark code, what a job
returns. These helpers spell the warehouse's key and hash conventions in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

MIN_TS = "TIMESTAMP '0001-01-01 00:00:00'"
MAX_TS = "TIMESTAMP '9999-12-31 00:00:00'"
TICK = "INTERVAL 1 MICROSECOND"
ZERO_HASH = "'" + "0" * 32 + "'"


def md5_utf16(text: str) -> str:
    """MD5 of text encoded as UTF-16LE (characters of the Basic Multilingual Plane)."""
    return (
        f"(CASE WHEN ({text}) = '' THEN md5('') ELSE md5(unhex(array_to_string(list_transform("
        f"string_split({text}, ''), lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), ''))) END)"
    )


def clean_text(col: str) -> str:
    return f"upper(coalesce(nullif(trim({col}), ''), '-1'))"


def clean_int(col: str) -> str:
    return f"coalesce({col}, -1)"


def load_ts(load: str = "dss_load_datetime", seq: str = "dss_sequence_no") -> str:
    return f"({load} + {seq} * {TICK})"


def ts_text(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"


def key_hash(cleaned: Sequence[str]) -> str:
    """Key hash over already cleaned key expressions, in order."""
    parts = " || '||' || ".join(f"CAST({c} AS VARCHAR)" for c in cleaned)
    return md5_utf16(parts)


def value_text(col: str, kind: str) -> str:
    """Text form of a payload value: kind is 'text', 'num', 'bool' or 'ts'."""
    if kind == "bool":
        return f"(CASE WHEN {col} THEN '1' WHEN NOT {col} THEN '0' END)"
    if kind == "ts":
        return f"({ts_text(col)} || '0')"
    if kind == "num":
        return f"CAST({col} AS VARCHAR)"
    return col


def change_hash(cols: dict[str, str]) -> str:
    """Change hash over payload columns (name -> kind), sorted by name, null as ''."""
    parts = " || '||' || ".join(f"coalesce({value_text(c, cols[c])}, '')" for c in sorted(cols))
    return md5_utf16(parts)
