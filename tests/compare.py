"""Order-insensitive comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

TABLES = ("call_intervals", "wait_bands", "csv_exports", "export_periods")


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (datetime, date)):
        return (5, v.isoformat())
    return (6, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    g = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
    w = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    out = []
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"spark={a!r}\n  duck={b!r}")
            if len(out) >= limit:
                break
    return out
