"""Helpers shared by the tests: input folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "quote_info",
    "daily_bars",
    "trade_prints",
    "listing_pages",
    "stored_stocks",
    "stored_market_data",
    "stored_index_values",
    "stored_composition",
    "stored_changes",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, bool):
        return ("b", v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("f", f)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("null",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _close(a, b, tol: float) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    return False


def _key(row):
    return tuple((x[0], round(x[1], 4)) if x[0] == "f" else x for x in row)


def compare_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9, max_report: int = 5) -> list[str]:
    """Multiset comparison with a relative tolerance on numbers; returns mismatch descriptions."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=lambda r: repr(_key(r)))
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=lambda r: repr(_key(r)))
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"got {a} want {b}")
            if len(problems) >= max_report:
                break
    return problems
