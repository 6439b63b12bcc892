"""DuckDB reference SQL kept beside each query, used to check the Spark jobs.

Every ``<query>.sql`` file in the package states, in plain SQL over views
named after the tables, what the query of the same name returns.  They run in
DuckDB on a single machine and exist only to test the Spark plans on small
tables; nothing in the jobs depends on them.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent
TABLES = ("brewery_feed", "api_pages", "brewery_current")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def run_reference(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir.rstrip('/')}/{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def same_rows(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset comparison with floats compared to ``digits`` significant digits."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a, only_b = a - b, b - a
    return False, (f"{sum(a.values())} vs {sum(b.values())} rows; only in first: {list(only_a.items())[:3]}; "
                   f"only in second: {list(only_b.items())[:3]}")
