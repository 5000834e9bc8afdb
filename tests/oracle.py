"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["claims", "employees", "plans", "company_lookup", "expected_headcount",
          "enrichment_cache", "enrichment_template", "load_marks"]


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _sortable(v):
    if v is None:
        return (0, "")
    if v[0] == "n" and v[1] is not None:
        return (1, repr(("n", round(v[1], 4))))
    return (1, repr(v))


def _key(row):
    return tuple(_sortable(v) for v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "n" and b[0] == "n" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_same_rows(spark_df, root: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) if r[c] is not None else None for c in cols)
           for r in spark_df.select(*cols).collect()]
    dcols, drows = duckdb_rows(root, sql)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) if r[i] is not None else None for i in idx) for r in drows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if g != w and not all(_close(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n spark  {g}\n duckdb {w}")
    return len(got)
