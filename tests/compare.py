"""Row-set comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

from revlens.sources.schemas import TABLES

ABS_TOL = 1e-6
REL_TOL = 1e-9


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= ABS_TOL + REL_TOL * max(abs(a), abs(b))
    return a == b


def _rows(records: list[tuple]) -> list[tuple]:
    def key(row):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)
    return sorted(records, key=key)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_report: int = 5) -> None:
    """Both sides hold the same multiset of rows, columns matched by name."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, oracle {len(want)}"
    g, w = _rows(got), _rows(want)
    bad = [(x, y) for x, y in zip(g, w) if not all(_same(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={x} oracle={y}" for x, y in bad[:max_report])
