"""Helpers for comparing a job's result with an independent SQL statement.

Used by the test suite: the tables of a folder are registered as DuckDB
views under their own names, the statement is run there, and both results
are compared as multisets of rows after normalising numbers and times.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, root: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return str(v)


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row, digits: int):
    return tuple("" if v is None else (f"{v:.{digits}f}" if isinstance(v, float) else str(v))
                 for v in row)


def assert_same_rows(df: DataFrame, sql: str, root: str, tables: list[str],
                     digits: int = 9, rel: float = 1e-9, abs_: float = 1e-6) -> int:
    """Assert the job and the statement return the same rows; returns the row count.

    Numbers compare with a small tolerance, since the two engines may sum
    floating-point values in different orders.
    """
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root, tables)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in srows), key=lambda r: _sort_key(r, 3))
    b = sorted((tuple(_norm(v, digits) for v in r) for r in drows), key=lambda r: _sort_key(r, 3))
    assert len(a) == len(b), f"row counts differ: job {len(a)}, SQL {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    if bad:
        ca, cb = normalized(srows, 6), normalized(drows, 6)
        raise AssertionError(f"{len(bad)} rows differ; first: job {bad[0][0]} sql {bad[0][1]}; "
                             f"{sum((ca - cb).values())} differ at 6 digits")
    return len(a)
