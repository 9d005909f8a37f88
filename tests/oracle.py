"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
import re

import duckdb

_TABLE = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", re.IGNORECASE)


def duck_rows(sql: str, root: str):
    """Run SQL over ``<root>/<table>.parquet`` views; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(set(_TABLE.findall(sql))):
        if not os.path.exists(f"{root}/{name}.parquet"):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, root: str, ordered: bool = False, columns: list[str] | None = None):
    """The Spark frame and the SQL give the same columns and rows."""
    cols, expected = duck_rows(sql, root)
    if columns is not None:
        df = df.select(*columns)
    assert df.columns == cols, (df.columns, cols)
    expected = [tuple(canon(x) for x in r) for r in expected]
    actual = spark_rows(df)
    if not ordered:
        expected = sorted(expected, key=_sort_key)
        actual = sorted(actual, key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
