"""Result comparison for tests: order-free, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def canon(v):
    """A hashable, comparable form of a result value."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return repr(row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    if a == e:
        return
    missing = [r for r in e if r not in set(a)][:5]
    extra = [r for r in a if r not in set(e)][:5]
    raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\nmissing: {missing}\nextra: {extra}")
