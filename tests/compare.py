"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits + 4}g}") + 0.0
    if isinstance(value, Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (dt.datetime, dt.date, str, int, bool)):
        return value
    return value


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.sql(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    duck_rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in duck_rel.columns], (
        df.columns, duck_rel.columns)
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
