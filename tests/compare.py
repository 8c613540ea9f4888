"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, Row


def canon(v):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((canon(tuple(r)) for r in df.collect()), key=lambda r: json.dumps(r, default=str))


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((canon(tuple(r)) for r in con.execute(sql).fetchall()), key=lambda r: json.dumps(r, default=str))


def assert_same(df: DataFrame, con, sql: str) -> None:
    got, want = rows_of(df), duck_rows(con, sql)
    if got == want:
        return
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    raise AssertionError(f"{len(got)} rows, expected {len(want)}; missing {missing}; unexpected {extra}")
