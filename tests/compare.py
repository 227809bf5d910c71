"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df: DataFrame, duck_rows: list[tuple], columns: list[str] | None = None):
    got = df.collect()
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    a, b = normalised(got), normalised(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b, strict=True):
        assert x == y, f"{x} != {y}"


def assert_same_ordered(df: DataFrame, duck_rows: list[tuple]):
    a = [tuple(_norm(v) for v in r) for r in df.collect()]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert a == b
