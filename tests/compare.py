"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("spaces", "cell_rows", "text_lines", "run_requests", "slab_members")


def norm(value):
    """A hashable, engine-neutral form of a value (decimals to 9 places, floats to 6)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return value.quantize(Decimal("1e-9"))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, list, list]:
    a, b = Counter(left), Counter(right)
    return a == b, list((a - b).elements())[:5], list((b - a).elements())[:5]
