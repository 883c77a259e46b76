"""Compare a Spark job with its SQL form run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value, digits: int = 9):
    """A comparable form: floats to ``digits`` significant digits, instants to naive UTC."""
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return str(value)
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False, digits: int = 9) -> bool:
    a = [norm(tuple(r), digits) for r in left]
    b = [norm(tuple(r), digits) for r in right]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    return a == b


def first_difference(left: list[tuple], right: list[tuple], digits: int = 9):
    a = sorted((norm(tuple(r), digits) for r in left), key=_key)
    b = sorted((norm(tuple(r), digits) for r in right), key=_key)
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return {"n_spark": len(a), "n_sql": len(b), "only_spark": only_a, "only_sql": only_b}
