"""Result comparison for tests: Spark results against plain SQL run by DuckDB
over the same Parquet tables, order-insensitive and tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6, dict_as_struct: bool = False):
    """A comparable form of one result value.  Spark returns structs as rows
    and maps as dicts; DuckDB returns structs as dicts (``dict_as_struct``)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == int(value) and abs(value) < 2**53:
            return float(int(value))
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits, dict_as_struct) for v in value)
    if isinstance(value, dict):
        if dict_as_struct:
            return tuple(norm(v, digits, dict_as_struct) for v in value.values())
        return tuple(sorted((norm(k, digits), norm(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(norm(v, digits) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(norm(v, digits, dict_as_struct=True) for v in row)
            for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], allow_empty: bool = False):
    if not allow_empty:
        assert spark_rows, "empty result"
    left, right = Counter(spark_rows), Counter(duck_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck_rows)} rows; "
                             f"only in Spark: {only_left}; only in SQL: {only_right}")
