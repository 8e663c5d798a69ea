"""Compare a Spark DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value), digits)
    return value


def normalize_rows(rows, columns: list[str], digits: int) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def diff(spark_df, con, sql: str, columns: list[str] | None = None, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, as multisets."""
    columns = columns or spark_df.columns
    left = normalize_rows(spark_rows(spark_df), columns, digits)
    right = normalize_rows(duck_rows(con, sql), columns, digits)
    return left - right, right - left


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, digits: int = 6) -> None:
    only_spark, only_duck = diff(spark_df, con, sql, columns, digits)
    if only_spark or only_duck:
        raise AssertionError(
            f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
            f"e.g. Spark {list(only_spark)[:3]} DuckDB {list(only_duck)[:3]}")
