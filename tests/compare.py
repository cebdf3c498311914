"""Compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["agent_events", "segment_rules", "daily_result_rows", "session_result_rows", "connection_changes", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the Parquet tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with timestamps as UTC microseconds, independent of any time zone."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(cols).collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df: DataFrame, con, sql: str) -> int:
    """Assert that ``df`` and the SQL return the same columns and the same multiset of rows."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
