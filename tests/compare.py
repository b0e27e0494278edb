"""Bag comparison of a Spark DataFrame with a DuckDB query over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDED_TABLES = [
    "race_calendar",
    "stored_schedule",
    "session_results",
    "session_weather",
    "session_laps",
    "car_telemetry",
    "car_positions",
    "race_control",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_bag(df, tables_dir: str, sql: str, columns: list[str] | None = None):
    con = duck(tables_dir)
    try:
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        expected = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    finally:
        con.close()
    if columns is not None:
        assert df.columns == columns
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
