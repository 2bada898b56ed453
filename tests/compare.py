"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pandas as pd

FEED_TABLES = ["flight_snapshots", "weather_snapshots", "board_payloads", "weather_payloads", "weather_forecasts",
               "landing_files"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_value(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_value(x) for x in v.tolist())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same multiset of rows, columns taken in order; floats to 9 decimals."""
    got = spark_df.toPandas()
    assert len(got.columns) == len(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\n got      {x}\n expected {y}"
