"""Helpers to compare Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("opensky_flights", "ectrl_flights", "region_prefixes", "aircraft_types", "lockdown_periods", "fleet_flights",
          "fleet_filings", "aircraft_body_classes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row: tuple):
    return tuple((v is None, "" if v is None else (str(v) if isinstance(v, (dt.date, dt.datetime)) else v)) for v in row)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_value(v) for v in row) for row in cur.fetchall()]


def spark_rows(spark_df) -> list[tuple]:
    """Rows as Python values through Arrow: integers stay integers even beside NULLs."""
    table = spark_df.toArrow()
    return [tuple(_value(v) for v in row.values()) for row in table.to_pylist()]


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], ordered: bool = False) -> None:
    names, want = expected
    assert spark_df.columns == names, (spark_df.columns, names)
    got = spark_rows(spark_df)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
