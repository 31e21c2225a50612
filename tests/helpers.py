"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd

from eventlens.sources.tables import LOG_TABLES


def _value(x):
    if x is None or x is pd.NA:
        return None
    if isinstance(x, float) and pd.isna(x):
        return None
    if x is pd.NaT:
        return None
    if isinstance(x, pd.Timestamp):
        return int(x.value // 1000)
    if isinstance(x, dt.datetime):
        return int(pd.Timestamp(x).value // 1000)
    if isinstance(x, dt.date):
        return int(pd.Timestamp(x).value // 1000)
    if hasattr(x, "item"):
        return x.item()
    return x


def rows_of(pdf: pd.DataFrame, columns=None) -> list[tuple]:
    """Rows as sorted tuples of plain values; timestamps and dates as epoch microseconds."""
    cols = list(columns or pdf.columns)
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False):
        out.append(tuple(_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, columns=None) -> list[tuple]:
    return rows_of(df.toPandas(), columns)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pdf = con.sql(sql).df()
    return list(pdf.columns), rows_of(pdf)
