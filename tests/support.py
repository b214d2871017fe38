"""Helpers for comparing a Spark result with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

from tapekit.sources.dataset import DATASET_TABLES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every data-set table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DATASET_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False))


def spark_rows(df) -> tuple[list[str], Counter]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the Spark frame and the SQL result hold the same multiset of rows."""
    columns, got = spark_rows(df)
    expected_pdf = con.execute(sql).df()
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    want = rows_of(expected_pdf, columns)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: missing {missing}, extra {extra}")
    return sum(got.values())


def rows_like(spark, like, values: list[dict]):
    """Made-up rows with the columns of ``like``; columns that the values leave out are NULL."""
    types, names = dict(like.dtypes), list(values[0])
    frame = spark.createDataFrame([tuple(v[n] for n in names) for v in values], ", ".join(f"{n} {types[n]}" for n in names))
    return frame.selectExpr(*[f"`{c}`" if c in names else f"CAST(NULL AS {types[c]}) AS `{c}`" for c in like.columns])
