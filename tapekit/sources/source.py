"""Operational sources behind one interface: Parquet files or a JDBC database.

A source answers three kinds of read: a whole table, a query run at the
source, and a table read in parallel ranges of a column. Jobs take a source
object, so the same job mirrors a database table or a file export of it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapekit.sources import jdbc
from tapekit.sources.dataset import DATASET_TABLES, read_table


def range_predicates(column: str, lower: str | int | dt.datetime, upper: str | int | dt.datetime,
                     num_partitions: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``num_partitions`` ranges.

    The bounds only set the stride: the first clause also takes values below
    ``lower`` and NULLs, the last one values at or above the last step, so
    every row satisfies exactly one clause. Works for numbers and timestamps
    (given as ``datetime`` or ISO text, treated as UTC).
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    is_time = isinstance(lower, (dt.datetime, str))
    if is_time:
        lo = _as_utc(lower).timestamp()
        hi = _as_utc(upper).timestamp()
    else:
        lo, hi = float(lower), float(upper)
    if hi <= lo:
        raise ValueError("upper bound must be above lower bound")
    step = (hi - lo) / num_partitions

    def literal(x: float) -> str:
        if is_time:
            text = dt.datetime.fromtimestamp(x, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
            return f"TIMESTAMP '{text}+00:00'"
        return repr(int(x)) if float(x).is_integer() else repr(x)

    bounds = [lo + i * step for i in range(1, num_partitions)]
    clauses = []
    for i in range(num_partitions):
        parts = []
        if i > 0:
            parts.append(f"{column} >= {literal(bounds[i - 1])}")
        if i < num_partitions - 1:
            parts.append(f"{column} < {literal(bounds[i])}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if i == 0:
            clause = f"({clause} OR {column} IS NULL)"
        clauses.append(clause)
    return clauses


def _as_utc(value: str | dt.datetime) -> dt.datetime:
    v = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


@dataclass
class ParquetSource:
    """A source whose tables are Parquet folders under ``root``.

    Queries run in Spark SQL; tables are named as ``{table}`` placeholders,
    which Spark binds to the table's DataFrame under a private view name (no
    session view is created or replaced). A partitioned read needs no ranges:
    Spark already splits Parquet files across tasks, so the whole table is
    read once in parallel.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def query(self, sql: str, tables: tuple[str, ...] = DATASET_TABLES) -> DataFrame:
        frames = {name: self.table(name) for name in tables if "{" + name + "}" in sql}
        return self.spark.sql(sql, **frames)

    def partitioned(self, table: str, column: str, lower, upper, num_partitions: int) -> DataFrame:
        df = self.table(table)
        if column not in df.columns:
            raise ValueError(f"{table} has no column {column}")
        return df


@dataclass
class JdbcSource:
    """A source reached over JDBC; reads run in the database."""

    spark: SparkSession
    connection: jdbc.JdbcConnection
    fetch_size: int | None = None
    init_sql: str | None = None

    def table(self, name: str) -> DataFrame:
        return jdbc.read_table(self.spark, self.connection, name, self.fetch_size)

    def query(self, sql: str, tables: tuple[str, ...] = DATASET_TABLES) -> DataFrame:
        text = sql
        for name in tables:
            text = text.replace("{" + name + "}", name)
        return jdbc.read_query(self.spark, self.connection, text, self.fetch_size)

    def partitioned(self, table: str, column: str, lower, upper, num_partitions: int) -> DataFrame:
        return jdbc.read_partitioned(self.spark, self.connection, table, column, lower, upper,
                                     num_partitions, self.fetch_size, self.init_sql)
