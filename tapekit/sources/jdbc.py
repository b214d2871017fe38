"""Operational databases read over JDBC.

Three read shapes: a whole table, a query run at the source, and a table read
in parallel ranges of a numeric, date or timestamp column. Connection details
are always passed in; nothing here names a host or a credential.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """URL, driver class and any further JDBC options (user, password, ...)."""

    url: str
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.options}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def _reader(spark: SparkSession, conn: JdbcConnection, fetch_size: int | None,
            init_sql: str | None):
    reader = spark.read.format("jdbc").options(**conn.reader_options())
    if fetch_size:
        reader = reader.option("fetchsize", str(fetch_size))
    if init_sql:
        reader = reader.option("sessionInitStatement", init_sql)
    return reader


def read_table(spark: SparkSession, conn: JdbcConnection, table: str,
               fetch_size: int | None = None) -> DataFrame:
    """Read a whole remote table. Later filters and projections are pushed to it."""
    return _reader(spark, conn, fetch_size, None).option("dbtable", table).load()


def read_query(spark: SparkSession, conn: JdbcConnection, sql: str,
               fetch_size: int | None = None) -> DataFrame:
    """Run ``sql`` at the source and return its rows (one partition)."""
    return _reader(spark, conn, fetch_size, None).option("query", sql).load()


def read_partitioned(spark: SparkSession, conn: JdbcConnection, table: str, column: str,
                     lower: str | int | datetime, upper: str | int | datetime,
                     num_partitions: int, fetch_size: int | None = None,
                     init_sql: str | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``.

    The bounds only set the stride: the first range also takes values below
    ``lower`` and NULLs, the last one values above ``upper``, so every row is
    read exactly once. ``table`` may be a parenthesised subquery with an alias,
    since the ``query`` option cannot be combined with ranges.
    """
    return (_reader(spark, conn, fetch_size, init_sql)
            .option("dbtable", table)
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
            .load())


def write_table(df: DataFrame, conn: JdbcConnection, table: str, mode: str = "append",
                truncate: bool = False, batch_size: int | None = None) -> None:
    """Write rows to a remote table; ``truncate`` empties it without dropping it."""
    writer = df.write.format("jdbc").options(**conn.reader_options()).option("dbtable", table)
    if truncate:
        writer = writer.option("truncate", "true")
    if batch_size:
        writer = writer.option("batchsize", str(batch_size))
    writer.mode(mode).save()
