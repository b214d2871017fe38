"""Reading operational sources and shaping them for the warehouse.

These jobs pull contract and preload data from a source (JDBC database or
Parquet export), fold and patch column names and types the way the warehouse
stores them, and filter by launch type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.schema import cast_by_spec, lowercase_columns, narrow_numerics
from tapekit.sources.source import ParquetSource

# Launch types whose contracts the warehouse does not mirror.
EXCLUDED_LAUNCH_TYPES = ("X", "U", "V", "T")
# Fields the change connector patches to double precision.
CONTRACT_CAST_SPEC = "SOLDAMT:float64,ORIGINAL:float64,BALANCE:float64,INTRATE:float64,FEESPDCNT:float64"
# Sale fields of every contract, as a query run at the source ({table} names a source table).
CONTRACT_SALE_QUERY = "SELECT ORDERID, SOLDTO, SOLDAMT, SOLDDATE, SOLDPOOL FROM {contract_source}"
# Range split of the contract table by creation time.
CREATION_RANGES = ("CREATIONDATE", dt.datetime(2005, 1, 1), dt.datetime(2026, 1, 1), 50)


def drop_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Rows whose ``column`` is not in ``values``; NULLs are dropped too (SQL NOT IN)."""
    return df.where(~F.col(column).isin(*values))


def keep_values(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """Rows whose ``column`` is in ``values`` (a pushed-down IN filter)."""
    return df.where(F.col(column).isin(*values))


# Jobs over a data-set folder -------------------------------------------------

def source_table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole preload staging table as the source holds it."""
    return ParquetSource(spark, root).table("payment_preloads")


def source_query_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The contracts' sale fields, projected at the source."""
    return ParquetSource(spark, root).query(CONTRACT_SALE_QUERY)


def source_partitioned_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The contract table read in parallel (a database source in ranges of its creation time)."""
    return ParquetSource(spark, root).partitioned("contract_source", *CREATION_RANGES)


def lowercase_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The contract table with lower-case column names."""
    return lowercase_columns(ParquetSource(spark, root).table("contract_source"))


def cast_by_spec_job(spark: SparkSession, root: str, spec: str = CONTRACT_CAST_SPEC) -> DataFrame:
    """The contract table with the connector's cast list applied."""
    return cast_by_spec(ParquetSource(spark, root).table("contract_source"), spec)


def best_fit_numerics_job(spark: SparkSession, root: str) -> DataFrame:
    """The contract table with exact numerics narrowed to primitive types."""
    return narrow_numerics(ParquetSource(spark, root).table("contract_source"))


def not_in_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose launch type is known and not excluded."""
    return drop_values(ParquetSource(spark, root).table("contract_source"), "LAUNCH_TYPE",
                       EXCLUDED_LAUNCH_TYPES)


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

SOURCE_TABLE_SCAN_SQL = "SELECT * FROM payment_preloads"
SOURCE_QUERY_SCAN_SQL = "SELECT ORDERID, SOLDTO, SOLDAMT, SOLDDATE, SOLDPOOL FROM contract_source"
SOURCE_PARTITIONED_SCAN_SQL = "SELECT * FROM contract_source"
NOT_IN_FILTER_SQL = "SELECT * FROM contract_source WHERE LAUNCH_TYPE NOT IN ('X', 'U', 'V', 'T')"
LOWERCASE_COLUMNS_SQL = """
  SELECT ORDERID AS orderid, CONTRACTID AS contractid, CONTRACTHOSTID AS contracthostid,
    LAUNCH_TYPE AS launch_type, SOLDTO AS soldto, SOLDAMT AS soldamt, SOLDDATE AS solddate,
    SOLDPOOL AS soldpool, CREATIONDATE AS creationdate, NIGHTLYUPDATE AS nightlyupdate,
    CONTRACTVERSION AS contractversion, INTRATE AS intrate, INVAMT AS invamt, ORDERNETAMT AS ordernetamt,
    NETPRINCIPAL AS netprincipal, ORIGINAL AS original, BALANCE AS balance, CREDITED AS credited,
    ADJUSTED AS adjusted, PCPDAMT AS pcpdamt, FEESBALANCE AS feesbalance, APPLIED AS applied,
    FEESPDDAYS AS feespddays, FEESPDCNT AS feespdcnt, ORDER_TOTAL AS order_total,
    ORDER_SHIPPED AS order_shipped, ORDER_UNSHIPPED AS order_unshipped, ORDER_CANCELLED AS order_cancelled,
    CONTRACTUAL_CO_BAL AS contractual_co_bal, COLLSOLDAMT AS collsoldamt
  FROM contract_source"""
CAST_BY_SPEC_SQL = """
  SELECT * REPLACE (CAST(SOLDAMT AS DOUBLE) AS SOLDAMT, CAST(ORIGINAL AS DOUBLE) AS ORIGINAL,
    CAST(BALANCE AS DOUBLE) AS BALANCE, CAST(INTRATE AS DOUBLE) AS INTRATE,
    CAST(FEESPDCNT AS DOUBLE) AS FEESPDCNT)
  FROM contract_source"""
BEST_FIT_NUMERICS_SQL = """
  SELECT * REPLACE (CAST(SOLDAMT AS DOUBLE) AS SOLDAMT, CAST(CONTRACTVERSION AS SMALLINT) AS CONTRACTVERSION,
    CAST(INTRATE AS DOUBLE) AS INTRATE, CAST(INVAMT AS DOUBLE) AS INVAMT,
    CAST(ORDERNETAMT AS DOUBLE) AS ORDERNETAMT, CAST(NETPRINCIPAL AS DOUBLE) AS NETPRINCIPAL,
    CAST(ORIGINAL AS DOUBLE) AS ORIGINAL, CAST(BALANCE AS DOUBLE) AS BALANCE,
    CAST(CREDITED AS DOUBLE) AS CREDITED, CAST(ADJUSTED AS DOUBLE) AS ADJUSTED,
    CAST(PCPDAMT AS DOUBLE) AS PCPDAMT, CAST(FEESBALANCE AS DOUBLE) AS FEESBALANCE,
    CAST(APPLIED AS DOUBLE) AS APPLIED, CAST(FEESPDDAYS AS INTEGER) AS FEESPDDAYS,
    CAST(FEESPDCNT AS INTEGER) AS FEESPDCNT, CAST(ORDER_TOTAL AS DOUBLE) AS ORDER_TOTAL,
    CAST(ORDER_SHIPPED AS DOUBLE) AS ORDER_SHIPPED, CAST(ORDER_UNSHIPPED AS DOUBLE) AS ORDER_UNSHIPPED,
    CAST(ORDER_CANCELLED AS DOUBLE) AS ORDER_CANCELLED, CAST(CONTRACTUAL_CO_BAL AS DOUBLE) AS CONTRACTUAL_CO_BAL)
  FROM contract_source"""
