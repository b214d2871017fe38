"""Exports and one-off extracts for people and other systems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapekit.operators.changes import select_keys
from tapekit.operators.reconcile import DEFAULT_RUN_DATE, yesterdays_differences
from tapekit.session import new_work_dir
from tapekit.sources.dataset import read_table
from tapekit.sources.warehouse import export_csv, read_csv_text


def mismatched_orderids(spark: SparkSession, root: str,
                        run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct orderids whose sale fields differ between yesterday's tape and the source."""
    return yesterdays_differences(spark, root, run_date).select("orderid").distinct()


def csv_export_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the mismatched orderids as one CSV file with a header; read it back as text."""
    target = path or new_work_dir(spark, "mismatch-keys-csv")
    export_csv(mismatched_orderids(spark, root), target)
    return read_csv_text(spark, target)


def keyed_extract_job(spark: SparkSession, root: str, column: str = "CONTRACTID") -> DataFrame:
    """Source rows of the mismatched contracts, matched on ``column`` (a semi join)."""
    return select_keys(read_table(spark, root, "contract_source"), mismatched_orderids(spark, root), column)


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

_MISMATCHED = """
  SELECT DISTINCT t.orderid FROM loan_tape t JOIN contract_source s ON t.orderid = s.ORDERID
  WHERE t.as_of_date = DATE '2026-10-08'
    AND (t.soldto <> s.SOLDTO OR t.soldamt <> s.SOLDAMT OR t.soldpool <> s.SOLDPOOL)"""

CSV_EXPORT_SQL = _MISMATCHED
KEYED_EXTRACT_SQL = f"SELECT * FROM contract_source WHERE CONTRACTID IN ({_MISMATCHED})"
