"""Loading the warehouse: staged preloads, the published tape and mirrored
source tables.

Loads overwrite the day (or the table) they own instead of appending blindly,
so a rerun after a failed readiness check changes nothing. Row counts come
from the writes themselves (observed metrics), so inputs are read once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import as_date, previous_day
from tapekit.functions.joins import materialize
from tapekit.functions.schema import lowercase_columns
from tapekit.operators.build import build_tape_day
from tapekit.operators.checks import readiness
from tapekit.operators.mirror import CREATION_RANGES
from tapekit.policy import TAPE_REPORT_COLUMNS
from tapekit.session import new_work_dir, unique_name, work_root
from tapekit.sources.dataset import read_table, read_tables
from tapekit.sources.source import ParquetSource
from tapekit.sources.warehouse import (append_rows, create_table, create_table_from, ensure_table,
                                       insert_by_name, replace_partition, replace_table)

log = logging.getLogger(__name__)

MONEY_SUM = "decimal(28,2)"
# What a report on a built day shows: keys, the fields taken from other systems, and the risk inputs.
BUILD_REPORT_COLUMNS = ("as_of_date", "orderid", "contracthostid", "accountid", "account_name", "soldto", "soldpool",
                        "soldamt", "original", "balance", "preloads", "spv", "pcpddays", "empstatus", "bankrupttype",
                        "status", "modification_flg", "contractversion")


def publish_if(spark: SparkSession, guard: DataFrame, rows: DataFrame, table: str) -> bool:
    """Insert ``rows`` into ``table`` (by column name) only if ``guard`` has a row.

    ``isEmpty`` stops at the first row found. Returns whether rows were inserted.
    """
    if guard.isEmpty():
        return False
    insert_by_name(spark, rows, table)
    return True


def stage_preloads(spark: SparkSession, preloads: DataFrame, table: str,
                   imp_date: dt.date | str) -> tuple[int, object]:
    """Make one import date's preload rows the content of that date in ``table``.

    Repeated rows are kept as the source has them. Returns (rows, amount).
    """
    day = as_date(imp_date)
    rows = preloads.where(F.col("imp_date") == F.lit(day))
    written = replace_partition(spark, table, "imp_date", day, rows)
    amount = (spark.table(table).where(F.col("imp_date") == F.lit(day))
              .agg(F.coalesce(F.sum("preloads"), F.lit(0)).cast(MONEY_SUM)).first()[0])
    return written, amount


def load_day(spark: SparkSession, preloads: DataFrame, tape_rows: DataFrame, preload_table: str,
             tape_table: str, run_date: dt.date | str) -> DataFrame:
    """The daily run: stage preloads, publish yesterday's tape if any arrived, check readiness.

    ``tape_rows`` are the candidate rows of the snapshot day (the day before
    ``run_date``); exact copies are written once. They must not read
    ``tape_table`` itself. Returns one status row.
    """
    run = as_date(run_date)
    as_of = previous_day(run)
    preload_rows, amount = stage_preloads(spark, preloads, preload_table, run)
    published = preload_rows > 0
    tape_written = 0
    if published:
        candidates = tape_rows.where(F.col("as_of_date") == F.lit(as_of)).dropDuplicates()
        tape_written = replace_partition(spark, tape_table, "as_of_date", as_of, candidates)
    ready = readiness(spark.table(tape_table), run).first().ready
    return spark.createDataFrame(
        [(run, as_of, preload_rows, amount, published, tape_written, ready)],
        "run_date date, as_of_date date, preload_rows bigint, preload_amount decimal(28,2), "
        "published boolean, tape_rows bigint, ready boolean")


def publish_built_day(spark: SparkSession, table: str, source: DataFrame, accounts: DataFrame, preloads: DataFrame,
                      mods: DataFrame, tape: DataFrame, run_date: dt.date | str) -> int:
    """Build the day before ``run_date`` and make it that day's content in ``table``; returns its rows.

    Nothing is built, and the day stays as it is, while the run date's
    preloads have not arrived. The built rows are written before the day is
    replaced, so ``tape`` may be ``table`` itself.
    """
    if preloads.where(F.col("imp_date") == F.lit(as_date(run_date))).isEmpty():
        return 0
    rows = materialize(spark, build_tape_day(source, accounts, preloads, mods, tape, run_date), "built-day")
    return replace_partition(spark, table, "as_of_date", previous_day(run_date), rows)


def append_load(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Append rows to a table by column name; returns the rows written."""
    return append_rows(spark, rows, table)


def truncate_load(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Replace every row of ``table`` with ``rows``, keeping its definition."""
    return replace_table(spark, rows, table)


def refresh_mirror(spark: SparkSession, rows: DataFrame, table: str, location: str) -> int:
    """Mirror a source table: lower-case names, then replace the target's rows.

    The target is created on first use with the mirrored schema; later runs
    empty and refill it, keeping that definition. Returns the rows written.
    """
    mirrored = lowercase_columns(rows)
    ensure_table(spark, table, mirrored.schema, location)
    return replace_table(spark, mirrored, table)


# Jobs over a data-set folder -------------------------------------------------

def _tape_report(df: DataFrame) -> DataFrame:
    return df.select(*TAPE_REPORT_COLUMNS)


def tape_build_job(spark: SparkSession, root: str, run_date: dt.date | str = "2026-10-09") -> DataFrame:
    """Build yesterday's tape from the systems that own its fields and publish it in a new tape table."""
    source, accounts, preloads, mods, tape = read_tables(
        spark, root, "contract_source", "loan_accounts", "payment_preloads", "contract_mods", "loan_tape")
    table = unique_name("built_tape")
    create_table(spark, table, tape.schema, new_work_dir(spark, table), partition_by=("as_of_date",))
    rows = publish_built_day(spark, table, source, accounts, preloads, mods, tape, run_date)
    log.info("built %d tape rows in %s", rows, table)
    return spark.table(table).select(*BUILD_REPORT_COLUMNS)


def guarded_insert_job(spark: SparkSession, root: str, guard_day: dt.date | str = "2026-10-09",
                       tape_day: dt.date | str = "2026-10-08") -> DataFrame:
    """Insert a tape day into a new published tape only if that run day's preloads arrived."""
    tape = read_table(spark, root, "loan_tape")
    table = unique_name("published_tape")
    create_table(spark, table, tape.schema, new_work_dir(spark, table), partition_by=("as_of_date",))
    guard = read_table(spark, root, "payment_preloads").where(F.col("imp_date") == F.lit(as_date(guard_day)))
    inserted = publish_if(spark, guard, tape.where(F.col("as_of_date") == F.lit(as_date(tape_day))), table)
    log.info("tape day %s %s into %s", tape_day, "inserted" if inserted else "not inserted (no preloads)", table)
    return _tape_report(spark.table(table))


def append_load_job(spark: SparkSession, root: str, imp_date: dt.date | str = "2026-09-16") -> DataFrame:
    """Append one import date's preloads to a new staging table; report rows written."""
    preloads = read_table(spark, root, "payment_preloads")
    table = unique_name("staged_preloads")
    create_table(spark, table, preloads.schema, new_work_dir(spark, table))
    day = as_date(imp_date)
    written = append_load(spark, preloads.where(F.col("imp_date") == F.lit(day)), table)
    return spark.createDataFrame([(day, written)], "imp_date date, rows_written bigint")


def snapshot_backup_job(spark: SparkSession, root: str, as_of_date: dt.date | str = "2026-09-15") -> DataFrame:
    """Copy one tape day into a new backup table (refused if it exists) and read it back."""
    day = as_date(as_of_date)
    name = unique_name(f"tape_backup_{day:%Y%m%d}")
    rows = read_table(spark, root, "loan_tape").where(F.col("as_of_date") == F.lit(day))
    create_table_from(rows, name, new_work_dir(spark, name))
    return _tape_report(spark.table(name))


def contract_table_refresh_job(spark: SparkSession, root: str, table: str = "contract_source_mirror",
                               location: str | None = None) -> DataFrame:
    """Mirror the contract table into the warehouse (a database source is read in creation-time ranges)."""
    rows = ParquetSource(spark, root).partitioned("contract_source", *CREATION_RANGES)
    written = refresh_mirror(spark, rows, table, location or f"{work_root(spark)}/tapekit/warehouse/{table}")
    log.info("mirrored %d contract rows into %s", written, table)
    return spark.table(table)


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

_REPORT = ("as_of_date, orderid, contracthostid, accountid, account_name, soldto, soldpool, soldamt, "
           "original, balance, spv, pcpddays, empstatus, bankrupttype, status, contractversion")

GUARDED_INSERT_SQL = f"""
  SELECT {_REPORT} FROM loan_tape
  WHERE as_of_date = DATE '2026-10-08'
    AND EXISTS (SELECT 1 FROM payment_preloads WHERE imp_date = DATE '2026-10-09')"""

APPEND_LOAD_SQL = """
  SELECT DATE '2026-09-16' AS imp_date, CAST(COUNT(*) AS BIGINT) AS rows_written
  FROM payment_preloads WHERE imp_date = DATE '2026-09-16'"""

SNAPSHOT_BACKUP_SQL = f"SELECT {_REPORT} FROM loan_tape WHERE as_of_date = DATE '2026-09-15'"
