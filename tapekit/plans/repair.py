"""Repairs of the published tape, one snapshot day at a time.

The tape is a catalog table partitioned by ``as_of_date``. Every repair:

1. backs the day up into a new table (refusing to overwrite an existing one);
2. derives the day's new rows from that backup, never from the live table;
3. writes them to a new folder and points the day's partition at it (an empty
   result removes the day), so the old day stays readable until the new one is complete.

Other days are never read or written, and running a repair again gives the
same table. Keys travel as DataFrames (semi and anti joins), not as literal
lists, so a repair of many contracts stays distributed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import as_date
from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.operators.changes import select_keys
from tapekit.operators.checks import tape_duplicates
from tapekit.operators.reconcile import mismatch_keys, reconcile_tape
from tapekit.session import new_work_dir, unique_name
from tapekit.sources.warehouse import (backup_partition, drop_partition, export_csv,
                                       replace_partition)

DAY = "as_of_date"
SALE_FROM_SOURCE = (("soldto", "SOLDTO"), ("soldpool", "SOLDPOOL"), ("soldamt", "SOLDAMT"))


@dataclass(frozen=True)
class Backup:
    """Where a repair keeps its copy of the day."""

    table: str
    location: str


def default_backup(spark: SparkSession, table: str, day: dt.date | str) -> Backup:
    """A new backup table name and folder for ``table``'s ``day``."""
    name = unique_name(f"{table.replace('.', '_')}_backup_{as_date(day):%Y%m%d}")
    return Backup(name, new_work_dir(spark, name))


def backup_day(spark: SparkSession, table: str, day: dt.date | str,
               backup: Backup | None = None) -> DataFrame:
    """Copy one day of ``table`` into a new backup table; fail if it exists."""
    target = backup or default_backup(spark, table, day)
    return backup_partition(spark, table, DAY, as_date(day), target.table, target.location)


def restore_day(spark: SparkSession, table: str, day: dt.date | str, backup_table: str) -> int:
    """Put a backed-up day back into ``table`` exactly as it was; returns its rows.

    The way back when a repair failed half way or its result is rejected.
    """
    rows = spark.table(backup_table).where(F.col(DAY) == F.lit(as_date(day)))
    return replace_partition(spark, table, DAY, as_date(day), rows)


def delete_day(spark: SparkSession, table: str, day: dt.date | str) -> None:
    """Remove one snapshot day; a day that is absent changes nothing."""
    drop_partition(spark, table, DAY, as_date(day))


def _key_frame(keys: DataFrame | list[str], column: str) -> DataFrame:
    """The distinct keys as a written, broadcast-if-small frame.

    Writing them first means a key list derived from the table being repaired
    is fixed before the table changes.
    """
    if isinstance(keys, DataFrame):
        spark = keys.sparkSession
        frame = materialize(spark, keys.select(F.col(keys.columns[0]).alias(column)).distinct(), "repair-keys")
    else:
        spark = SparkSession.getActiveSession()
        frame = spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], f"{column} string")
    return broadcast_if_small(frame)[0]


def delete_keys(spark: SparkSession, table: str, day: dt.date | str, keys: DataFrame | list[str],
                key: str = "orderid", backup: Backup | None = None) -> int:
    """Remove the listed contracts from one day; returns the rows left that day."""
    saved = backup_day(spark, table, day, backup)
    kept = saved.join(_key_frame(keys, key), key, "left_anti")
    return replace_partition(spark, table, DAY, as_date(day), kept)


def dedupe_day(spark: SparkSession, table: str, day: dt.date | str,
               backup: Backup | None = None) -> int:
    """Put back exactly one row per contract for one day; returns the rows kept.

    Repeated rows of a contract-day are exact copies, so the kept row is fixed.
    """
    saved = backup_day(spark, table, day, backup)
    return replace_partition(spark, table, DAY, as_date(day), saved.distinct())


def dedupe_days(spark: SparkSession, table: str) -> list[dt.date]:
    """De-duplicate every day that repeats a contract; returns those days. Others are left alone."""
    repeated = tape_duplicates(spark.table(table)).where("extra_rows > 0").select(DAY).orderBy(DAY)
    days = [r[0] for r in repeated.collect()]
    for day in days:
        dedupe_day(spark, table, day)
    return days


def fresh_rows(day_rows: DataFrame, source: DataFrame, keys: DataFrame, key: str = "orderid",
               source_key: str = "ORDERID") -> DataFrame:
    """Day rows with the listed contracts' sale fields taken from the source.

    Unlisted rows are unchanged; a listed row takes the source's values, NULL
    included, so it reconciles afterwards.
    """
    listed = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
    src = source.join(listed, source[source_key] == listed["_key"], "left_semi").select(
        F.col(source_key).alias("_src_key"),
        *[F.col(src_col).alias(f"_src_{col}") for col, src_col in SALE_FROM_SOURCE])
    joined = day_rows.join(src, day_rows[key] == src["_src_key"], "left")
    hit = F.col("_src_key").isNotNull()
    types = dict(day_rows.dtypes)
    cols = [F.when(hit, F.col(f"_src_{c}").cast(types[c])).otherwise(F.col(c)).alias(c)
            if c in dict(SALE_FROM_SOURCE) else F.col(c) for c in day_rows.columns]
    return joined.select(*cols)


def repair_keys(spark: SparkSession, table: str, day: dt.date | str, source: DataFrame,
                keys: DataFrame, key: str = "orderid", backup: Backup | None = None) -> int:
    """Replace the listed contracts' rows of one day with fresh rows; returns rows replaced.

    Each listed row keeps its place and count; only its sale fields change.
    """
    saved = backup_day(spark, table, day, backup)
    listed = _key_frame(keys, key)
    replaced = saved.join(listed, key, "left_semi").count()
    replace_partition(spark, table, DAY, as_date(day), fresh_rows(saved, source, listed, key))
    return replaced


def reconcile_and_repair(spark: SparkSession, table: str, source: DataFrame, day: dt.date | str,
                         work_dir: str | None = None) -> DataFrame:
    """Reconcile a tape day with the source, refresh the mismatched contracts, re-check.

    Steps: the distinct mismatched keys are exported as one CSV file; the
    listed contracts are extracted from the source; the day is backed up and
    their rows replaced by fresh rows; the day is reconciled again. A rerun
    finds no keys and leaves the day as it is. Returns one status row.
    """
    base = work_dir or new_work_dir(spark, "reconcile-repair")
    day = as_date(day)
    # Written out: the keys must not be recomputed from the table once it changes.
    keys = materialize(spark, mismatch_keys(reconcile_tape(spark.table(table), source, day))
                       .select("orderid"), "mismatch-keys")
    n_keys = keys.count()
    export_csv(keys, f"{base}/mismatch_keys_csv")
    replaced = 0
    if n_keys:
        extract = materialize(spark, select_keys(source, keys, "ORDERID"), "keyed-extract")
        replaced = repair_keys(spark, table, day, extract, keys,
                               backup=Backup(unique_name("tape_backup"), f"{base}/backup"))
    remaining = reconcile_tape(spark.table(table), source, day).count()
    return spark.createDataFrame(
        [(day, n_keys, replaced, remaining)],
        "as_of_date date, mismatched_keys bigint, rows_replaced bigint, remaining_mismatches bigint")
