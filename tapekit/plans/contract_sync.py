"""A warehouse copy of the contracts that scheduled runs keep current.

Each run takes the contracts that changed since the mark of the run before,
adds them to the copy as one batch (see :mod:`tapekit.sources.batches`) and
only then stores its log entry, which holds the next mark. A run that fails in
between leaves no entry. Repeated, it starts from the old mark and replaces its
own batch, so nothing is lost or counted twice. The mark's own time is read
again at every run, because contracts that share it may appear later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import as_timestamp, ts_literal
from tapekit.operators.changes import with_change_time
from tapekit.session import new_work_dir, unique_name
from tapekit.sources.batches import add_batch, create_batches, merge_batches, newest_rows, read_batches
from tapekit.sources.dataset import read_table
from tapekit.sources.warehouse import written_folders

KEY, CHANGED, _RUN = "ORDERID", "CDC_FIELD", "SYNCED_AT"
LOG_SCHEMA = ("run_ts timestamp, mark_before timestamp, extracted_rows bigint, new_contracts bigint, "
              "mark_after timestamp, copy_rows bigint")


def create_copy(spark: SparkSession, table: str, source: DataFrame, location: str) -> None:
    """Create an empty copy with all columns of ``source``."""
    create_batches(spark, table, f"{source.schema.toDDL()}, {CHANGED} timestamp, {_RUN} timestamp", location)


def read_copy(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of each contract in the copy, with its change time."""
    return newest_rows(read_batches(spark, table), [KEY], [CHANGED, _RUN]).drop(_RUN)


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """One row per completed run."""
    runs = written_folders(spark, log)
    return spark.read.schema(LOG_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], LOG_SCHEMA)


def _last_run(spark: SparkSession, log: str, run: dt.datetime) -> Row | None:
    return read_log(spark, log).where(F.col("run_ts") < ts_literal(run)).orderBy(F.desc("run_ts")).first()


def _session_time(value: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp, which is in local time, as an absolute one."""
    return value and value.astimezone(dt.timezone.utc)


def sync_contracts(spark: SparkSession, source: DataFrame, table: str, log: str, run_ts: dt.datetime | str) -> None:
    """Bring the copy up to ``run_ts`` and log the run; run times must rise from run to run."""
    run = as_timestamp(run_ts)
    last, at = _last_run(spark, log, run), ts_literal(run)
    mark, copied = (_session_time(last.mark_after), last.copy_rows) if last else (None, 0)
    merge_batches(spark, table, lambda rows: newest_rows(rows.where(F.col(_RUN) < at), [KEY], [CHANGED, _RUN]))
    changed = with_change_time(source).where(F.col(CHANGED) <= at)
    if mark:
        changed = changed.where(F.col(CHANGED) >= ts_literal(mark))
    known = read_batches(spark, table).where(F.col(_RUN) < at).select(F.col(KEY).alias("_known")).distinct()
    marked = changed.join(known, F.col(KEY) == F.col("_known"), "left")
    seen = Observation(unique_name("sync"))
    observed = marked.observe(seen, F.max(CHANGED).alias("mark"), F.count_if(F.col("_known").isNull()).alias("new"))
    extracted = add_batch(spark, table, observed.drop("_known").withColumn(_RUN, at), f"{run:%Y%m%dT%H%M%S}")
    found = seen.get
    entry = (run, mark, extracted, found["new"] or 0, _session_time(found["mark"]) or mark, copied + (found["new"] or 0))
    spark.createDataFrame([entry], LOG_SCHEMA).write.mode("overwrite").parquet(f"{log.rstrip('/')}/{run:%Y%m%dT%H%M%S}")


def weekday_runs(first: dt.date, last: dt.date, hour: int = 13) -> list[dt.datetime]:
    """The run times, in UTC, of a schedule from Monday to Friday."""
    days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    return [dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc) for d in days if d.weekday() < 5]


def contract_sync_job(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 9, 7),
                      last: dt.date = dt.date(2026, 10, 12)) -> DataFrame:
    """Run the schedule from ``first`` to ``last`` on a new copy of the contracts and return its log."""
    source, table = read_table(spark, root, "contract_source"), unique_name("contract_copy")
    folder = new_work_dir(spark, table)
    create_copy(spark, table, source, f"{folder}/copy")
    for run in weekday_runs(first, last):
        sync_contracts(spark, source, table, f"{folder}/log", run)
    return read_log(spark, f"{folder}/log")


# Equivalent SQL (DuckDB dialect, tables as views under their names): what each run must have seen.

CONTRACT_SYNC_SQL = """
  WITH changed AS (
    SELECT ORDERID, GREATEST(COALESCE(NIGHTLYUPDATE, TIMESTAMPTZ '2001-01-01 00:00:00+00'),
                             COALESCE(CREATIONDATE, TIMESTAMPTZ '2001-01-01 00:00:00+00')) AS changed_at
    FROM contract_source),
  runs AS (
    SELECT d + INTERVAL 13 HOUR AS run_ts
    FROM generate_series(TIMESTAMPTZ '2026-09-07 00:00:00+00', TIMESTAMPTZ '2026-10-12 00:00:00+00', INTERVAL 1 DAY) g(d)
    WHERE isodow(d) < 6),
  marks AS (
    SELECT run_ts, MAX(changed_at) AS mark_after, COUNT(changed_at) AS copy_rows
    FROM runs LEFT JOIN changed ON changed_at <= run_ts GROUP BY run_ts),
  steps AS (
    SELECT *, LAG(mark_after) OVER (ORDER BY run_ts) AS mark_before,
      copy_rows - COALESCE(LAG(copy_rows) OVER (ORDER BY run_ts), 0) AS new_contracts
    FROM marks)
  SELECT run_ts, mark_before,
    (SELECT COUNT(*) FROM changed WHERE changed_at <= run_ts AND (mark_before IS NULL OR changed_at >= mark_before)) AS extracted_rows,
    new_contracts, mark_after, copy_rows
  FROM steps"""
