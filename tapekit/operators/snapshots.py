"""Read-only views of the daily tape: one day, the latest row per contract,
month ends, row validation and day-to-day differences.

Repeated (as_of_date, orderid) rows on the tape are exact copies, so keeping
"one copy" never has to choose between different values. Day lists (the set
of snapshot days) are bounded by the calendar; where one is needed, it is
computed as a small aggregate and used as a filter on the partition column,
so Spark prunes the tape's day folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.columns import as_date, previous_day
from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.policy import TAPE_REPORT_COLUMNS
from tapekit.session import new_work_dir
from tapekit.sources.dataset import read_table
from tapekit.sources.warehouse import unsorted_partitions

KEY = ("as_of_date", "orderid")
SALE = ("soldto", "soldpool", "soldamt")
DEFAULT_RUN_DATE = dt.date(2026, 10, 9)


def one_copy(tape: DataFrame) -> DataFrame:
    """Each stored row once.

    Repeated (as_of_date, orderid) rows are exact copies, so dropping equal
    rows keeps one row per contract-day. Grouping on the row itself is a hash
    aggregate (a key-only de-duplication would need a sort-based ``first``).
    """
    return tape.distinct()


def day_slice(tape: DataFrame, day: dt.date | str) -> DataFrame:
    """Every tape row of one snapshot day, repeats kept (a partition filter)."""
    return tape.where(F.col("as_of_date") == F.lit(as_date(day)))


def latest_per_key(tape: DataFrame, key: str = "orderid", order_col: str = "as_of_date") -> DataFrame:
    """Each key's row with the greatest ``order_col``.

    ``row_number() == 1`` is planned with a per-task group limit before the
    shuffle, so at most one row per key and task is exchanged.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return tape.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def preview(tape: DataFrame, day: dt.date | str, n: int = 5) -> DataFrame:
    """First ``n`` sale-field rows of a day in a repeatable order (top-k, no full sort)."""
    rows = day_slice(tape, day).select("orderid", *SALE[:2], "soldamt")
    return rows.orderBy(F.col("orderid").asc(), F.col("soldto").asc_nulls_first(),
                        F.col("soldpool").asc_nulls_first(), F.col("soldamt").asc_nulls_first()).limit(n)


def snapshot_days(tape: DataFrame) -> list[dt.date]:
    """The distinct snapshot days of the tape, ascending (a small list)."""
    return [r[0] for r in tape.select("as_of_date").distinct().orderBy("as_of_date").collect()]


def month_end_days(tape: DataFrame) -> list[dt.date]:
    """Each calendar month's greatest snapshot day present on the tape."""
    days = tape.groupBy(F.trunc("as_of_date", "month").alias("m")).agg(F.max("as_of_date").alias("d"))
    return [r.d for r in days.orderBy("d").collect()]


def monthly_snapshot(tape: DataFrame) -> DataFrame:
    """The month-end tape: rows of each month's last available day, one copy each."""
    return one_copy(tape.where(F.col("as_of_date").isin(month_end_days(tape))))


def day_map(tape: DataFrame) -> DataFrame:
    """(as_of_date, prev_day, next_day) for every snapshot day of the tape.

    The previous and next days are the neighbouring days present anywhere on
    the tape. The map has one row per day, so it is broadcast.
    """
    days = snapshot_days(tape)
    rows = [(d, days[i - 1] if i else None, days[i + 1] if i + 1 < len(days) else None)
            for i, d in enumerate(days)]
    frame = tape.sparkSession.createDataFrame(rows, "as_of_date date, prev_day date, next_day date")
    return F.broadcast(frame)


def day_pairs(tape: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each contract's row on day t beside its row on t's previous snapshot day.

    Output rows: (as_of_date = t, prev_as_of_date, orderid, on_day, on_prev,
    columns at t, ``prev_`` columns at the previous day). A contract missing on
    one of the two days appears with the other side NULL; the first day has
    no pairs.

    Plan: copies collapse first (a hash aggregate with map-side partial
    aggregation, so even a huge group of copies reaches one task as a few
    rows); then a window over each contract's days (at most one row per day,
    so no contract is a hot key) gives its previous and next rows. A row
    emits its own pairing at t and, when the contract is missing on the next
    snapshot day, a "removed" pairing there.
    """
    days = day_map(tape)
    rows = tape.select(*KEY, *columns).distinct().join(days, "as_of_date")
    w = Window.partitionBy("orderid").orderBy("as_of_date")
    timed = rows.select(
        "*", F.lag("as_of_date").over(w).alias("_lag_day"), F.lead("as_of_date").over(w).alias("_lead_day"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns])
    paired = F.col("_lag_day") == F.col("prev_day")
    null_cols = {c: F.lit(None).cast(dict(rows.dtypes)[c]) for c in columns}
    here = F.struct(
        F.col("as_of_date").alias("as_of_date"), F.col("prev_day").alias("prev_as_of_date"),
        F.lit(True).alias("on_day"), F.coalesce(paired, F.lit(False)).alias("on_prev"),
        *[F.col(c).alias(c) for c in columns],
        *[F.when(paired, F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in columns])
    gone = F.struct(
        F.col("next_day").alias("as_of_date"), F.col("as_of_date").alias("prev_as_of_date"),
        F.lit(False).alias("on_day"), F.lit(True).alias("on_prev"),
        *[null_cols[c].alias(c) for c in columns],
        *[F.col(c).alias(f"prev_{c}") for c in columns])
    events = F.array(
        F.when(F.col("prev_day").isNotNull(), here),
        F.when(F.col("next_day").isNotNull()
               & (F.col("_lead_day").isNull() | (F.col("_lead_day") != F.col("next_day"))), gone))
    exploded = timed.select("orderid", F.explode(events).alias("e")).where(F.col("e").isNotNull())
    return exploded.select(
        F.col("e.as_of_date").alias("as_of_date"), F.col("e.prev_as_of_date").alias("prev_as_of_date"),
        "orderid", F.col("e.on_day").alias("on_day"), F.col("e.on_prev").alias("on_prev"),
        *[F.col(f"e.{c}").alias(c) for c in columns], *[F.col(f"e.prev_{c}").alias(f"prev_{c}") for c in columns])


def tape_day_diff(tape: DataFrame) -> DataFrame:
    """Contracts added, removed or with changed sale fields since the previous day."""
    pairs = day_pairs(tape, SALE)
    changed = None
    for col in SALE:
        test = ~F.col(col).eqNullSafe(F.col(f"prev_{col}"))
        changed = test if changed is None else changed | test
    change = (F.when(F.col("on_day") & ~F.col("on_prev"), "added")
              .when(~F.col("on_day") & F.col("on_prev"), "removed")
              .when(changed, "sale_changed"))
    return (pairs.select("as_of_date", "prev_as_of_date", "orderid", change.alias("change_type"))
            .where(F.col("change_type").isNotNull()))


def validate_rows(tape: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the tape into (clean rows, quarantine of as_of_date, orderid, reason).

    Rules, first failure wins: null_client, null_days, negative_spv, then
    repeat for every copy of a contract-day after the one kept. Repeats are
    found on the two key columns alone. Their rows are set aside with a number
    each, and the lowest number of a contract-day stays, so no task has to
    compare or hold whole rows. All others are written by the task that read
    them, so a tape stored by day stays clustered by day.
    """
    reason = (F.when(F.col("contracthostid").isNull(), "null_client")
              .when(F.col("pcpddays").isNull(), "null_days")
              .when(F.col("spv") < 0, "negative_spv"))
    failed = tape.select(*KEY, reason.alias("reason")).where("reason IS NOT NULL")
    passing = tape.where(reason.isNull())
    repeated = materialize(tape.sparkSession, passing.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"),
                           "repeated-contract-days")
    keys, _ = broadcast_if_small(repeated.select(*[F.col(c).alias(f"_{c}") for c in KEY]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    copies = materialize(tape.sparkSession, passing.join(keys, same, "left_semi")
                         .withColumn("_copy", F.monotonically_increasing_id()), "repeated-rows")
    first = materialize(tape.sparkSession, copies.groupBy(*KEY).agg(F.min("_copy").alias("_copy")).select("_copy"),
                        "kept-copies")
    kept = copies.join(broadcast_if_small(first)[0], "_copy", "left_semi").drop("_copy")
    clean = passing.join(keys, same, "left_anti").unionByName(kept)
    repeats = repeated.select(*KEY, F.explode(F.array_repeat(F.lit("repeat"), (F.col("_n") - 1).cast("int")))
                              .alias("reason"))
    return clean, failed.unionByName(repeats)


# Jobs over a data-set folder -------------------------------------------------

def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's row from its latest snapshot day."""
    tape = read_table(spark, root, "loan_tape").select(*TAPE_REPORT_COLUMNS)
    return latest_per_key(tape)


def snapshot_slice_job(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sale fields of every tape row of the run's snapshot day."""
    return day_slice(read_table(spark, root, "loan_tape"), previous_day(run_date)).select(
        "orderid", "soldto", "soldpool", "soldamt")


def preview_limit_job(spark: SparkSession, root: str, day: dt.date | str = "2026-10-08") -> DataFrame:
    """First five sale-field rows of a day in a repeatable order."""
    return preview(read_table(spark, root, "loan_tape"), day)


def monthly_tape_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-end tape, one row per contract and month end."""
    return monthly_snapshot(read_table(spark, root, "loan_tape").select(*TAPE_REPORT_COLUMNS))


def tape_day_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day contract changes across the whole tape."""
    return tape_day_diff(read_table(spark, root, "loan_tape"))


def tape_row_validation_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write the validated tape and the quarantine; return the quarantine."""
    base = work_dir or new_work_dir(spark, "tape-validation")
    clean, quarantine = validate_rows(read_table(spark, root, "loan_tape"))
    with unsorted_partitions(spark):
        clean.write.mode("errorifexists").partitionBy("as_of_date").parquet(f"{base}/validated_tape")
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

_REPORT = ("as_of_date, orderid, contracthostid, accountid, account_name, soldto, soldpool, soldamt, "
           "original, balance, spv, pcpddays, empstatus, bankrupttype, status, contractversion")

LATEST_PER_KEY_SQL = f"""
  SELECT DISTINCT {_REPORT} FROM loan_tape t
  WHERE as_of_date = (SELECT max(as_of_date) FROM loan_tape u WHERE u.orderid = t.orderid)"""

SNAPSHOT_SLICE_SQL = """
  SELECT orderid, soldto, soldpool, soldamt FROM loan_tape WHERE as_of_date = DATE '2026-10-08'"""

PREVIEW_LIMIT_SQL = """
  SELECT orderid, soldto, soldpool, soldamt FROM loan_tape WHERE as_of_date = DATE '2026-10-08'
  ORDER BY orderid, soldto NULLS FIRST, soldpool NULLS FIRST, soldamt NULLS FIRST
  LIMIT 5"""

MONTHLY_TAPE_SNAPSHOT_SQL = f"""
  SELECT DISTINCT {_REPORT} FROM loan_tape
  WHERE as_of_date IN (SELECT max(as_of_date) FROM loan_tape GROUP BY date_trunc('month', as_of_date))"""

TAPE_DAY_DIFF_SQL = """
  WITH d AS (SELECT DISTINCT as_of_date FROM loan_tape),
  m AS (SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS prev_as_of_date FROM d),
  r AS (SELECT DISTINCT as_of_date, orderid, soldto, soldpool, soldamt FROM loan_tape),
  cur AS (SELECT m.as_of_date, m.prev_as_of_date, r.orderid, r.soldto, r.soldpool, r.soldamt
          FROM m JOIN r ON r.as_of_date = m.as_of_date WHERE m.prev_as_of_date IS NOT NULL),
  prv AS (SELECT m.as_of_date, m.prev_as_of_date, r.orderid, r.soldto, r.soldpool, r.soldamt
          FROM m JOIN r ON r.as_of_date = m.prev_as_of_date)
  SELECT coalesce(c.as_of_date, p.as_of_date) AS as_of_date,
    coalesce(c.prev_as_of_date, p.prev_as_of_date) AS prev_as_of_date,
    coalesce(c.orderid, p.orderid) AS orderid,
    CASE WHEN p.orderid IS NULL THEN 'added' WHEN c.orderid IS NULL THEN 'removed'
         ELSE 'sale_changed' END AS change_type
  FROM cur c FULL OUTER JOIN prv p ON c.as_of_date = p.as_of_date AND c.orderid = p.orderid
  WHERE p.orderid IS NULL OR c.orderid IS NULL OR c.soldto IS DISTINCT FROM p.soldto
     OR c.soldpool IS DISTINCT FROM p.soldpool OR c.soldamt IS DISTINCT FROM p.soldamt"""

TAPE_ROW_VALIDATION_SQL = """
  WITH l AS (SELECT as_of_date, orderid,
               CASE WHEN contracthostid IS NULL THEN 'null_client' WHEN pcpddays IS NULL THEN 'null_days'
                    WHEN spv < 0 THEN 'negative_spv' END AS reason,
               row_number() OVER (PARTITION BY as_of_date, orderid) AS rn
             FROM loan_tape)
  SELECT as_of_date, orderid, coalesce(reason, 'repeat') AS reason FROM l
  WHERE reason IS NOT NULL OR rn > 1"""
