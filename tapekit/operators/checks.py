"""Data checks for the daily load: readiness, freshness, volume, duplicates,
missing days, high-water marks and row counts.

Every check returns status rows rather than raising, so a scheduler can decide
what to do; each passing and failing case is a value, not an exception.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import as_date, date_key, elapsed_minutes, previous_day, ts_literal
from tapekit.operators.reconcile import mismatch_keys, yesterdays_differences
from tapekit.policy import VolumeLimits
from tapekit.sources.dataset import DATASET_TABLES, read_table

DEFAULT_RUN_DATE = dt.date(2026, 10, 9)
DEFAULT_NOW = "2026-10-09 13:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def date_as_utc_midnight(col: Column) -> Column:
    """A date as the timestamp of its UTC midnight, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(col).cast("long") * F.lit(86_400))


def readiness(tape: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Is the latest snapshot day exactly the calendar day before ``run_date``?

    A later day, an older day and an empty tape are all not ready. On a tape
    partitioned by day the maximum comes from partition values.
    """
    expected = previous_day(run_date)
    latest = tape.agg(F.max("as_of_date").alias("latest_as_of_date"))
    return latest.select(
        F.lit(as_date(run_date)).alias("run_date"), "latest_as_of_date",
        F.lit(expected).alias("expected_as_of_date"),
        date_key(F.col("latest_as_of_date")).alias("latest_key"),
        F.coalesce(F.col("latest_as_of_date") == F.lit(expected), F.lit(False)).alias("ready"))


def freshness(checks: list[tuple[str, DataFrame, str, int]], now: dt.datetime | str) -> DataFrame:
    """Delay of each monitored table's latest time against its allowance.

    ``checks`` holds (table name, frame, timestamp column, allowed minutes).
    Values after ``now`` are ignored; no value at all is not within the SLA.
    """
    now_ts = ts_literal(now)
    rows = []
    for name, df, col, allowance in checks:
        latest = df.agg(F.max(F.when(F.col(col) <= now_ts, F.col(col))).alias("latest_ts"))
        delay = elapsed_minutes(now_ts, F.col("latest_ts"))
        rows.append(latest.select(
            F.lit(name).alias("table_name"), "latest_ts", delay.alias("delay_minutes"),
            F.lit(allowance).cast("int").alias("allowance_minutes"),
            F.coalesce(delay <= F.lit(allowance), F.lit(False)).alias("within_sla")))
    return _union(rows)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each named table (Parquet answers from file footers)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def high_water_marks(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Greatest non-NULL value of each (table, column); dates as UTC midnight."""
    rows = []
    for name, df, col in columns:
        dtype = df.schema[col].dataType.typeName()
        value = date_as_utc_midnight(F.col(col)) if dtype == "date" else F.col(col)
        rows.append(df.agg(F.max(value).alias("latest")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "latest"))
    return _union(rows)


def missing_days(tape: DataFrame) -> DataFrame:
    """Expected snapshot days (the day before a weekday run) that the tape lacks.

    Expected days span the tape's first to last day; the calendar is generated
    from a one-row aggregate and anti-joined with the days present.
    """
    bounds = tape.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("as_of_date"))
    # dayofweek: 1 = Sunday ... 7 = Saturday; a run on Monday to Friday publishes d.
    expected = calendar.where(F.dayofweek(F.date_add("as_of_date", 1)).between(2, 6))
    present = tape.select("as_of_date").distinct()
    return expected.join(present, "as_of_date", "left_anti").select(
        "as_of_date", F.date_format("as_of_date", "EEEE").alias("day_name"))


def volume_guard(tape: DataFrame, preloads: DataFrame, limits: VolumeLimits = VolumeLimits()) -> DataFrame:
    """Rows per tape day and per preload day against their limits."""
    def per_day(name: str, df: DataFrame, col: str, limit: int) -> DataFrame:
        counts = df.groupBy(F.col(col).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.select(F.lit(name).alias("table_name"), "day", "row_count",
                             F.lit(limit).cast("bigint").alias("row_limit"),
                             (F.col("row_count") > limit).alias("over_limit"))
    return per_day("loan_tape", tape, "as_of_date", limits.tape_day_rows).unionByName(
        per_day("payment_preloads", preloads, "imp_date", limits.preload_day_rows))


def tape_duplicates(tape: DataFrame) -> DataFrame:
    """Per day: stored rows, contracts, contracts stored more than once, extra rows."""
    per_contract = tape.groupBy("as_of_date", "orderid").agg(F.count(F.lit(1)).alias("n"))
    return per_contract.groupBy("as_of_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(F.col("n") > 1, True)).alias("duplicated_contracts"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("extra_rows"))


def preload_control_totals(preloads: DataFrame) -> DataFrame:
    """Rows and total preload amount per import date, repeats included."""
    return preloads.groupBy("imp_date").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.coalesce(F.sum("preloads"), F.lit(0)).cast("decimal(28,2)").alias("preload_amt"))


def preload_duplicates(preloads: DataFrame) -> DataFrame:
    """Per import date: stored rows, distinct payments, repeated rows, staged twice."""
    per_payment = preloads.groupBy("imp_date", "payment_ref").agg(F.count(F.lit(1)).alias("n"))
    out = per_payment.groupBy("imp_date").agg(F.sum("n").cast("bigint").alias("rows"),
                                              F.count(F.lit(1)).alias("payments"))
    return out.select("imp_date", "rows", "payments", (F.col("rows") - F.col("payments")).alias("repeated_rows"),
                      (F.col("rows") > F.col("payments")).alias("staged_twice"))


def recent_arrivals(feed: DataFrame, expected: int, now: dt.datetime | str,
                    span_minutes: int = 15) -> DataFrame:
    """Distinct feed records that arrived in [now - span, now), against the number expected."""
    end = ts_literal(now)
    start = end - F.expr(f"INTERVAL {int(span_minutes)} MINUTES")
    arrived = (feed.where((F.col("record_ts") >= start) & (F.col("record_ts") < end))
               .select("topic", "feed_partition", "feed_offset").distinct())
    counted = arrived.agg(F.count(F.lit(1)).alias("arrivals"))
    return counted.select(start.alias("window_start"), end.alias("window_end"), "arrivals",
                          F.lit(int(expected)).cast("bigint").alias("expected"),
                          (F.col("arrivals") >= F.lit(int(expected))).alias("matches"))


def arrivals_from_windows(window_counts: DataFrame, expected: int, now: dt.datetime | str,
                          span_minutes: int = 15) -> DataFrame:
    """The recent-arrivals check read from a streaming per-window count table.

    ``now`` must fall on a window boundary and the span equal the window
    length; the window ending at ``now`` then holds exactly the arrivals of
    [now - span, now). A window without records means no arrivals.
    """
    end = ts_literal(now)
    start = end - F.expr(f"INTERVAL {int(span_minutes)} MINUTES")
    hit = window_counts.where(F.col("window_start") == start).agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("arrivals"))
    return hit.select(start.alias("window_start"), end.alias("window_end"), "arrivals",
                      F.lit(int(expected)).cast("bigint").alias("expected"),
                      (F.col("arrivals") >= F.lit(int(expected))).alias("matches"))


# Jobs over a data-set folder -------------------------------------------------

def snapshot_readiness_job(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Readiness of the tape for the run date."""
    return readiness(read_table(spark, root, "loan_tape"), run_date)


def freshness_sla_job(spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Freshness of the change feed (2 hours) and the preload staging (45 minutes)."""
    return freshness([("contract_feed", read_table(spark, root, "contract_feed"), "record_ts", 120),
                      ("payment_preloads", read_table(spark, root, "payment_preloads"), "received_ts", 45)],
                     now)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of every table of the data set."""
    return row_counts({name: read_table(spark, root, name) for name in DATASET_TABLES})


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest change or business date of each monitored table."""
    spec = [("loan_tape", "as_of_date"), ("contract_source", "NIGHTLYUPDATE"),
            ("contract_feed", "record_ts"), ("payment_preloads", "imp_date"),
            ("loan_transactions", "transaction_date")]
    return high_water_marks([(t, read_table(spark, root, t), c) for t, c in spec])


def missing_snapshot_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot days the weekday schedule should have produced but are absent."""
    return missing_days(read_table(spark, root, "loan_tape"))


def volume_guard_job(spark: SparkSession, root: str) -> DataFrame:
    """Tape and preload days over their row limits."""
    return volume_guard(read_table(spark, root, "loan_tape"), read_table(spark, root, "payment_preloads"))


def tape_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated contract rows per snapshot day."""
    return tape_duplicates(read_table(spark, root, "loan_tape"))


def preload_control_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Preload rows and amount per import date."""
    return preload_control_totals(read_table(spark, root, "payment_preloads"))


def preload_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated preload payments per import date."""
    return preload_duplicates(read_table(spark, root, "payment_preloads"))


def recent_arrivals_job(spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Feed arrivals in the last 15 minutes against yesterday's mismatched contracts."""
    expected = mismatch_keys(yesterdays_differences(spark, root, as_date(str(now)[:10]))).count()
    return recent_arrivals(read_table(spark, root, "contract_feed"), expected, now)


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

SNAPSHOT_READINESS_SQL = """
  SELECT DATE '2026-10-09' AS run_date, max(as_of_date) AS latest_as_of_date,
    DATE '2026-10-08' AS expected_as_of_date, strftime(max(as_of_date), '%Y%m%d') AS latest_key,
    coalesce(max(as_of_date) = DATE '2026-10-08', false) AS ready
  FROM loan_tape"""

FRESHNESS_SLA_SQL = """
  WITH l AS (
    SELECT 'contract_feed' AS table_name, max(record_ts) FILTER (WHERE record_ts <= TIMESTAMPTZ '2026-10-09 13:00:00+00')
      AS latest_ts, 120 AS allowance_minutes FROM contract_feed
    UNION ALL
    SELECT 'payment_preloads', max(received_ts) FILTER (WHERE received_ts <= TIMESTAMPTZ '2026-10-09 13:00:00+00'),
      45 FROM payment_preloads)
  SELECT table_name, latest_ts,
    CAST(epoch_us(TIMESTAMPTZ '2026-10-09 13:00:00+00') - epoch_us(latest_ts) AS DOUBLE) / 60000000.0 AS delay_minutes,
    CAST(allowance_minutes AS INTEGER) AS allowance_minutes,
    coalesce(CAST(epoch_us(TIMESTAMPTZ '2026-10-09 13:00:00+00') - epoch_us(latest_ts) AS DOUBLE) / 60000000.0
             <= allowance_minutes, false) AS within_sla
  FROM l"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in DATASET_TABLES)

HIGH_WATER_MARK_SQL = """
  SELECT 'loan_tape' AS table_name, 'as_of_date' AS column_name, CAST(max(as_of_date) AS TIMESTAMPTZ) AS latest
    FROM loan_tape
  UNION ALL SELECT 'contract_source', 'NIGHTLYUPDATE', max(NIGHTLYUPDATE) FROM contract_source
  UNION ALL SELECT 'contract_feed', 'record_ts', max(record_ts) FROM contract_feed
  UNION ALL SELECT 'payment_preloads', 'imp_date', CAST(max(imp_date) AS TIMESTAMPTZ) FROM payment_preloads
  UNION ALL SELECT 'loan_transactions', 'transaction_date', CAST(max(transaction_date) AS TIMESTAMPTZ)
    FROM loan_transactions"""

MISSING_SNAPSHOT_DAYS_SQL = """
  WITH c AS (SELECT CAST(d AS DATE) AS as_of_date
             FROM (SELECT min(as_of_date) lo, max(as_of_date) hi FROM loan_tape) b,
                  generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d))
  SELECT as_of_date, dayname(as_of_date) AS day_name FROM c
  WHERE isodow(as_of_date + 1) <= 5 AND as_of_date NOT IN (SELECT as_of_date FROM loan_tape)"""

VOLUME_GUARD_SQL = """
  SELECT 'loan_tape' AS table_name, as_of_date AS day, CAST(COUNT(*) AS BIGINT) AS row_count,
    CAST(2000000 AS BIGINT) AS row_limit, COUNT(*) > 2000000 AS over_limit FROM loan_tape GROUP BY 2
  UNION ALL
  SELECT 'payment_preloads', imp_date, COUNT(*), 500000, COUNT(*) > 500000 FROM payment_preloads GROUP BY 2"""

TAPE_DUPLICATE_AUDIT_SQL = """
  SELECT as_of_date, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS contracts,
    CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_contracts,
    CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows
  FROM (SELECT as_of_date, orderid, COUNT(*) AS n FROM loan_tape GROUP BY 1, 2) x GROUP BY 1"""

PRELOAD_CONTROL_TOTALS_SQL = """
  SELECT imp_date, CAST(COUNT(*) AS BIGINT) AS cnt, COALESCE(SUM(preloads), 0) AS preload_amt
  FROM payment_preloads GROUP BY 1"""

PRELOAD_DUPLICATE_AUDIT_SQL = """
  SELECT imp_date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT payment_ref) AS BIGINT) AS payments,
    CAST(COUNT(*) - COUNT(DISTINCT payment_ref) AS BIGINT) AS repeated_rows,
    COUNT(*) > COUNT(DISTINCT payment_ref) AS staged_twice
  FROM payment_preloads GROUP BY 1"""

RECENT_ARRIVALS_SQL = """
  WITH k AS (SELECT COUNT(DISTINCT t.orderid) AS expected
             FROM loan_tape t JOIN contract_source s ON t.orderid = s.ORDERID
             WHERE t.as_of_date = DATE '2026-10-08'
               AND (t.soldto <> s.SOLDTO OR t.soldamt <> s.SOLDAMT OR t.soldpool <> s.SOLDPOOL)),
  a AS (SELECT COUNT(*) AS arrivals FROM (
          SELECT DISTINCT topic, feed_partition, feed_offset FROM contract_feed
          WHERE record_ts >= TIMESTAMPTZ '2026-10-09 12:45:00+00' AND record_ts < TIMESTAMPTZ '2026-10-09 13:00:00+00') x)
  SELECT TIMESTAMPTZ '2026-10-09 12:45:00+00' AS window_start, TIMESTAMPTZ '2026-10-09 13:00:00+00' AS window_end,
    CAST(a.arrivals AS BIGINT) AS arrivals, CAST(k.expected AS BIGINT) AS expected, a.arrivals >= k.expected AS matches
  FROM a, k"""
