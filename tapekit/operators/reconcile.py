"""Reconciliation of the tape's sale fields with the contract system of record.

Three sale fields are compared: buyer (soldto), amount (soldamt) and pool
(soldpool); the sale date is never compared. Text compares exactly (case and
spaces matter), amounts by decimal value. Rows are paired by an inner join on
the contract key, so a key missing on one side is not reported. By default a
NULL against a value is no difference (plain ``<>``); ``null_safe=True``
reports it, while NULL against NULL stays equal.

Plan: the tape is sliced to one day by partition pruning, and the source
side is projected to four columns before the join.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import as_date, previous_day
from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.operators.changes import PARSED_FEED_SQL, SALE_FIELD_HISTORY_SQL, sale_field_runs
from tapekit.session import new_work_dir
from tapekit.sources.dataset import read_table, read_tables
from tapekit.sources.feed import contract_versions, newest_per_contract
from tapekit.sources.warehouse import export_csv

log = logging.getLogger(__name__)

SALE = ("soldto", "soldamt", "soldpool")
DEFAULT_RUN_DATE = dt.date(2026, 10, 9)


def _differs(left: Column, right: Column, null_safe: bool) -> Column:
    return ~left.eqNullSafe(right) if null_safe else (left != right)


def tape_sale_fields(tape: DataFrame, day: dt.date | str) -> DataFrame:
    """orderid and the three sale fields of one tape day (repeats kept)."""
    return tape.where(F.col("as_of_date") == F.lit(as_date(day))).select("orderid", *SALE)


def source_sale_fields(source: DataFrame) -> DataFrame:
    """orderid and the three sale fields of the contract source, lower-cased."""
    return source.select(F.col("ORDERID").alias("orderid"), F.col("SOLDTO").alias("soldto"),
                         F.col("SOLDAMT").alias("soldamt"), F.col("SOLDPOOL").alias("soldpool"))


def sale_field_differences(left: DataFrame, right: DataFrame, left_name: str, right_name: str,
                           null_safe: bool = False, scope: DataFrame | None = None) -> DataFrame:
    """Side-by-side sale fields of every key pair whose fields differ.

    Both inputs have orderid and the sale fields. Columns are prefixed with the
    side names so the result can be written. ``scope`` limits both sides to
    the keys it holds (applied to all three comparisons).
    """
    if scope is not None:
        keys = scope.select("orderid").distinct()
        left, right = left.join(keys, "orderid", "left_semi"), right.join(keys, "orderid", "left_semi")
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for name in SALE:
        test = _differs(F.col(f"l.{name}"), F.col(f"r.{name}"), null_safe)
        cond = test if cond is None else cond | test
    joined = l.join(r, F.col("l.orderid") == F.col("r.orderid")).where(cond)
    cols = [F.col("l.orderid").alias("orderid")]
    for name in SALE:
        cols += [F.col(f"l.{name}").alias(f"{left_name}_{name}"),
                 F.col(f"r.{name}").alias(f"{right_name}_{name}")]
    return joined.select(*cols)


def reconcile_tape(tape: DataFrame, source: DataFrame, day: dt.date | str,
                   null_safe: bool = False) -> DataFrame:
    """Tape rows of ``day`` whose sale fields differ from the source's."""
    return sale_field_differences(tape_sale_fields(tape, day), source_sale_fields(source),
                                  "tape", "source", null_safe)


def mismatch_keys(differences: DataFrame) -> DataFrame:
    """Distinct orderids of a difference set, with the total number of difference rows.

    Rows are counted per key first (written to the work folder); the total is
    one scalar from those counts, so no step gathers all rows in one task.
    """
    per_key = materialize(differences.sparkSession,
                          differences.groupBy("orderid").agg(F.count(F.lit(1)).alias("_n")), "mismatch-keys")
    total = per_key.agg(F.sum("_n")).first()[0] or 0
    return per_key.select("orderid", F.lit(int(total)).cast("bigint").alias("mismatch_rows"))


def stage_sale_fields(feed: DataFrame) -> DataFrame:
    """The staged copy of the source: each contract's newest feed version."""
    return newest_per_contract(contract_versions(feed)).select("orderid", *SALE)


def reconcile_three_way(tape: DataFrame, source: DataFrame, feed: DataFrame,
                        day: dt.date | str, null_safe: bool = False) -> DataFrame:
    """Differences of stage vs source, stage vs tape and tape vs source.

    Every pair is limited to the contracts on the tape day; a ``pair`` column
    says which comparison reported the row.
    """
    t = tape_sale_fields(tape, day)
    s = source_sale_fields(source)
    st = stage_sale_fields(feed)
    pairs = [("stage_source", st, s), ("stage_tape", st, t), ("tape_source", t, s)]
    out = None
    for name, left, right in pairs:
        diff = sale_field_differences(left, right, "left", "right", null_safe, scope=t)
        diff = diff.select(F.lit(name).alias("pair"), *diff.columns)
        out = diff if out is None else out.unionByName(diff)
    return out.select("pair", "orderid", "left_soldto", "right_soldto",
                      F.col("left_soldamt").cast("decimal(18,2)").alias("left_soldamt"),
                      F.col("right_soldamt").cast("decimal(18,2)").alias("right_soldamt"),
                      "left_soldpool", "right_soldpool")


def contract_coverage(tape: DataFrame, source: DataFrame, feed: DataFrame, day: dt.date | str) -> DataFrame:
    """Contracts that the source, the staged copy or the tape day lacks, with where they are present."""
    layers = {"in_source": source.select(F.col("ORDERID").alias("orderid")),
              "in_stage": contract_versions(feed).select("orderid"),
              "in_tape": tape.where(F.col("as_of_date") == F.lit(as_date(day))).select("orderid")}
    marked = [keys.select("orderid", *[F.lit(name == own).alias(name) for name in layers])
              for own, keys in layers.items()]
    present = reduce(DataFrame.unionByName, marked).groupBy("orderid").agg(*[F.max(n).alias(n) for n in layers])
    return present.where("NOT (in_source AND in_stage AND in_tape)")


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def sale_change_lag(tape: DataFrame, versions: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Days until the tape showed each change of a contract's sale fields, NULL if it never did.

    A change counts as shown on the first tape day, while it was valid, that
    carries all three of its values. Changes from before the tape are left
    out. The changes are written and, if few, broadcast to the tape.
    """
    spark, version = tape.sparkSession, ("orderid", "cdc_field", "feed_partition", "feed_offset")
    first_day = F.lit(tape.agg(F.min("as_of_date")).first()[0]).cast("date")
    changed_on = _utc_date(F.col("cdc_field"))
    changes = materialize(spark, sale_field_runs(versions, row_bound=row_bound).where(
        ~F.col("first_run") & (changed_on >= first_day)), "sale-changes")
    c, _ = broadcast_if_small(changes)
    t, c = tape.select("as_of_date", "orderid", *SALE).alias("t"), c.alias("c")
    shown = (F.col("t.orderid") == F.col("c.orderid")) & F.col("t.as_of_date").between(
        _utc_date(F.col("c.cdc_field")), F.coalesce(_utc_date(F.col("c.next_cdc_field")), F.lit(dt.date.max)))
    for name in SALE:
        shown = shown & F.col(f"t.{name}").eqNullSafe(F.col(f"c.{name}"))
    first = t.join(c, shown).groupBy(*[F.col(f"c.{k}") for k in version]).agg(F.min("as_of_date").alias("first_tape_day"))
    return changes.join(first, list(version), "left").select(
        "orderid", F.col("cdc_field").alias("changed_at"), "soldto", "soldpool",
        F.col("soldamt").cast("decimal(18,2)").alias("soldamt"), "first_tape_day",
        F.date_diff("first_tape_day", changed_on).alias("lag_days"))


# Jobs over a data-set folder -------------------------------------------------

def reconcile_sale_fields_job(spark: SparkSession, root: str,
                              run_date: dt.date | str = DEFAULT_RUN_DATE,
                              null_safe: bool = False, keys_csv: str | None = None) -> DataFrame:
    """Yesterday's tape against the source: differing sale fields.

    The differences are written once; their distinct orderids are exported as
    one CSV file with a header (``keys_csv``, by default a new work folder)
    for the people and systems that re-extract those contracts.
    """
    diff = reconcile_tape(read_table(spark, root, "loan_tape"),
                          read_table(spark, root, "contract_source"),
                          previous_day(run_date), null_safe)
    written = materialize(spark, diff, "sale-differences")
    target = keys_csv or new_work_dir(spark, "mismatch-keys-csv")
    keys = export_csv(written.select("orderid").distinct(), target)
    log.info("%d contracts with differing sale fields; keys written to %s", keys, target)
    return written


def yesterdays_differences(spark: SparkSession, root: str,
                           run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sale-field differences between the run's snapshot day and the source (no export)."""
    return reconcile_tape(read_table(spark, root, "loan_tape"), read_table(spark, root, "contract_source"),
                          previous_day(run_date))


def mismatch_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mismatched contracts of yesterday's reconciliation."""
    return mismatch_keys(yesterdays_differences(spark, root))


def reconcile_three_way_job(spark: SparkSession, root: str,
                            day: dt.date | str = dt.date(2026, 10, 8)) -> DataFrame:
    """Stage, source and tape compared pairwise on the tape day's contracts."""
    return reconcile_three_way(read_table(spark, root, "loan_tape"),
                               read_table(spark, root, "contract_source"),
                               read_table(spark, root, "contract_feed"), day)


def contract_coverage_job(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Contracts missing from the source, the staged copy or yesterday's tape."""
    return contract_coverage(*read_tables(spark, root, "loan_tape", "contract_source", "contract_feed"),
                             previous_day(run_date))


def sale_change_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """How long each sale-field change took to reach the tape."""
    tape, feed = read_tables(spark, root, "loan_tape", "contract_feed")
    return sale_change_lag(tape, contract_versions(feed), row_bound=feed.count())


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

RECONCILE_SALE_FIELDS_SQL = """
  SELECT t.orderid, t.soldto AS tape_soldto, s.SOLDTO AS source_soldto, t.soldamt AS tape_soldamt,
    s.SOLDAMT AS source_soldamt, t.soldpool AS tape_soldpool, s.SOLDPOOL AS source_soldpool
  FROM loan_tape t JOIN contract_source s ON t.orderid = s.ORDERID
  WHERE t.as_of_date = DATE '2026-10-08'
    AND (t.soldto <> s.SOLDTO OR t.soldamt <> s.SOLDAMT OR t.soldpool <> s.SOLDPOOL)"""

MISMATCH_KEYS_SQL = f"""
  SELECT DISTINCT orderid, CAST((SELECT COUNT(*) FROM ({RECONCILE_SALE_FIELDS_SQL}) x) AS BIGINT)
    AS mismatch_rows
  FROM ({RECONCILE_SALE_FIELDS_SQL}) d"""

# The staged copy: newest parsable feed version per contract.
STAGE_FROM_FEED_SQL = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid
                                 ORDER BY cdc_field DESC NULLS LAST, feed_partition DESC, feed_offset DESC) AS rn
    FROM ({PARSED_FEED_SQL}) v WHERE orderid IS NOT NULL
  ) r WHERE rn = 1"""

RECONCILE_THREE_WAY_SQL = f"""
  WITH t AS (SELECT orderid, soldto, soldamt, soldpool FROM loan_tape WHERE as_of_date = DATE '2026-10-08'),
  s AS (SELECT ORDERID AS orderid, SOLDTO AS soldto, SOLDAMT AS soldamt, SOLDPOOL AS soldpool
        FROM contract_source WHERE ORDERID IN (SELECT orderid FROM t)),
  st AS (SELECT orderid, soldto, soldamt, soldpool FROM ({STAGE_FROM_FEED_SQL}) x
         WHERE orderid IN (SELECT orderid FROM t))
  SELECT 'stage_source' AS pair, l.orderid, l.soldto AS left_soldto, r.soldto AS right_soldto,
    CAST(l.soldamt AS DECIMAL(18,2)) AS left_soldamt, CAST(r.soldamt AS DECIMAL(18,2)) AS right_soldamt,
    l.soldpool AS left_soldpool, r.soldpool AS right_soldpool
  FROM st l JOIN s r ON l.orderid = r.orderid
  WHERE l.soldto <> r.soldto OR l.soldamt <> r.soldamt OR l.soldpool <> r.soldpool
  UNION ALL
  SELECT 'stage_tape', l.orderid, l.soldto, r.soldto, l.soldamt, r.soldamt, l.soldpool, r.soldpool
  FROM st l JOIN t r ON l.orderid = r.orderid
  WHERE l.soldto <> r.soldto OR l.soldamt <> r.soldamt OR l.soldpool <> r.soldpool
  UNION ALL
  SELECT 'tape_source', l.orderid, l.soldto, r.soldto, l.soldamt, r.soldamt, l.soldpool, r.soldpool
  FROM t l JOIN s r ON l.orderid = r.orderid
  WHERE l.soldto <> r.soldto OR l.soldamt <> r.soldamt OR l.soldpool <> r.soldpool"""


CONTRACT_COVERAGE_SQL = f"""
  WITH s AS (SELECT DISTINCT ORDERID AS orderid FROM contract_source),
  g AS (SELECT DISTINCT orderid FROM ({PARSED_FEED_SQL}) p WHERE orderid IS NOT NULL),
  t AS (SELECT DISTINCT orderid FROM loan_tape WHERE as_of_date = DATE '2026-10-08'),
  k AS (SELECT orderid FROM s UNION SELECT orderid FROM g UNION SELECT orderid FROM t),
  m AS (SELECT orderid, orderid IN (FROM s) AS in_source, orderid IN (FROM g) AS in_stage, orderid IN (FROM t) AS in_tape
        FROM k)
  SELECT * FROM m WHERE NOT (in_source AND in_stage AND in_tape)"""

SALE_CHANGE_LAG_SQL = f"""
  WITH h AS (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY valid_from, valid_to NULLS LAST) AS n
             FROM ({SALE_FIELD_HISTORY_SQL}) x),
  c AS (SELECT *, CAST(valid_from AS DATE) AS d FROM h
        WHERE n > 1 AND CAST(valid_from AS DATE) >= (SELECT min(as_of_date) FROM loan_tape)),
  f AS (SELECT c.*, (SELECT min(as_of_date) FROM loan_tape t WHERE t.orderid = c.orderid AND t.as_of_date >= c.d
                       AND (c.valid_to IS NULL OR t.as_of_date <= CAST(c.valid_to AS DATE))
                       AND t.soldto IS NOT DISTINCT FROM c.soldto AND t.soldpool IS NOT DISTINCT FROM c.soldpool
                       AND t.soldamt IS NOT DISTINCT FROM c.soldamt) AS first_tape_day FROM c)
  SELECT orderid, valid_from AS changed_at, soldto, soldpool, soldamt, first_tape_day, first_tape_day - d AS lag_days
  FROM f"""
