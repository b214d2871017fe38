"""Client eligibility on the daily tape.

Per snapshot day and client, the tape's ``spv`` (the amount every ratio is
weighted by) is summed into four buckets in one pass:

* delinquent: clean rows with ``dq_days < pcpddays <= default_days``;
* defaulted: ``pcpddays > default_days``, a deceased borrower, or any
  bankruptcy type (empty text counts);
* not defaulted: clean rows with ``pcpddays <= default_days``;
* total: all rows.

"Clean" means the upper-cased employment status is not DECEASED and there is
no bankruptcy type. Comparisons with NULL are false, so a row with NULL days or
status and no other default cause counts in the total only and dilutes the
default ratio. The delinquency ratio is delinquent / not defaulted, the
default ratio defaulted / total, each 0 when its numerator is 0. A client is
ineligible ('No') when excluded or when a ratio exceeds its limit.

Plan: scan -> partial aggregate -> shuffle of one row per task and group ->
final aggregate. The per-client flags are written once to the work folder,
counted, and joined back to the tape by broadcast, all at once or one range of
days at a time, so the tape itself is not shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.columns import guarded_ratio
from tapekit.functions.joins import (BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, broadcast_if_small,
                                     estimated_row_bytes, materialize)
from tapekit.policy import TAPE_REPORT_COLUMNS, EligibilityPolicy
from tapekit.sources.dataset import read_table

KEYS = ("as_of_date", "contracthostid")
MONEY_SUM = "decimal(28,2)"


def bucket_conditions(policy: EligibilityPolicy) -> dict[str, Column]:
    """Row conditions of the four spv buckets, keyed by the sum they feed."""
    days = F.col("pcpddays")
    status = F.upper(F.col("empstatus"))
    bankrupt = F.col("bankrupttype").isNotNull()
    deceased = status == F.lit(policy.deceased_status)
    clean = (status != F.lit(policy.deceased_status)) & ~bankrupt
    return {
        "spv_dq_amt": (days > policy.dq_days) & (days <= policy.default_days) & clean,
        "spv_default_amt": (days > policy.default_days) | deceased | bankrupt,
        "spv_dq_total_amt": (days <= policy.default_days) & clean,
    }


def exposure_buckets(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Four spv sums per (as_of_date, contracthostid); a NULL client is its own group.

    Rows count as stored (repeats count). NULL spv adds nothing and a bucket
    no row falls in is 0.00.
    """
    spv = F.col("spv")
    sums = [F.sum(F.when(cond, spv)).alias(name) for name, cond in bucket_conditions(policy).items()]
    sums.append(F.sum(spv).alias("spv_default_total_amt"))
    grouped = tape.groupBy(*KEYS).agg(*sums)
    return grouped.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c)
                                   for c in ("spv_dq_amt", "spv_default_amt",
                                             "spv_dq_total_amt", "spv_default_total_amt")])


def risk_ratios(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Delinquency ratio ``spv_dq`` and default ratio ``spv_default`` per day and client."""
    return risk_ratios_from(exposure_buckets(tape, policy)).drop("client_spv")


def _flag_and_reason(policy: EligibilityPolicy) -> tuple[Column, Column]:
    excluded = F.col("contracthostid").isin(*policy.excluded_clients)
    over_dq = F.col("spv_dq") > policy.dq_limit
    over_default = F.col("spv_default") > policy.default_limit
    flag = (F.when(excluded, "No").when(over_dq | over_default, "No").otherwise("Yes"))
    reason = (F.when(excluded, "excluded")
              .when(over_dq & over_default, "both")
              .when(over_dq, "delinquency")
              .when(over_default, "default"))
    return flag, reason


def client_eligibility(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Per day and client: both ratios, ``spv_eligible`` ('Yes'/'No') and the reason for a 'No'."""
    flag, reason = _flag_and_reason(policy)
    return risk_ratios(tape, policy).select(
        *KEYS, "spv_dq", "spv_default", flag.alias("spv_eligible"), reason.alias("reason"))


def eligible_pool(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Per snapshot day, how the tape's spv splits between eligible and ineligible clients.

    Columns: ``clients`` and ``eligible_clients`` (named clients), ``total_spv``
    (every row, NULL client included), ``eligible_spv``, the ineligible spv by
    reason (``excluded_spv``, ``delinquency_spv``, ``default_spv``,
    ``both_spv``), ``unassigned_spv`` (rows with no client, which carry no
    flag) and ``eligible_share`` = eligible / total spv (0 when eligible is 0).
    Rows count as stored, as in the per-client flags, so the split adds up to
    the client sums the flags were decided on.

    Plan: the per-client sums (partial aggregate, one shuffle of small
    partials) are flagged in place and rolled up by day: a second shuffle of
    one row per client-day. The tape is read once and never shuffled whole.
    """
    flag, reason = _flag_and_reason(policy)
    flagged = risk_ratios_from(exposure_buckets(tape, policy)).select(
        "as_of_date", "contracthostid", "client_spv", flag.alias("flag"), reason.alias("reason"))
    named = F.col("contracthostid").isNotNull()
    spv = F.col("client_spv")

    def spv_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, spv)), F.lit(0)).cast(MONEY_SUM)

    by_day = flagged.groupBy("as_of_date").agg(
        F.count(F.when(named, True)).alias("clients"),
        F.count(F.when(named & (F.col("flag") == "Yes"), True)).alias("eligible_clients"),
        spv_where(F.lit(True)).alias("total_spv"),
        spv_where(named & (F.col("flag") == "Yes")).alias("eligible_spv"),
        *[spv_where(named & (F.col("reason") == r)).alias(f"{r}_spv")
          for r in ("excluded", "delinquency", "default", "both")],
        spv_where(~named).alias("unassigned_spv"))
    return by_day.withColumn("eligible_share", guarded_ratio(F.col("eligible_spv"), F.col("total_spv")))


def risk_ratios_from(buckets: DataFrame) -> DataFrame:
    """Ratios over already-summed buckets, keeping the client's total spv as ``client_spv``."""
    return buckets.select(
        *KEYS, F.col("spv_default_total_amt").alias("client_spv"),
        guarded_ratio(F.col("spv_dq_amt"), F.col("spv_dq_total_amt")).alias("spv_dq"),
        guarded_ratio(F.col("spv_default_amt"), F.col("spv_default_total_amt")).alias("spv_default"),
    )


def _day_ranges(flags: DataFrame, max_rows: int) -> list[tuple[dt.date | None, dt.date | None]]:
    """Consecutive day ranges ``(after, up to)`` that cover all time and hold at most ``max_rows`` flags each.

    A single day may hold more. ``None`` is an open end.
    """
    cuts, held, previous = [], 0, None
    for day, rows in flags.groupBy("as_of_date").count().orderBy("as_of_date").collect():
        if held and held + rows > max_rows:
            cuts.append(previous)
            held = 0
        previous, held = day, held + rows
    return list(zip([None, *cuts], [*cuts, None]))


def with_eligibility(spark: SparkSession, tape: DataFrame,
                     policy: EligibilityPolicy = EligibilityPolicy(),
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every tape row, repeats kept, plus its client's ``spv_eligible`` for that day.

    Rows with a NULL client get a NULL flag. Only the client-days that are not
    eligible are written and, after a size check, broadcast: every other named
    client is eligible. If they are too many, the tape is joined in day ranges
    whose own flags are few enough, so that it is never shuffled.
    """
    flags = client_eligibility(tape, policy).where("contracthostid IS NOT NULL AND spv_eligible <> 'Yes'")
    flags = materialize(spark, flags.select(*KEYS, "spv_eligible"), "client-flags")
    few, rows = broadcast_if_small(flags, broadcast_max_rows)
    bound = min(broadcast_max_rows, BROADCAST_MAX_BYTES // estimated_row_bytes(flags.schema))
    if rows <= bound:
        return _flagged(tape, few)
    day, parts = F.col("as_of_date"), []
    for after, up_to in _day_ranges(flags, bound):
        # Rows without a day, if there are any, belong to the first range.
        inside = F.lit(True) if up_to is None else day <= F.lit(up_to)
        inside = inside | day.isNull() if after is None else inside & (day > F.lit(after))
        parts.append(_flagged(tape.where(inside), broadcast_if_small(flags.where(inside), broadcast_max_rows)[0]))
    return reduce(DataFrame.unionAll, parts)


def _flagged(tape: DataFrame, flags: DataFrame) -> DataFrame:
    t, c = tape.alias("t"), flags.alias("c")
    joined = t.join(c, (F.col("t.as_of_date") == F.col("c.as_of_date"))
                    & (F.col("t.contracthostid") == F.col("c.contracthostid")), "left")
    return joined.select(*[F.col(f"t.{name}") for name in tape.columns],
                         F.when(F.col("t.contracthostid").isNotNull(), F.coalesce("c.spv_eligible", F.lit("Yes")))
                         .alias("spv_eligible"))


def eligibility_changes(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Client-days whose flag differs from the client's previous snapshot day.

    The previous day is the client's latest earlier day with rows; a client's
    first day is never reported. The window runs over the small per-client
    flag table, not over the tape.
    """
    flags = (client_eligibility(tape, policy).where(F.col("contracthostid").isNotNull())
             .select(*KEYS, "spv_eligible"))
    w = Window.partitionBy("contracthostid").orderBy("as_of_date")
    with_prev = flags.select(
        "contracthostid", "as_of_date",
        F.lag("as_of_date").over(w).alias("prev_as_of_date"),
        F.lag("spv_eligible").over(w).alias("prev_flag"),
        "spv_eligible")
    return with_prev.where(F.col("prev_flag").isNotNull()
                           & (F.col("prev_flag") != F.col("spv_eligible")))


def publish_eligibility_view(spark: SparkSession, tape: DataFrame, view_name: str,
                             policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Publish the tape with its eligibility flag as a named view; return the view."""
    with_eligibility(spark, tape, policy).createOrReplaceTempView(view_name)
    return spark.table(view_name)


# Jobs over a data-set folder -------------------------------------------------

def client_exposure_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    """The four spv sums per day and client over the whole tape."""
    return exposure_buckets(read_table(spark, root, "loan_tape"))


def client_risk_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency and default ratios per day and client over the whole tape."""
    return risk_ratios(read_table(spark, root, "loan_tape"))


def client_eligibility_job(spark: SparkSession, root: str) -> DataFrame:
    """Eligibility flag per day and client."""
    return client_eligibility(read_table(spark, root, "loan_tape")).select(*KEYS, "spv_eligible")


def eligibility_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Ratios, flag and the rule that made a client ineligible, per day and named client."""
    result = client_eligibility(read_table(spark, root, "loan_tape"))
    return result.where(F.col("contracthostid").isNotNull()).select(
        *KEYS, "spv_dq", "spv_default", "spv_eligible", "reason")


def eligibility_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Client-days whose eligibility flipped since the client's previous day."""
    return eligibility_changes(read_table(spark, root, "loan_tape"))


def eligible_pool_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Eligible and ineligible spv per snapshot day over the whole tape."""
    return eligible_pool(read_table(spark, root, "loan_tape"))


def tape_with_eligibility_job(spark: SparkSession, root: str,
                              view_name: str = "tape_with_eligibility") -> DataFrame:
    """Publish the tape with eligibility as a view and show its report columns."""
    view = publish_eligibility_view(spark, read_table(spark, root, "loan_tape"), view_name)
    return view.select(*TAPE_REPORT_COLUMNS, "spv_eligible")


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

_BUCKET_SUMS_SQL = """
  SELECT as_of_date, contracthostid,
    COALESCE(SUM(CASE WHEN pcpddays > 30 AND pcpddays <= 150 AND upper(empstatus) <> 'DECEASED'
                       AND bankrupttype IS NULL THEN spv END), 0) AS spv_dq_amt,
    COALESCE(SUM(CASE WHEN pcpddays > 150 OR upper(empstatus) = 'DECEASED'
                       OR bankrupttype IS NOT NULL THEN spv END), 0) AS spv_default_amt,
    COALESCE(SUM(CASE WHEN pcpddays <= 150 AND upper(empstatus) <> 'DECEASED'
                       AND bankrupttype IS NULL THEN spv END), 0) AS spv_dq_total_amt,
    COALESCE(SUM(spv), 0) AS spv_default_total_amt
  FROM loan_tape GROUP BY as_of_date, contracthostid"""

_RATIOS_SQL = f"""
  SELECT as_of_date, contracthostid,
    CASE WHEN spv_dq_amt = 0 THEN 0.0
         ELSE CAST(spv_dq_amt AS DOUBLE) / CAST(spv_dq_total_amt AS DOUBLE) END AS spv_dq,
    CASE WHEN spv_default_amt = 0 THEN 0.0
         ELSE CAST(spv_default_amt AS DOUBLE) / CAST(spv_default_total_amt AS DOUBLE) END AS spv_default
  FROM ({_BUCKET_SUMS_SQL}) b"""

_FLAGS_SQL = f"""
  SELECT as_of_date, contracthostid, spv_dq, spv_default,
    CASE WHEN contracthostid IN ('1040', '2260') THEN 'No'
         WHEN spv_dq > 0.25 OR spv_default > 0.20 THEN 'No' ELSE 'Yes' END AS spv_eligible,
    CASE WHEN contracthostid IN ('1040', '2260') THEN 'excluded'
         WHEN spv_dq > 0.25 AND spv_default > 0.20 THEN 'both'
         WHEN spv_dq > 0.25 THEN 'delinquency'
         WHEN spv_default > 0.20 THEN 'default' END AS reason
  FROM ({_RATIOS_SQL}) r"""

CLIENT_EXPOSURE_BUCKETS_SQL = _BUCKET_SUMS_SQL
CLIENT_RISK_RATIOS_SQL = _RATIOS_SQL
CLIENT_ELIGIBILITY_SQL = f"SELECT as_of_date, contracthostid, spv_eligible FROM ({_FLAGS_SQL}) f"
ELIGIBLE_POOL_DAILY_SQL = f"""
  SELECT f.as_of_date,
    COUNT(f.contracthostid) AS clients,
    COUNT(CASE WHEN f.contracthostid IS NOT NULL AND f.spv_eligible = 'Yes' THEN 1 END) AS eligible_clients,
    COALESCE(SUM(b.spv_default_total_amt), 0) AS total_spv,
    COALESCE(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.spv_eligible = 'Yes'
                      THEN b.spv_default_total_amt END), 0) AS eligible_spv,
    COALESCE(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.reason = 'excluded'
                      THEN b.spv_default_total_amt END), 0) AS excluded_spv,
    COALESCE(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.reason = 'delinquency'
                      THEN b.spv_default_total_amt END), 0) AS delinquency_spv,
    COALESCE(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.reason = 'default'
                      THEN b.spv_default_total_amt END), 0) AS default_spv,
    COALESCE(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.reason = 'both'
                      THEN b.spv_default_total_amt END), 0) AS both_spv,
    COALESCE(SUM(CASE WHEN f.contracthostid IS NULL THEN b.spv_default_total_amt END), 0) AS unassigned_spv,
    CASE WHEN COALESCE(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.spv_eligible = 'Yes'
                                THEN b.spv_default_total_amt END), 0) = 0 THEN 0.0
         ELSE CAST(SUM(CASE WHEN f.contracthostid IS NOT NULL AND f.spv_eligible = 'Yes'
                            THEN b.spv_default_total_amt END) AS DOUBLE)
              / CAST(SUM(b.spv_default_total_amt) AS DOUBLE) END AS eligible_share
  FROM ({_FLAGS_SQL}) f JOIN ({_BUCKET_SUMS_SQL}) b
    ON f.as_of_date = b.as_of_date AND f.contracthostid IS NOT DISTINCT FROM b.contracthostid
  GROUP BY f.as_of_date"""
ELIGIBILITY_REASONS_SQL = (f"SELECT as_of_date, contracthostid, spv_dq, spv_default, spv_eligible, "
                           f"reason FROM ({_FLAGS_SQL}) f WHERE contracthostid IS NOT NULL")
ELIGIBILITY_CHANGES_SQL = f"""
  SELECT contracthostid, as_of_date, prev_as_of_date, prev_flag, spv_eligible FROM (
    SELECT contracthostid, as_of_date, spv_eligible,
      lag(as_of_date) OVER (PARTITION BY contracthostid ORDER BY as_of_date) AS prev_as_of_date,
      lag(spv_eligible) OVER (PARTITION BY contracthostid ORDER BY as_of_date) AS prev_flag
    FROM ({_FLAGS_SQL}) f WHERE contracthostid IS NOT NULL) x
  WHERE prev_flag IS NOT NULL AND prev_flag <> spv_eligible"""
TAPE_WITH_ELIGIBILITY_SQL = f"""
  SELECT t.as_of_date, t.orderid, t.contracthostid, t.accountid, t.account_name, t.soldto,
    t.soldpool, t.soldamt, t.original, t.balance, t.spv, t.pcpddays, t.empstatus,
    t.bankrupttype, t.status, t.contractversion, f.spv_eligible
  FROM loan_tape t LEFT JOIN ({_FLAGS_SQL}) f
    ON t.as_of_date = f.as_of_date AND t.contracthostid = f.contracthostid"""
