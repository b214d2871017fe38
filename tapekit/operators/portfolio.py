"""Portfolio reports over the daily tape.

Most reports count each stored contract-day once (repeated rows are exact
copies). Instead of a separate de-duplication pass, they aggregate twice: first
per (day, contract), which collapses copies with a map-side partial
aggregate, then per report group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.operators.eligibility import client_eligibility
from tapekit.operators.snapshots import day_pairs
from tapekit.policy import EligibilityPolicy
from tapekit.sources.dataset import read_table

MONEY_SUM = "decimal(28,2)"


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def delinquency_state(policy: EligibilityPolicy = EligibilityPolicy()) -> Column:
    """'default', 'delinquent', 'current' or 'unknown' for one tape row."""
    days = F.col("pcpddays")
    status = F.upper(F.col("empstatus"))
    known = F.col("empstatus").isNotNull()
    return (F.when((days > policy.default_days) | (status == policy.deceased_status)
                   | F.col("bankrupttype").isNotNull(), "default")
            .when((days > policy.dq_days) & (days <= policy.default_days) & known, "delinquent")
            .when((days <= policy.dq_days) & known, "current")
            .otherwise("unknown"))


def daily_summary(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """One row per day: stored rows, contracts, total spv and balance, delinquent and defaulted spv."""
    days, status = F.col("pcpddays"), F.upper(F.col("empstatus"))
    bankrupt = F.col("bankrupttype").isNotNull()
    dq = (days > policy.dq_days) & (days <= policy.default_days) & (status != policy.deceased_status) & ~bankrupt
    default = (days > policy.default_days) | (status == policy.deceased_status) | bankrupt
    per_contract = tape.groupBy("as_of_date", "orderid").agg(
        F.count(F.lit(1)).alias("n"), F.first("spv").alias("spv"), F.first("balance").alias("balance"),
        F.first(F.when(dq, F.col("spv"))).alias("dq_spv"),
        F.first(F.when(default, F.col("spv"))).alias("default_spv"))
    return per_contract.groupBy("as_of_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("contracts"),
        _sum0(F.col("spv")).alias("total_spv"), _sum0(F.col("balance")).alias("total_balance"),
        _sum0(F.col("dq_spv")).alias("delinquent_spv"), _sum0(F.col("default_spv")).alias("defaulted_spv"))


def roll_rates(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Contracts and day-t spv moving between delinquency states from one day to the next."""
    staged = tape.withColumn("state", delinquency_state(policy))
    pairs = day_pairs(staged, ("state", "spv"))
    moved = pairs.where(F.col("on_day") & F.col("on_prev"))
    return moved.groupBy("as_of_date", "prev_as_of_date", F.col("prev_state").alias("from_state"),
                         F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("contracts"), _sum0(F.col("spv")).alias("spv"))


def client_totals(tape: DataFrame) -> DataFrame:
    """Total spv per (day, named client), each contract-day once."""
    per_contract = (tape.where(F.col("contracthostid").isNotNull())
                    .groupBy("as_of_date", "contracthostid", "orderid").agg(F.first("spv").alias("spv")))
    return per_contract.groupBy("as_of_date", "contracthostid").agg(_sum0(F.col("spv")).alias("total_spv"))


def top_clients(tape: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` clients with the largest total spv (ties by client id)."""
    w = Window.partitionBy("as_of_date").orderBy(F.col("total_spv").desc(), F.col("contracthostid").asc())
    ranked = client_totals(tape).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("as_of_date", "rank", "contracthostid", "total_spv")


def delinquency_quantiles(tape: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p90 and p99 of days past due per day and named client.

    ``percentile_approx`` returns values that occur in the group with a rank
    error of at most n / ``accuracy`` (0.1% by default, well inside a 1%
    tolerance); its summary per group stays small, and summaries merge
    across tasks, so a large client is aggregated map-side. n is exact.
    """
    per_contract = (tape.where(F.col("pcpddays").isNotNull() & F.col("contracthostid").isNotNull())
                    .groupBy("as_of_date", "contracthostid", "orderid").agg(F.first("pcpddays").alias("d")))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return per_contract.groupBy("as_of_date", "contracthostid").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "as_of_date", "contracthostid", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_contracts(tape: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Stored rows and an HLL estimate of distinct contracts per day and client.

    The sketch keeps exact coupon lists for small groups and has a relative
    standard error of about 1.04 / 2^(lg_config_k / 2) for large ones (0.4% at
    16). Sketches merge across tasks, so a client with a large share of the
    tape is aggregated map-side like any other.
    """
    return tape.groupBy("as_of_date", "contracthostid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("orderid", lg_config_k)).alias("contracts_approx"))


def sale_pools(tape: DataFrame) -> DataFrame:
    """Per day, buyer and pool: sold contracts and sums of sold amount, balance and spv."""
    per_contract = (tape.where(F.col("soldto").isNotNull())
                    .groupBy("as_of_date", "soldto", "soldpool", "orderid")
                    .agg(F.first("soldamt").alias("soldamt"), F.first("balance").alias("balance"),
                         F.first("spv").alias("spv")))
    return per_contract.groupBy("as_of_date", "soldto", "soldpool").agg(
        F.count(F.lit(1)).alias("contracts"), _sum0(F.col("soldamt")).alias("soldamt_total"),
        _sum0(F.col("balance")).alias("balance_total"), _sum0(F.col("spv")).alias("spv_total"))


def _risk_sums(tape: DataFrame, groups: list[str], policy: EligibilityPolicy) -> DataFrame:
    """Contracts, spv, balance and delinquent / defaulted spv per day and group, copies once."""
    days, status = F.col("pcpddays"), F.upper(F.col("empstatus"))
    bankrupt = F.col("bankrupttype").isNotNull()
    dq = (days > policy.dq_days) & (days <= policy.default_days) & (status != policy.deceased_status) & ~bankrupt
    default = (days > policy.default_days) | (status == policy.deceased_status) | bankrupt
    rows = tape.select("as_of_date", "orderid", *groups, "spv", "balance", "soldto",
                       F.when(dq, F.col("spv")).alias("dq_spv"), F.when(default, F.col("spv")).alias("default_spv"))
    return rows.distinct().groupBy("as_of_date", *groups).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.col("soldto")).alias("sold_contracts"),
        _sum0(F.col("spv")).alias("total_spv"), _sum0(F.col("balance")).alias("total_balance"),
        _sum0(F.col("dq_spv")).alias("delinquent_spv"), _sum0(F.col("default_spv")).alias("defaulted_spv"))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def vintage_delinquency(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Per snapshot day and origination month: exposure and its delinquent and defaulted shares.

    Cohorts compare how loans originated in different months perform at the
    same point in time. A NULL origination date forms its own cohort.
    """
    cohort = tape.withColumn("cohort_month", F.trunc("originationdate", "month"))
    sums = _risk_sums(cohort, ["cohort_month"], policy)
    return sums.select("as_of_date", "cohort_month", "contracts", "total_spv", "delinquent_spv", "defaulted_spv",
                       _share("delinquent_spv", "total_spv").alias("delinquent_share"),
                       _share("defaulted_spv", "total_spv").alias("defaulted_share"))


def client_daily_metrics(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Per snapshot day and client: contracts, sold contracts, exposure, balance and risk spv."""
    return _risk_sums(tape, ["contracthostid"], policy).select(
        "as_of_date", "contracthostid", "contracts", "sold_contracts", "total_spv", "total_balance",
        "delinquent_spv", "defaulted_spv")


def client_scorecard(tape: DataFrame, window_days: int = 30,
                     policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Each named client's latest snapshot day with its exposure, ratios and flag,
    and how many of its snapshot days in the trailing ``window_days`` were eligible.

    Works on per-client daily rows (one per day), so every window holds at
    most one row per snapshot day of one client.
    """
    flags = client_eligibility(tape, policy).where(F.col("contracthostid").isNotNull())
    metrics = client_daily_metrics(tape, policy).where(F.col("contracthostid").isNotNull())
    daily = flags.join(metrics, ["as_of_date", "contracthostid"])
    trailing = (Window.partitionBy("contracthostid").orderBy(F.unix_date("as_of_date"))
                .rangeBetween(-(window_days - 1), 0))
    scored = daily.select(
        "*", F.count(F.lit(1)).over(trailing).alias("days_in_window"),
        F.sum((F.col("spv_eligible") == "Yes").cast("long")).over(trailing).cast("bigint").alias("eligible_days"))
    latest = Window.partitionBy("contracthostid").orderBy(F.col("as_of_date").desc())
    return (scored.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select("contracthostid", "as_of_date", "contracts", "total_spv", "spv_dq", "spv_default",
                    "spv_eligible", "days_in_window", "eligible_days"))


# Jobs over a data-set folder -------------------------------------------------

def portfolio_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily portfolio size and exposure."""
    return daily_summary(read_table(spark, root, "loan_tape"))


def roll_rate_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day delinquency state transitions."""
    return roll_rates(read_table(spark, root, "loan_tape"))


def top_clients_by_spv_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest clients by spv per day."""
    return top_clients(read_table(spark, root, "loan_tape"))


def delinquency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Days-past-due quantiles per day and client."""
    return delinquency_quantiles(read_table(spark, root, "loan_tape"))


def approx_distinct_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct contracts per day and client."""
    return approx_distinct_contracts(read_table(spark, root, "loan_tape"))


def vintage_delinquency_job(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency and default shares by origination cohort and day."""
    return vintage_delinquency(read_table(spark, root, "loan_tape"))


def client_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-client portfolio metrics."""
    return client_daily_metrics(read_table(spark, root, "loan_tape"))


def client_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day scorecard per client with its 30-day eligibility record."""
    return client_scorecard(read_table(spark, root, "loan_tape"))


def sale_pool_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Sold contracts and amounts per day, buyer and pool."""
    return sale_pools(read_table(spark, root, "loan_tape"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

PORTFOLIO_DAILY_SUMMARY_SQL = """
  WITH d AS (SELECT DISTINCT * FROM loan_tape)
  SELECT d.as_of_date, r.rows, CAST(COUNT(DISTINCT d.orderid) AS BIGINT) AS contracts,
    COALESCE(SUM(spv), 0) AS total_spv, COALESCE(SUM(balance), 0) AS total_balance,
    COALESCE(SUM(CASE WHEN pcpddays > 30 AND pcpddays <= 150 AND upper(empstatus) <> 'DECEASED'
                       AND bankrupttype IS NULL THEN spv END), 0) AS delinquent_spv,
    COALESCE(SUM(CASE WHEN pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL
                      THEN spv END), 0) AS defaulted_spv
  FROM d JOIN (SELECT as_of_date, CAST(COUNT(*) AS BIGINT) AS rows FROM loan_tape GROUP BY 1) r
    ON r.as_of_date = d.as_of_date
  GROUP BY d.as_of_date, r.rows"""

ROLL_RATE_MATRIX_SQL = """
  WITH d AS (SELECT DISTINCT as_of_date FROM loan_tape),
  m AS (SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS prev_as_of_date FROM d),
  s AS (SELECT DISTINCT as_of_date, orderid, spv,
          CASE WHEN pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL THEN 'default'
               WHEN pcpddays > 30 AND pcpddays <= 150 AND empstatus IS NOT NULL THEN 'delinquent'
               WHEN pcpddays <= 30 AND empstatus IS NOT NULL THEN 'current' ELSE 'unknown' END AS state
        FROM loan_tape)
  SELECT m.as_of_date, m.prev_as_of_date, p.state AS from_state, c.state AS to_state,
    CAST(COUNT(*) AS BIGINT) AS contracts, COALESCE(SUM(c.spv), 0) AS spv
  FROM m JOIN s c ON c.as_of_date = m.as_of_date
  JOIN s p ON p.as_of_date = m.prev_as_of_date AND p.orderid = c.orderid
  GROUP BY 1, 2, 3, 4"""

TOP_CLIENTS_BY_SPV_SQL = """
  WITH t AS (SELECT as_of_date, contracthostid, COALESCE(SUM(spv), 0) AS total_spv
             FROM (SELECT DISTINCT as_of_date, orderid, contracthostid, spv FROM loan_tape
                   WHERE contracthostid IS NOT NULL) x GROUP BY 1, 2),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY as_of_date ORDER BY total_spv DESC, contracthostid)
                  AS INTEGER) AS rank FROM t)
  SELECT as_of_date, rank, contracthostid, total_spv FROM r WHERE rank <= 10"""

SALE_POOL_SUMMARY_SQL = """
  SELECT as_of_date, soldto, soldpool, CAST(COUNT(DISTINCT orderid) AS BIGINT) AS contracts,
    COALESCE(SUM(soldamt), 0) AS soldamt_total, COALESCE(SUM(balance), 0) AS balance_total,
    COALESCE(SUM(spv), 0) AS spv_total
  FROM (SELECT DISTINCT as_of_date, orderid, soldto, soldpool, soldamt, balance, spv FROM loan_tape
        WHERE soldto IS NOT NULL) x
  GROUP BY 1, 2, 3"""

_RISK_ROWS_SQL = """
  SELECT DISTINCT as_of_date, orderid, contracthostid, date_trunc('month', originationdate) AS cohort_month,
    spv, balance, soldto,
    CASE WHEN pcpddays > 30 AND pcpddays <= 150 AND upper(empstatus) <> 'DECEASED' AND bankrupttype IS NULL
         THEN spv END AS dq_spv,
    CASE WHEN pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL THEN spv END AS default_spv
  FROM loan_tape"""

VINTAGE_DELINQUENCY_SQL = f"""
  SELECT as_of_date, CAST(cohort_month AS DATE) AS cohort_month, CAST(COUNT(*) AS BIGINT) AS contracts,
    COALESCE(SUM(spv), 0) AS total_spv, COALESCE(SUM(dq_spv), 0) AS delinquent_spv,
    COALESCE(SUM(default_spv), 0) AS defaulted_spv,
    CASE WHEN COALESCE(SUM(spv), 0) <> 0 THEN CAST(COALESCE(SUM(dq_spv), 0) AS DOUBLE) / CAST(SUM(spv) AS DOUBLE) END
      AS delinquent_share,
    CASE WHEN COALESCE(SUM(spv), 0) <> 0 THEN CAST(COALESCE(SUM(default_spv), 0) AS DOUBLE) / CAST(SUM(spv) AS DOUBLE) END
      AS defaulted_share
  FROM ({_RISK_ROWS_SQL}) r GROUP BY 1, 2"""

CLIENT_DAILY_METRICS_SQL = f"""
  SELECT as_of_date, contracthostid, CAST(COUNT(*) AS BIGINT) AS contracts,
    CAST(COUNT(soldto) AS BIGINT) AS sold_contracts, COALESCE(SUM(spv), 0) AS total_spv,
    COALESCE(SUM(balance), 0) AS total_balance, COALESCE(SUM(dq_spv), 0) AS delinquent_spv,
    COALESCE(SUM(default_spv), 0) AS defaulted_spv
  FROM ({_RISK_ROWS_SQL}) r GROUP BY 1, 2"""

CLIENT_SCORECARD_SQL = f"""
  WITH sums AS (
    SELECT as_of_date, contracthostid,
      COALESCE(SUM(CASE WHEN pcpddays > 30 AND pcpddays <= 150 AND upper(empstatus) <> 'DECEASED'
                         AND bankrupttype IS NULL THEN spv END), 0) AS dq,
      COALESCE(SUM(CASE WHEN pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL
                        THEN spv END), 0) AS dflt,
      COALESCE(SUM(CASE WHEN pcpddays <= 150 AND upper(empstatus) <> 'DECEASED' AND bankrupttype IS NULL
                        THEN spv END), 0) AS dq_total,
      COALESCE(SUM(spv), 0) AS total
    FROM loan_tape WHERE contracthostid IS NOT NULL GROUP BY 1, 2),
  flags AS (
    SELECT as_of_date, contracthostid,
      CASE WHEN dq = 0 THEN 0.0 ELSE CAST(dq AS DOUBLE) / CAST(dq_total AS DOUBLE) END AS spv_dq,
      CASE WHEN dflt = 0 THEN 0.0 ELSE CAST(dflt AS DOUBLE) / CAST(total AS DOUBLE) END AS spv_default
    FROM sums),
  flagged AS (
    SELECT *, CASE WHEN contracthostid IN ('1040', '2260') OR spv_dq > 0.25 OR spv_default > 0.20
                   THEN 'No' ELSE 'Yes' END AS spv_eligible FROM flags),
  metrics AS (
    SELECT as_of_date, contracthostid, CAST(COUNT(*) AS BIGINT) AS contracts, COALESCE(SUM(spv), 0) AS total_spv
    FROM ({_RISK_ROWS_SQL}) r WHERE contracthostid IS NOT NULL GROUP BY 1, 2),
  daily AS (
    SELECT f.*, m.contracts, m.total_spv,
      CAST(COUNT(*) OVER w AS BIGINT) AS days_in_window,
      CAST(SUM(CASE WHEN f.spv_eligible = 'Yes' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS eligible_days,
      row_number() OVER (PARTITION BY f.contracthostid ORDER BY f.as_of_date DESC) AS rn
    FROM flagged f JOIN metrics m USING (as_of_date, contracthostid)
    WINDOW w AS (PARTITION BY f.contracthostid ORDER BY CAST(f.as_of_date - DATE '1970-01-01' AS BIGINT)
                 RANGE BETWEEN 29 PRECEDING AND CURRENT ROW))
  SELECT contracthostid, as_of_date, contracts, total_spv, spv_dq, spv_default, spv_eligible, days_in_window,
    eligible_days
  FROM daily WHERE rn = 1"""
