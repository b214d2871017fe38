"""Sold pools: how their balances moved between snapshots, and what is still due from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.operators.snapshots import one_copy, snapshot_days
from tapekit.sources.dataset import read_table

MONEY_SUM = "decimal(28,2)"
# Days between payments, for frequencies that count days.
PAY_DAYS = {"Weekly": 7, "Biweekly": 14}


def pool_balance_movement(tape: DataFrame) -> DataFrame:
    """Each pool's balance on the previous snapshot and on this one, and what moved it.

    Every row of the tape counts for its own day and, as the opening, for the
    next snapshot, so the two days meet in one aggregate and no join is needed.
    """
    rows = one_copy(tape.where("soldto IS NOT NULL").select(
        "as_of_date", "orderid", "soldto", "soldpool", F.coalesce("balance", F.lit(0)).alias("balance")))
    days = snapshot_days(tape)
    steps = tape.sparkSession.createDataFrame(list(zip(days, [*days[1:], None])), "as_of_date date, next_day date")
    first = F.col("as_of_date") == F.lit(days[0] if days else None)
    roles = F.array(F.struct(F.when(~first, F.col("as_of_date")).alias("day"), F.col("balance").alias("closing"), F.lit(None).cast("decimal(18,2)").alias("opening")),
                    F.struct(F.col("next_day").alias("day"), F.lit(None).cast("decimal(18,2)").alias("closing"), F.col("balance").alias("opening")))
    # One row per snapshot day.
    both = rows.join(F.broadcast(steps), "as_of_date").select("orderid", "soldto", "soldpool", F.inline(roles)).where("day IS NOT NULL")
    contracts = both.groupBy("day", "soldto", "soldpool", "orderid").agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    opening, closing = F.col("opening"), F.col("closing")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    return contracts.groupBy(F.col("day").alias("as_of_date"), "soldto", "soldpool").agg(
        total(opening).alias("opening_balance"), total(F.when(opening.isNull(), closing)).alias("entered_balance"),
        total(F.when(closing.isNull(), opening)).alias("left_balance"), total(opening - closing).alias("paid_down"),
        total(closing).alias("closing_balance"))


def pool_cash_flows(tape: DataFrame) -> DataFrame:
    """Payments still due from each pool by month, on the latest snapshot.

    A balance is spread over the remaining payments in whole cents, the last
    one taking the rest. Contracts without a usable schedule are in one row per
    pool without a month.
    """
    day = tape.agg(F.max("as_of_date")).first()[0]
    rows = one_copy(tape.where((F.col("as_of_date") == F.lit(day)) & F.col("soldpool").isNotNull() & (F.col("balance") > 0)).select(
        "orderid", "soldpool", "balance", "payfreq", "nextduedate", "remainingpayments", "contractual_co"))
    known = F.col("payfreq").isin(*PAY_DAYS, "Monthly", "Semimonthly")
    usable = F.coalesce(known & (F.col("remainingpayments") >= 1) & F.col("nextduedate").isNotNull()
                        & ~F.col("contractual_co").eqNullSafe("Y"), F.lit(False))
    n, k, due = F.col("remainingpayments"), F.col("number"), F.col("nextduedate")
    each = F.floor(F.col("balance") * 100 / n).cast("decimal(18,0)") / 100
    date = F.when(F.col("payfreq") == "Monthly", F.add_months(due, k)).when(
        F.col("payfreq") == "Semimonthly", F.date_add(F.add_months(due, F.floor(k / 2).cast("int")), (k % 2) * 15))
    for name, days in PAY_DAYS.items():
        date = date.when(F.col("payfreq") == name, F.date_add(due, k * days))
    payments = rows.where(usable).withColumn("number", F.explode(F.sequence(F.lit(0), n - 1))).select(
        "soldpool", F.trunc(date, "month").alias("month"),
        F.when(k == n - 1, F.col("balance") - each * (n - 1)).otherwise(each).cast(MONEY_SUM).alias("amount"))
    monthly = payments.groupBy("soldpool", "month").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    later = Window.partitionBy("soldpool").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    scheduled = monthly.withColumn("outstanding", F.coalesce(F.sum("amount").over(later), F.lit(0)).cast(MONEY_SUM))
    rest = rows.where(~usable).groupBy("soldpool").agg(F.sum("balance").cast(MONEY_SUM).alias("amount")).select(
        "soldpool", F.lit(None).cast("date").alias("month"), F.lit(0).cast("bigint").alias("payments"), "amount",
        F.lit(0).cast(MONEY_SUM).alias("outstanding"))
    return scheduled.unionByName(rest)


# Jobs over a data-set folder -------------------------------------------------

def pool_balance_movement_job(spark: SparkSession, root: str) -> DataFrame:
    """How each sold pool's balance moved from one snapshot to the next."""
    return pool_balance_movement(read_table(spark, root, "loan_tape"))


def pool_cash_flow_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """Contractual collections still due from each sold pool by month."""
    return pool_cash_flows(read_table(spark, root, "loan_tape"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

POOL_BALANCE_MOVEMENT_SQL = """
  WITH once AS (SELECT DISTINCT as_of_date, orderid, soldto, soldpool, COALESCE(balance, 0) AS balance FROM loan_tape),
  days AS (SELECT as_of_date, LAG(as_of_date) OVER (ORDER BY as_of_date) AS prev FROM (SELECT DISTINCT as_of_date FROM loan_tape) d),
  now AS (SELECT o.* FROM once o JOIN days USING (as_of_date) WHERE prev IS NOT NULL AND soldto IS NOT NULL),
  before AS (SELECT d.as_of_date, o.orderid, o.soldto, o.soldpool, o.balance FROM once o JOIN days d ON d.prev = o.as_of_date
             WHERE soldto IS NOT NULL)
  SELECT COALESCE(n.as_of_date, b.as_of_date) AS as_of_date, COALESCE(n.soldto, b.soldto) AS soldto,
    COALESCE(n.soldpool, b.soldpool) AS soldpool, COALESCE(SUM(b.balance), 0) AS opening_balance,
    COALESCE(SUM(n.balance) FILTER (b.orderid IS NULL), 0) AS entered_balance,
    COALESCE(SUM(b.balance) FILTER (n.orderid IS NULL), 0) AS left_balance,
    COALESCE(SUM(b.balance - n.balance), 0) AS paid_down, COALESCE(SUM(n.balance), 0) AS closing_balance
  FROM now n FULL JOIN before b ON n.as_of_date = b.as_of_date AND n.orderid = b.orderid AND n.soldto = b.soldto
    AND n.soldpool IS NOT DISTINCT FROM b.soldpool
  GROUP BY 1, 2, 3"""

POOL_CASH_FLOW_SCHEDULE_SQL = """
  WITH input AS (
    SELECT DISTINCT orderid, soldpool, balance, payfreq, nextduedate, remainingpayments AS n, COALESCE(contractual_co = 'Y', FALSE) AS off
    FROM loan_tape WHERE as_of_date = (SELECT MAX(as_of_date) FROM loan_tape) AND soldpool IS NOT NULL AND balance > 0),
  usable AS (SELECT * FROM input WHERE NOT off AND n >= 1 AND nextduedate IS NOT NULL
             AND payfreq IN ('Weekly', 'Biweekly', 'Monthly', 'Semimonthly')),
  single AS (SELECT *, unnest(range(n)) AS k, CAST(CAST(balance * 100 AS BIGINT) // n AS DECIMAL(18,2)) / 100 AS share FROM usable),
  dated AS (
    SELECT soldpool, CAST(date_trunc('month', CASE payfreq
        WHEN 'Weekly' THEN nextduedate + to_days(CAST(7 * k AS INT)) WHEN 'Biweekly' THEN nextduedate + to_days(CAST(14 * k AS INT))
        WHEN 'Monthly' THEN nextduedate + to_months(CAST(k AS INT))
        ELSE nextduedate + to_months(CAST(k // 2 AS INT)) + to_days(CAST(15 * (k % 2) AS INT)) END) AS DATE) AS month,
      CAST(CASE WHEN k = n - 1 THEN CAST(balance AS DOUBLE) - share * (n - 1) ELSE share END AS DECIMAL(18,2)) AS amount
    FROM single),
  monthly AS (SELECT soldpool, month, COUNT(*) AS payments, SUM(amount) AS amount FROM dated GROUP BY 1, 2)
  SELECT soldpool, month, payments, amount, COALESCE(SUM(amount) OVER (PARTITION BY soldpool ORDER BY month
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS outstanding FROM monthly
  UNION ALL SELECT soldpool, NULL, 0, SUM(balance), 0 FROM input
  WHERE orderid NOT IN (SELECT orderid FROM usable) GROUP BY soldpool"""
