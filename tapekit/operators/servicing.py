"""Servicing reports: spells of delinquency, contracts never paid, monthly account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small
from tapekit.operators.ledger import account_level, is_cash
from tapekit.operators.portfolio import delinquency_state
from tapekit.operators.snapshots import one_copy
from tapekit.policy import EligibilityPolicy
from tapekit.sources.dataset import read_table, read_tables

MONEY_SUM = "decimal(28,2)"


def delinquency_episodes(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Each contract's spells of delinquency or default, until a current row ends them.

    Rows of unknown state are ignored. Every row is numbered by the current rows
    before it, so a spell and the row that ends it share a number. A contract
    has one row per snapshot day, which bounds the window.
    """
    rows = one_copy(tape.select("orderid", "as_of_date", "pcpddays", "empstatus", "bankrupttype")).select(
        "orderid", "as_of_date", "pcpddays", delinquency_state(policy).alias("state")).where("state <> 'unknown'")
    current, day = F.col("state") == "current", F.col("as_of_date")
    earlier = Window.partitionBy("orderid").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("_spell", F.coalesce(F.count_if(current).over(earlier), F.lit(0)))
    return numbered.groupBy("orderid", "_spell").agg(
        F.min(F.when(~current, day)).alias("first_day"), F.max(F.when(~current, day)).alias("last_day"),
        F.count_if(~current).alias("snapshots"), F.max(F.when(~current, F.col("pcpddays"))).alias("peak_days"),
        F.bool_or(F.col("state") == "default").alias("reached_default"), F.min(F.when(current, day)).alias("cured_on"),
    ).where("snapshots > 0").drop("_spell")


def never_paid_contracts(tape: DataFrame, accounts: DataFrame, transactions: DataFrame, codes: DataFrame,
                         preloads: DataFrame) -> DataFrame:
    """Contracts of the latest tape day past their first due date without any posted payment.

    Contracts older than the ledger are left out, because their payments may
    lie before it, and so are those without an account. ``staged_amount`` is
    what is staged for them but not posted.
    """
    day, ledger_start = tape.agg(F.max("as_of_date")).first()[0], transactions.agg(F.min("transaction_date")).first()[0]
    columns = ("as_of_date", "orderid", "contracthostid", "originationdate", "firstduedate", "balance")
    due = one_copy(tape.where((F.col("as_of_date") == F.lit(day)) & (F.col("firstduedate") < F.col("as_of_date"))
                              & (F.col("originationdate") >= F.lit(ledger_start))).select(*columns))
    codes, _ = broadcast_if_small(codes.select("transaction_code", "financial_classificiation", "tc_balance_affected1", "action"))
    t, c = account_level(transactions).where("reversal_transrefno = 0").alias("t"), codes.alias("c")
    posted = (t.join(c, F.col("t.transaction_code") == F.col("c.transaction_code"), "left")
              .where(is_cash() & (F.coalesce("c.action", F.lit("")) != "DEBIT"))
              .groupBy("t.acctrefno").agg(F.lit(True).alias("paid")))
    staged = preloads.select("payment_ref", "acctrefno", "preloads").distinct().groupBy("acctrefno").agg(F.sum("preloads").alias("staged"))
    by_contract = (accounts.where("loan_number IS NOT NULL").select("acctrefno", F.col("loan_number").alias("orderid"))
                   .join(posted, "acctrefno", "left").join(staged, "acctrefno", "left")
                   .groupBy("orderid").agg(F.bool_or("paid").alias("paid"), F.sum("staged").alias("staged")))
    amount = F.coalesce("staged", F.lit(0)).cast(MONEY_SUM)
    return due.join(by_contract, "orderid").where("paid IS NULL").select(
        "orderid", "contracthostid", "originationdate", "firstduedate", F.date_diff("as_of_date", "firstduedate").alias("days_since_due"),
        "balance", amount.alias("staged_amount"), (amount <= 0).alias("never_paid"))


def account_statements(transactions: DataFrame, codes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account's months, from its first transaction to the ledger's last month, with running balances.

    Only transactions whose code moves the balance are debits or credits;
    reversed ones are left out and all others are ``unposted``. Transactions
    are summed per account and month before anything is joined or ordered.
    """
    codes, _ = broadcast_if_small(codes.select("transaction_code", "tc_balance_affected1", "action"))
    moves = F.coalesce(F.col("tc_balance_affected1") == "Y", F.lit(False))
    side = (F.when(moves & F.col("action").isin("CHARGE", "DEBIT"), "debits").when(moves & (F.col("action") == "CREDIT"), "credits")
            .otherwise("unposted"))
    entries = transactions.where("reversal_transrefno = 0").join(codes, "transaction_code", "left").select(
        "acctrefno", F.trunc("transaction_date", "month").alias("month"), "transaction_amount", side.alias("side"))
    amounts = ("debits", "credits", "unposted")
    monthly = entries.groupBy("acctrefno", "month").agg(*[F.sum(F.when(F.col("side") == a, F.col("transaction_amount"))).alias(a) for a in amounts])
    last = entries.agg(F.max("month")).first()[0]
    months = monthly.groupBy("acctrefno").agg(F.min("month").alias("first")).select(
        "acctrefno", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, ["acctrefno", "month"], "left").select(
        "acctrefno", "month", *[F.coalesce(a, F.lit(0)).cast(MONEY_SUM).alias(a) for a in amounts])
    so_far = Window.partitionBy("acctrefno").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("debits") - F.col("credits")).over(so_far).cast(MONEY_SUM)
    return filled.withColumn("closing_balance", closing).join(accounts.select("acctrefno", "loan_number"), "acctrefno", "left").select(
        "acctrefno", "month", "loan_number", (F.col("closing_balance") - F.col("debits") + F.col("credits")).cast(MONEY_SUM).alias("opening_balance"),
        "debits", "credits", "closing_balance", "unposted")


# Jobs over a data-set folder -------------------------------------------------

def delinquency_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's spells of delinquency, how deep they went and how they ended."""
    return delinquency_episodes(read_table(spark, root, "loan_tape"))


def never_paid_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Contracts past their first due date on which no payment was ever posted."""
    return never_paid_contracts(*read_tables(spark, root, "loan_tape", "loan_accounts", "loan_transactions", "txn_codes", "payment_preloads"))


def account_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statements of every ledger account."""
    return account_statements(*read_tables(spark, root, "loan_transactions", "txn_codes", "loan_accounts"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

DELINQUENCY_EPISODES_SQL = """
  WITH states AS (
    SELECT DISTINCT orderid, as_of_date, pcpddays,
      CASE WHEN pcpddays > 150 OR upper(empstatus) = 'DECEASED' OR bankrupttype IS NOT NULL THEN 'default'
           WHEN empstatus IS NULL OR pcpddays IS NULL THEN 'unknown' WHEN pcpddays > 30 THEN 'delinquent' ELSE 'current' END AS state
    FROM loan_tape),
  bad AS (
    SELECT s.*, (SELECT MIN(c.as_of_date) FROM states c WHERE c.orderid = s.orderid AND c.state = 'current'
                   AND c.as_of_date > s.as_of_date) AS cured_on
    FROM states s WHERE state IN ('delinquent', 'default'))
  SELECT orderid, MIN(as_of_date) AS first_day, MAX(as_of_date) AS last_day, COUNT(*) AS snapshots, MAX(pcpddays) AS peak_days,
    BOOL_OR(state = 'default') AS reached_default, cured_on
  FROM bad GROUP BY orderid, cured_on"""

NEVER_PAID_CONTRACTS_SQL = """
  WITH due AS (
    SELECT DISTINCT as_of_date, orderid, contracthostid, originationdate, firstduedate, balance FROM loan_tape
    WHERE as_of_date = (SELECT MAX(as_of_date) FROM loan_tape) AND firstduedate < as_of_date
      AND originationdate >= (SELECT MIN(transaction_date) FROM loan_transactions)),
  staged AS (SELECT DISTINCT payment_ref, acctrefno, preloads FROM payment_preloads),
  money AS (
    SELECT orderid, COALESCE((SELECT SUM(preloads) FROM staged WHERE acctrefno IN
      (SELECT acctrefno FROM loan_accounts WHERE loan_number = orderid)), 0) AS staged_amount FROM due)
  SELECT orderid, contracthostid, originationdate, firstduedate, as_of_date - firstduedate AS days_since_due, balance,
    staged_amount, staged_amount <= 0 AS never_paid
  FROM due JOIN money USING (orderid)
  WHERE orderid IN (SELECT loan_number FROM loan_accounts) AND orderid NOT IN (
    SELECT a.loan_number FROM loan_transactions t JOIN loan_accounts a USING (acctrefno)
    LEFT JOIN txn_codes c USING (transaction_code)
    WHERE a.loan_number IS NOT NULL AND t.userdef04 IS NULL AND t.reversal_transrefno = 0 AND c.action IS DISTINCT FROM 'DEBIT'
      AND (transaction_code = 510 OR (financial_classificiation = 'Payments' AND tc_balance_affected1 <> 'N')))"""

ACCOUNT_STATEMENTS_SQL = """
  WITH entries AS (
    SELECT acctrefno, date_trunc('month', transaction_date) AS month, transaction_amount AS amount,
      CASE WHEN tc_balance_affected1 = 'Y' AND action IN ('CHARGE', 'DEBIT') THEN 'd'
           WHEN tc_balance_affected1 = 'Y' AND action = 'CREDIT' THEN 'c' ELSE 'u' END AS side
    FROM loan_transactions LEFT JOIN txn_codes USING (transaction_code) WHERE reversal_transrefno = 0),
  months AS (SELECT DISTINCT month FROM entries UNION
    SELECT unnest(generate_series((SELECT MIN(month) FROM entries), (SELECT MAX(month) FROM entries), INTERVAL 1 MONTH))),
  spans AS (SELECT acctrefno, m.month FROM (SELECT acctrefno, MIN(month) AS first FROM entries GROUP BY 1) f
    JOIN months m ON m.month >= f.first)
  SELECT s.acctrefno, CAST(s.month AS DATE) AS month, ANY_VALUE(a.loan_number) AS loan_number,
    COALESCE(SUM(CASE side WHEN 'd' THEN amount WHEN 'c' THEN -amount END) FILTER (e.month < s.month), 0) AS opening_balance,
    COALESCE(SUM(amount) FILTER (side = 'd' AND e.month = s.month), 0) AS debits,
    COALESCE(SUM(amount) FILTER (side = 'c' AND e.month = s.month), 0) AS credits,
    COALESCE(SUM(CASE side WHEN 'd' THEN amount WHEN 'c' THEN -amount END), 0) AS closing_balance,
    COALESCE(SUM(amount) FILTER (side = 'u' AND e.month = s.month), 0) AS unposted
  FROM spans s JOIN entries e ON e.acctrefno = s.acctrefno AND e.month <= s.month
  LEFT JOIN loan_accounts a ON a.acctrefno = s.acctrefno GROUP BY s.acctrefno, s.month"""
