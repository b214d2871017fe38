"""How loans perform over time: charge-off losses by age, and where exposure is heading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.operators.portfolio import delinquency_state, roll_rates
from tapekit.operators.snapshots import latest_per_key
from tapekit.policy import EligibilityPolicy
from tapekit.sources.dataset import read_table

STATES = ("current", "delinquent", "default", "unknown")
MONEY_SUM = "decimal(28,2)"


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def loss_performance(tape: DataFrame) -> DataFrame:
    """Charge-off losses of each origination month by months on book.

    Every contract counts once, by its latest row, and loses its charge-off
    balance in the month of its charge-off date. A date before origination
    counts as month 0; one after the tape's last day, or none, as the last
    month. Months without losses have a row too. Contracts without an
    origination date are left out.

    Contracts are summed per cohort and loss month first, so everything after
    that works on a few rows per cohort.
    """
    last_day = F.lit(tape.agg(F.max("as_of_date")).first()[0]).cast("date")
    columns = ("original", "contractual_co", "contractual_co_date", "contractual_co_bal")
    latest = latest_per_key(tape.select("orderid", "as_of_date", "originationdate", *columns))
    age = _months(last_day) - _months(F.col("cohort_month"))
    lost_at = _months(F.col("contractual_co_date")) - _months(F.col("cohort_month"))
    final = F.greatest(age, F.lit(0))
    month = F.greatest(F.least(F.coalesce(lost_at, final), final), F.lit(0))
    sums = (latest.where("originationdate IS NOT NULL")
            .withColumn("cohort_month", F.trunc("originationdate", "month").cast("date"))
            .groupBy("cohort_month", F.when(F.col("contractual_co") == "Y", month).alias("months_on_book"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("original").alias("original"),
                 F.sum("contractual_co_bal").alias("loss")))
    cohorts = (sums.groupBy("cohort_month")
               .agg(F.sum("n").alias("contracts"),
                    F.coalesce(F.sum("original"), F.lit(0)).cast(MONEY_SUM).alias("original_total"))
               .withColumn("months_on_book", F.explode(F.sequence(F.lit(0), final))))
    so_far = Window.partitionBy("cohort_month").orderBy("months_on_book")
    rows = (cohorts.join(sums.select("cohort_month", "months_on_book", "loss"), ["cohort_month", "months_on_book"], "left")
            .withColumn("loss_amount", F.coalesce("loss", F.lit(0)).cast(MONEY_SUM))
            .withColumn("cumulative_loss", F.sum("loss_amount").over(so_far).cast(MONEY_SUM)))
    return rows.select(
        "cohort_month", "months_on_book", "contracts", "original_total", "loss_amount", "cumulative_loss",
        F.when(F.col("original_total") != 0, F.col("cumulative_loss").cast("double")
               / F.col("original_total").cast("double")).alias("cumulative_loss_rate"))


def roll_rate_forecast(tape: DataFrame, steps: int = 30,
                       policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Exposure by delinquency state over the next ``steps`` snapshots.

    Each step moves the latest day's exposure by the share of contracts that
    went from state to state over the whole tape. A state that no contract
    ever left or stayed in keeps its exposure. The driver holds one number per
    pair of states.
    """
    moves = {(r.from_state, r.to_state): r.n for r in
             roll_rates(tape, policy).groupBy("from_state", "to_state").agg(F.sum("contracts").alias("n")).collect()}
    started = {s: sum(moves.get((s, t), 0) for t in STATES) for s in STATES}
    last_day = F.lit(tape.agg(F.max("as_of_date")).first()[0]).cast("date")
    latest = (tape.where(F.col("as_of_date") == last_day)
              .select("orderid", delinquency_state(policy).alias("state"), "spv").distinct()
              .groupBy("state").agg(F.sum("spv").cast("double").alias("spv")).collect())
    exposure = dict.fromkeys(STATES, 0.0) | {r.state: r.spv or 0.0 for r in latest}
    rows = []
    for step in range(steps + 1):
        rows += [(step, state, exposure[state]) for state in STATES]
        exposure = {to: sum(exposure[s] * moves.get((s, to), 0) / started[s] if started[s] else
                            exposure[s] * (s == to) for s in STATES) for to in STATES}
    return tape.sparkSession.createDataFrame(rows, "step int, state string, spv double")


def loss_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Charge-off losses per origination month and months on book."""
    return loss_performance(read_table(spark, root, "loan_tape"))


def roll_rate_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Exposure by delinquency state projected over the next 30 snapshots."""
    return roll_rate_forecast(read_table(spark, root, "loan_tape"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

LOSS_PERFORMANCE_SQL = """
  WITH h AS (SELECT max(as_of_date) AS d FROM loan_tape),
  l AS (SELECT DISTINCT ON (orderid) * FROM loan_tape ORDER BY orderid, as_of_date DESC),
  c AS (SELECT CAST(date_trunc('month', originationdate) AS DATE) AS cohort_month, original, contractual_co = 'Y' AS lost,
          contractual_co_bal AS bal, contractual_co_date AS co,
          greatest(date_diff('month', date_trunc('month', originationdate), (SELECT d FROM h)), 0) AS age
        FROM l WHERE originationdate IS NOT NULL),
  m AS (SELECT *, greatest(least(coalesce(date_diff('month', cohort_month, co), age), age), 0) AS month FROM c),
  g AS (SELECT cohort_month, count(*) AS contracts, coalesce(sum(original), 0) AS original_total, max(age) AS age
        FROM m GROUP BY cohort_month),
  r AS (SELECT cohort_month, unnest(generate_series(0, age)) AS months_on_book, contracts, original_total FROM g),
  s AS (SELECT r.*, coalesce((SELECT sum(bal) FROM m WHERE m.lost AND m.cohort_month = r.cohort_month
                                AND m.month = r.months_on_book), 0) AS loss_amount FROM r),
  t AS (SELECT *, sum(loss_amount) OVER (PARTITION BY cohort_month ORDER BY months_on_book) AS cumulative_loss FROM s)
  SELECT *, CASE WHEN original_total <> 0 THEN CAST(cumulative_loss AS DOUBLE) / CAST(original_total AS DOUBLE) END
    AS cumulative_loss_rate FROM t"""
