"""Models over the tape and the preload staging.

* Default propensity: a logistic regression (Spark ML, trained across the
  cluster) that scores each contract's chance of reaching the default state
  within a horizon of days, from its current tape row. Labels come from the
  contract's own later rows; a contract has at most one row per day, so the
  per-contract window is bounded by the number of snapshot days.
* Preload volume forecast: per weekday, a least-squares linear trend of the
  daily payment count and amount, fitted from sums computed by Spark.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize
from tapekit.operators.portfolio import delinquency_state
from tapekit.policy import EligibilityPolicy
from tapekit.sources.dataset import read_table

FEATURES = ("days_past_due", "days_missing", "spv", "balance_ratio", "tenure", "remaining_share",
            "deceased", "status_missing", "bankrupt_flag", "modified")


def contract_features(tape: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """One row per contract-day (copies once) with numeric features and its state.

    Only the columns the features use are read; copies collapse with a hash
    aggregate over those columns.
    """
    rows = tape.select("as_of_date", "orderid", "contracthostid", "pcpddays", "empstatus", "bankrupttype",
                       "spv", "balance", "original", "tenure", "numpmts", "remainingpayments",
                       "modification_flg").distinct()
    def num(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return rows.select(
        "as_of_date", "orderid", "contracthostid",
        delinquency_state(policy).alias("state"),
        num("pcpddays").alias("days_past_due"),
        F.col("pcpddays").isNull().cast("double").alias("days_missing"),
        num("spv").alias("spv"),
        F.when(F.col("original") > 0, num("balance") / num("original")).otherwise(0.0).alias("balance_ratio"),
        num("tenure").alias("tenure"),
        F.when(F.col("numpmts") > 0, num("remainingpayments") / num("numpmts")).otherwise(0.0)
        .alias("remaining_share"),
        (F.upper(F.col("empstatus")) == policy.deceased_status).cast("double").alias("_deceased"),
        F.col("empstatus").isNull().cast("double").alias("status_missing"),
        F.col("bankrupttype").isNotNull().cast("double").alias("bankrupt_flag"),
        (F.col("modification_flg") == "1").cast("double").alias("modified"),
    ).withColumn("deceased", F.coalesce(F.col("_deceased"), F.lit(0.0))).drop("_deceased")


def labelled(features: DataFrame, horizon_days: int) -> DataFrame:
    """Rows not yet in default, labelled 1 if the contract defaults within the horizon.

    Only days whose whole horizon lies inside the tape are labelled.
    """
    day = F.unix_date("as_of_date")
    w = Window.partitionBy("orderid").orderBy(day).rangeBetween(1, horizon_days)
    last_day = features.agg(F.max("as_of_date")).first()[0]
    future = F.max((F.col("state") == "default").cast("double")).over(w)
    return (features.withColumn("label", F.coalesce(future, F.lit(0.0)))
            .where((F.col("state") != "default")
                   & (F.col("as_of_date") <= F.lit(last_day - dt.timedelta(days=horizon_days)))))


@dataclass
class PropensityModel:
    model: PipelineModel
    holdout_auc: float
    train_rows: int
    holdout_rows: int


def train_default_model(tape: DataFrame, horizon_days: int = 7, holdout_days: int = 7,
                        policy: EligibilityPolicy = EligibilityPolicy()) -> PropensityModel:
    """Train on earlier days, measure the area under ROC on the last labelled days.

    A label looks ``horizon_days`` ahead, so as many days between the two
    parts are left out: no training label has seen a held-out day.
    """
    data = materialize(tape.sparkSession, labelled(contract_features(tape, policy), horizon_days), "labelled-days")
    split_day = data.agg(F.max("as_of_date")).first()[0] - dt.timedelta(days=holdout_days)
    train = data.where(F.col("as_of_date") <= F.lit(split_day - dt.timedelta(days=horizon_days)))
    holdout = data.where(F.col("as_of_date") > F.lit(split_day))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = holdout.select("label", default_probability(model).alias("score"))
    return PropensityModel(model, binary_auc(scored), train.count(), holdout.count())


def default_probability(model: PipelineModel) -> Column:
    """The fitted model's probability of default as a plain column expression.

    Scoring with the coefficients keeps the work inside whole-stage code
    generation (no per-row model object on the executors).
    """
    lr = model.stages[-1]
    margin = F.lit(float(lr.intercept))
    for name, weight in zip(FEATURES, lr.coefficients.toArray()):
        margin = margin + F.col(name) * F.lit(float(weight))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def binary_auc(scored: DataFrame, bins: int = 10_000) -> float:
    """Area under the ROC curve of (label, score) rows, from a score histogram.

    Scores in [0, 1] are counted per bin and label across the cluster; only
    the histogram (at most 2 * bins rows) reaches the driver. Pairs in the same
    bin count one half, as tied scores do.
    """
    hist = (scored.groupBy(F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int").alias("b"))
            .agg(F.sum(F.col("label")).alias("pos"), F.sum(1.0 - F.col("label")).alias("neg"))
            .orderBy("b").collect())
    negatives_below = 0.0
    area = 0.0
    for row in hist:
        area += row.pos * (negatives_below + 0.5 * row.neg)
        negatives_below += row.neg
    positives = sum(r.pos for r in hist)
    return area / (positives * negatives_below) if positives and negatives_below else float("nan")


def score_latest(model: PipelineModel, tape: DataFrame,
                 policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Each contract's latest tape row scored with its probability of default."""
    features = contract_features(tape, policy)
    w = Window.partitionBy("orderid").orderBy(F.col("as_of_date").desc())
    latest = features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return latest.select("as_of_date", "orderid", "contracthostid", "state",
                         default_probability(model).alias("default_probability"))


def daily_preload_series(preloads: DataFrame) -> DataFrame:
    """Per import date: distinct payments and their amount (copies once)."""
    per_payment = preloads.groupBy("imp_date", "payment_ref").agg(F.first("preloads").alias("amount"))
    return per_payment.groupBy("imp_date").agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))


def forecast_preloads(preloads: DataFrame, days_ahead: int = 5) -> DataFrame:
    """Forecast payments and amount for the next ``days_ahead`` weekday run dates.

    Per weekday, y = a + b * t with t the day number, fitted by least squares
    from sums of t, y, t*y and t*t over past run days (one small aggregate).
    A weekday with a single observation forecasts its value.
    """
    series = daily_preload_series(preloads).withColumn("t", F.unix_date("imp_date").cast("double")) \
        .withColumn("weekday", F.dayofweek("imp_date"))
    fits = series.groupBy("weekday").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("t").alias("st"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        *[F.sum(c).alias(f"s_{c}") for c in ("payments", "amount")],
        *[F.sum(F.col("t") * F.col(c)).alias(f"st_{c}") for c in ("payments", "amount")])
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    coefs = []
    for c in ("payments", "amount"):
        slope = F.when(denom != 0, (F.col("n") * F.col(f"st_{c}") - F.col("st") * F.col(f"s_{c}")) / denom) \
            .otherwise(0.0)
        coefs += [slope.alias(f"b_{c}"), ((F.col(f"s_{c}") - slope * F.col("st")) / F.col("n")).alias(f"a_{c}")]
    fits = fits.select("weekday", *coefs)
    last = series.agg(F.max("imp_date").alias("last"))
    future = (last.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", 3 * days_ahead)))
                          .alias("imp_date"))
              .where(F.dayofweek("imp_date").between(2, 6))
              .orderBy("imp_date").limit(days_ahead))
    joined = future.withColumn("weekday", F.dayofweek("imp_date")).join(F.broadcast(fits), "weekday", "left")
    t = F.unix_date("imp_date").cast("double")
    fitted = F.col("a_payments").isNotNull()  # a weekday without history has no forecast
    return joined.select(
        "imp_date", F.date_format("imp_date", "EEEE").alias("day_name"),
        F.when(fitted, F.greatest(F.lit(0.0), F.col("a_payments") + F.col("b_payments") * t))
        .alias("forecast_payments"),
        F.when(fitted, F.greatest(F.lit(0.0), F.col("a_amount") + F.col("b_amount") * t))
        .alias("forecast_amount"))


# Jobs over a data-set folder -------------------------------------------------

def default_propensity_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the default model on the tape and score each contract's latest row."""
    tape = read_table(spark, root, "loan_tape")
    trained = train_default_model(tape)
    return score_latest(trained.model, tape).withColumn("holdout_auc", F.lit(trained.holdout_auc))


def preload_volume_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the next five run days' preload payments and amount."""
    return forecast_preloads(read_table(spark, root, "payment_preloads"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

PRELOAD_VOLUME_FORECAST_SQL = """
  WITH daily AS (
    SELECT imp_date, CAST(COUNT(*) AS DOUBLE) AS payments, CAST(COALESCE(SUM(preloads), 0) AS DOUBLE) AS amount,
      CAST(imp_date - DATE '1970-01-01' AS DOUBLE) AS t, dayofweek(imp_date) AS wd
    FROM (SELECT DISTINCT ON (imp_date, payment_ref) imp_date, payment_ref, preloads FROM payment_preloads) p
    GROUP BY imp_date),
  fit AS (
    SELECT wd, COALESCE(regr_slope(payments, t), 0) AS bp, COALESCE(regr_slope(amount, t), 0) AS ba,
      avg(payments) AS mp, avg(amount) AS ma, avg(t) AS mt
    FROM daily GROUP BY wd),
  future AS (
    SELECT CAST(d AS DATE) AS imp_date
    FROM (SELECT max(imp_date) AS last FROM daily) l, generate_series(l.last + 1, l.last + 15, INTERVAL 1 DAY) g(d)
    WHERE dayofweek(CAST(d AS DATE)) BETWEEN 1 AND 5
    ORDER BY 1 LIMIT 5)
  SELECT f.imp_date, dayname(f.imp_date) AS day_name,
    CASE WHEN fit.wd IS NOT NULL THEN greatest(0.0, fit.mp + fit.bp * (CAST(f.imp_date - DATE '1970-01-01' AS DOUBLE)
                                                                     - fit.mt)) END AS forecast_payments,
    CASE WHEN fit.wd IS NOT NULL THEN greatest(0.0, fit.ma + fit.ba * (CAST(f.imp_date - DATE '1970-01-01' AS DOUBLE)
                                                                     - fit.mt)) END AS forecast_amount
  FROM future f LEFT JOIN fit ON fit.wd = dayofweek(f.imp_date)"""
