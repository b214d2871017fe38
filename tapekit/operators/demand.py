"""Demand for financed merchandise: items of each product that will be sold in the coming weeks.

Weeks are counted back from the latest sale, so that the last one is never cut
short. Each product is forecast in several ways, as a weighted mean that forgets
old weeks fast, slowly or hardly at all, and by its sales of a year before. Each
way first predicts the latest four weeks from those before them; the one that
came closest makes the forecast (of equally close ones, the first by name). Weeks without a sale count as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize
from tapekit.operators.merchandise import SALE_CODE
from tapekit.policy import LedgerRules
from tapekit.sources.dataset import read_tables

WEEKS_AHEAD = 4
# Weeks after which a sale counts half.
HALF_LIVES = (2, 8, 26)
# The way to forecast a product that is too new to be tested on its own past.
NEW_PRODUCT_HALF_LIFE = 8
YEAR = 52

_FORECAST = "product string, week_start date, forecast_items double, method string, mean_error double"


def daily_product_sales(collateral: DataFrame, transactions: DataFrame,
                        rules: LedgerRules = LedgerRules()) -> DataFrame:
    """``product, day, items``: items sold, without reversed sales and charge-offs.

    The item number on a ledger line is text; leading zeros and spaces around it don't matter.
    """
    item = F.expr("try_cast(trim(userdef04) AS BIGINT)")
    sold = transactions.where((F.col("transaction_code") == SALE_CODE) & (F.col("reversal_transrefno") == 0)
                              & ~F.col("transaction_description").eqNullSafe(rules.charge_off_description))
    products = collateral.where("userdef06 IS NOT NULL").select("collateral_id", F.col("userdef06").alias("product"))
    return (sold.select(item.alias("collateral_id"), F.col("transaction_date").alias("day"))
            .where("collateral_id IS NOT NULL AND day IS NOT NULL").join(products, "collateral_id")
            .groupBy("product", "day").agg(F.count(F.lit(1)).alias("items")))


def _weighted_mean(half_life: int, since: int) -> Column:
    """Mean items a week up to ``since`` weeks ago, from the product's first week on."""
    keep = 0.5 ** (1 / half_life)
    weight = F.pow(F.lit(keep), F.col("age") - since)
    weeks = F.max("age") - since + 1
    total = F.coalesce(F.sum(F.when(F.col("age") >= since, weight * F.col("items"))), F.lit(0.0))
    return F.when(weeks > 0, total * (1 - keep) / (1 - F.pow(F.lit(keep), weeks)))


def _sold(first: int) -> Column:
    """Items of ``WEEKS_AHEAD`` consecutive weeks, the one ``first`` weeks ago and those after it."""
    return F.array(*[F.coalesce(F.sum(F.when(F.col("age") == first - i, F.col("items"))), F.lit(0)).cast("double")
                     for i in range(WEEKS_AHEAD)])


def forecast_demand(daily: DataFrame) -> DataFrame:
    """``product, week_start, forecast_items, method, mean_error`` for the next four weeks.

    ``mean_error`` is the method's mean absolute error a week over the latest
    four weeks, or null for a product first sold within them.
    """
    spark = daily.sparkSession
    daily = materialize(spark, daily, "product-days")
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], _FORECAST)
    weekly = daily.withColumn("age", F.floor(F.datediff(F.lit(last), "day") / 7).cast("int"))
    per_product = weekly.groupBy("product").agg(
        F.max("age").alias("oldest"), _sold(WEEKS_AHEAD - 1).alias("latest"),
        _sold(YEAR - 1).alias("year_before_next"), _sold(YEAR + WEEKS_AHEAD - 1).alias("year_before_latest"),
        *[_weighted_mean(h, 0).alias(f"mean_{h}") for h in HALF_LIVES],
        *[_weighted_mean(h, WEEKS_AHEAD).alias(f"past_{h}") for h in HALF_LIVES])

    def way(name: str, predicted: Column, ahead: Column, usable: Column) -> Column:
        misses = F.zip_with("latest", predicted, lambda sold, guess: F.abs(sold - guess))
        error = F.round(F.aggregate(misses, F.lit(0.0), lambda total, miss: total + miss) / WEEKS_AHEAD, 6)
        return F.when(usable, F.struct(error.alias("mean_error"), F.lit(name).alias("method"), ahead.alias("ahead")))

    tested = [way(f"mean, half-life {h} weeks", F.array_repeat(f"past_{h}", WEEKS_AHEAD),
                  F.array_repeat(f"mean_{h}", WEEKS_AHEAD), F.col("oldest") >= WEEKS_AHEAD) for h in HALF_LIVES]
    tested.append(way("year before", F.col("year_before_latest"), F.col("year_before_next"),
                      F.col("oldest") >= YEAR + WEEKS_AHEAD - 1))
    untested = F.struct(F.lit(None).cast("double").alias("mean_error"),
                        F.lit(f"mean, half-life {NEW_PRODUCT_HALF_LIFE} weeks").alias("method"),
                        F.array_repeat(f"mean_{NEW_PRODUCT_HALF_LIFE}", WEEKS_AHEAD).alias("ahead"))
    best = per_product.select("product", F.coalesce(F.array_min(F.array(*tested)), untested).alias("best"))
    return best.select("product", "best.*").select(
        "product", "mean_error", "method", F.posexplode("ahead").alias("week", "forecast_items")).select(
        "product", F.date_add(F.lit(last), F.col("week") * 7 + 1).alias("week_start"), "forecast_items", "method",
        "mean_error")


def product_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Items of each product expected to be sold in each of the next four weeks."""
    return forecast_demand(daily_product_sales(*read_tables(spark, root, "loan_collateral", "loan_transactions")))
