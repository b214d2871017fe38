"""Financed merchandise: returns per vendor, and products financed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import id_text
from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.policy import LedgerRules
from tapekit.sources.dataset import read_tables

SALE_CODE, RETURN_CODE = 100, 300
MONEY_SUM = "decimal(28,2)"
# Products of one account that one task pairs with all others of that account.
PAIRED_PRODUCTS = 1_000


def vendor_returns(accounts: DataFrame, links: DataFrame, collateral: DataFrame, transactions: DataFrame,
                   codes: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Sold and returned items and amounts per vendor, and the share of sales returned.

    Counts the item-level revenue lines once per transaction, however many
    accounts an item is linked to, without reversed ones. Amounts are summed
    per item first, so a large vendor is spread over many tasks.
    """
    known, _ = broadcast_if_small(codes.where(F.col("name") != rules.excluded_code_name).select("transaction_code"))
    financed = links.join(accounts.select("acctrefno"), "acctrefno", "left_semi")
    items = collateral.join(financed, "collateral_id", "left_semi").select(
        id_text(F.col("collateral_id")).alias("userdef04"), F.col("userdef18").alias("vendor"))
    lines = (transactions.where(F.col("transaction_code").isin(SALE_CODE, RETURN_CODE)
                                & (F.col("reversal_transrefno") == 0)
                                & (F.col("transaction_description") != rules.charge_off_description))
             .select("userdef04", "transaction_code", "transaction_amount")
             .join(known, "transaction_code", "left_semi").join(items, "userdef04"))
    sale = F.col("transaction_code") == SALE_CODE
    per_item = lines.groupBy("vendor", "userdef04").agg(
        F.max(sale.cast("long")).alias("sold"), F.max((~sale).cast("long")).alias("returned"),
        F.sum(F.when(sale, F.col("transaction_amount"))).alias("sales"),
        F.sum(F.when(~sale, F.col("transaction_amount"))).alias("returns"))
    totals = per_item.groupBy("vendor").agg(
        F.sum("sold").alias("sold_items"), F.sum("returned").alias("returned_items"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales_amount"),
        F.coalesce(F.sum("returns"), F.lit(0)).cast(MONEY_SUM).alias("returned_amount"))
    rate = F.col("returned_amount").cast("double") / F.col("sales_amount").cast("double")
    return totals.withColumn("return_rate", F.when(F.col("sales_amount") != 0, rate))


def product_affinity(accounts: DataFrame, links: DataFrame, collateral: DataFrame,
                     paired_products: int = PAIRED_PRODUCTS) -> DataFrame:
    """Products that the same accounts financed, with confidence and lift.

    One row per ordered pair held together by an account. Each unordered pair
    is counted once and mirrored after the counting. An account with more than
    ``paired_products`` products is paired in parts, each with all its products.
    """
    holdings = (links.join(accounts.select("acctrefno"), "acctrefno", "left_semi")
                .join(collateral.select("collateral_id", F.col("userdef06").alias("product")), "collateral_id")
                .where("product IS NOT NULL").select("acctrefno", "product").distinct())
    held = materialize(holdings.sparkSession, holdings, "account-products")
    n_accounts = held.select("acctrefno").distinct().count()
    holders, _ = broadcast_if_small(materialize(
        held.sparkSession, held.groupBy("product").agg(F.count(F.lit(1)).alias("n")), "product-accounts"))
    large, _ = broadcast_if_small(materialize(held.sparkSession, held.groupBy("acctrefno").agg(
        F.ceil(F.count(F.lit(1)) / paired_products).alias("parts")).where("parts > 1"), "large-accounts"))
    dealt = held.join(large, "acctrefno", "left").fillna(1, ["parts"])
    lows = dealt.select("acctrefno", F.col("product").alias("low"), F.pmod(F.xxhash64("product"), "parts").alias("part"))
    highs = dealt.select("acctrefno", F.col("product").alias("high"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = (lows.join(highs, ["acctrefno", "part"])
             .where("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("accounts_both")))
    both_ways = pairs.select("accounts_both", F.inline(F.array(
        F.struct(F.col("low").alias("product"), F.col("high").alias("other_product")),
        F.struct(F.col("high").alias("product"), F.col("low").alias("other_product")))))
    counted = (both_ways.join(holders.withColumnRenamed("n", "accounts_product"), "product")
               .join(holders.select(F.col("product").alias("other_product"), F.col("n").alias("accounts_other")),
                     "other_product"))
    both = F.col("accounts_both").cast("double")
    return counted.select(
        "product", "other_product", "accounts_both", "accounts_product",
        (both / F.col("accounts_product")).alias("confidence"),
        (both * n_accounts / (F.col("accounts_product").cast("double") * F.col("accounts_other"))).alias("lift"))


def vendor_return_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchandise sold and returned per vendor."""
    return vendor_returns(*read_tables(spark, root, "loan_accounts", "collateral_links", "loan_collateral",
                                       "loan_transactions", "txn_codes"))


def product_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products financed on the same account."""
    return product_affinity(*read_tables(spark, root, "loan_accounts", "collateral_links", "loan_collateral"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

VENDOR_RETURN_RATES_SQL = """
  WITH t AS (
    SELECT DISTINCT t.transrefno, t.transaction_code AS code, t.transaction_amount AS amount, i.collateral_id,
      i.userdef18 AS vendor
    FROM loan_transactions t JOIN loan_collateral i ON t.userdef04 = CAST(i.collateral_id AS VARCHAR)
    JOIN collateral_links l ON l.collateral_id = i.collateral_id JOIN loan_accounts a ON a.acctrefno = l.acctrefno
    JOIN txn_codes c ON c.transaction_code = t.transaction_code
    WHERE t.transaction_description <> 'Operational Charge-Off' AND c.name <> 'NA' AND t.reversal_transrefno = 0
      AND t.transaction_code IN (100, 300)),
  v AS (SELECT vendor, count(DISTINCT CASE WHEN code = 100 THEN collateral_id END) AS sold_items,
          count(DISTINCT CASE WHEN code = 300 THEN collateral_id END) AS returned_items,
          coalesce(sum(CASE WHEN code = 100 THEN amount END), 0) AS sales_amount,
          coalesce(sum(CASE WHEN code = 300 THEN amount END), 0) AS returned_amount
        FROM t GROUP BY vendor)
  SELECT *, CASE WHEN sales_amount <> 0 THEN CAST(returned_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) END
    AS return_rate FROM v"""

PRODUCT_AFFINITY_SQL = """
  WITH h AS (SELECT DISTINCT a.acctrefno, i.userdef06 AS product FROM loan_accounts a
             JOIN collateral_links l ON l.acctrefno = a.acctrefno JOIN loan_collateral i ON i.collateral_id = l.collateral_id
             WHERE i.userdef06 IS NOT NULL),
  n AS (SELECT product, count(*) AS n FROM h GROUP BY product),
  p AS (SELECT x.product, y.product AS other_product, count(*) AS accounts_both
        FROM h x JOIN h y ON x.acctrefno = y.acctrefno AND x.product <> y.product GROUP BY 1, 2)
  SELECT p.product, p.other_product, accounts_both, x.n AS accounts_product, accounts_both / x.n AS confidence,
    (accounts_both / x.n) / (y.n / (SELECT count(DISTINCT acctrefno) FROM h)) AS lift
  FROM p JOIN n x ON x.product = p.product JOIN n y ON y.product = p.other_product"""
