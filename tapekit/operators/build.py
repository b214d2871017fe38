"""Building a day of the tape from the systems that own its fields.

The contract source gives the sale fields and amounts, the loan accounts the
account id, the staged preloads what is paid but not yet posted, and the
modifications the modification flag. Everything else (names, employment,
dates, ...) is carried over from the contract's latest earlier tape row.

Most contracts are on the snapshot just before the day, so that one is read
first; only contracts missing there are looked up in the older history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import as_date, previous_day
from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.operators.changes import modification_flag
from tapekit.operators.snapshots import latest_per_key

# Tape columns that the contract source owns, with their names there.
FROM_SOURCE = {
    "contracthostid": "CONTRACTHOSTID", "soldto": "SOLDTO", "soldpool": "SOLDPOOL", "soldamt": "SOLDAMT",
    "original": "ORIGINAL", "balance": "BALANCE", "applied_total": "APPLIED", "adjusted_total": "ADJUSTED",
    "credited_total": "CREDITED", "invamt": "INVAMT", "contractual_co_bal": "CONTRACTUAL_CO_BAL",
    "order_cancelled": "ORDER_CANCELLED", "order_shipped": "ORDER_SHIPPED", "order_unshipped": "ORDER_UNSHIPPED",
    "contractversion": "CONTRACTVERSION",
}


def latest_rows_before(tape: DataFrame, day: dt.date | str, keys: DataFrame) -> DataFrame:
    """The latest tape row before ``day`` of each contract in ``keys`` (one column ``orderid``, distinct)."""
    earlier = tape.where(F.col("as_of_date") < F.lit(as_date(day)))
    recent_day = earlier.agg(F.max("as_of_date")).first()[0]
    if recent_day is None:
        return earlier
    on_recent = F.col("as_of_date") == F.lit(recent_day)
    recent = latest_per_key(earlier.where(on_recent))
    missing = materialize(tape.sparkSession, keys.join(recent.select("orderid"), "orderid", "left_anti"), "not-on-tape")
    older_keys, n = broadcast_if_small(missing)
    if not n:
        return recent
    return recent.unionByName(latest_per_key(earlier.where(~on_recent).join(older_keys, "orderid", "left_semi")))


def account_preloads(accounts: DataFrame, preloads: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Per loan number, the smallest account and what was staged for all its accounts on the run date."""
    staged = (preloads.where(F.col("imp_date") == F.lit(as_date(run_date)))
              .select("acctrefno", "payment_ref", "preloads").distinct()
              .groupBy("acctrefno").agg(F.sum("preloads").alias("staged")))
    return (accounts.where("loan_number IS NOT NULL").select("acctrefno", "loan_number").join(staged, "acctrefno", "left")
            .groupBy("loan_number").agg(F.min("acctrefno").alias("acctrefno"), F.sum("staged").alias("staged")))


def build_tape_day(source: DataFrame, accounts: DataFrame, preloads: DataFrame, mods: DataFrame, tape: DataFrame,
                   run_date: dt.date | str) -> DataFrame:
    """The rows of the day before ``run_date``, one per source contract, with all columns of ``tape``.

    ``spv`` keeps the share of the balance that it had on the earlier row (the
    whole balance for a new contract), and days past due grow with the days
    since then. Earlier rows of the built day itself are not read.
    """
    day = previous_day(run_date)
    types = dict(tape.dtypes)
    before = latest_rows_before(tape, day, source.select(F.col("ORDERID").alias("orderid"))).alias("b")
    money = account_preloads(accounts, preloads, run_date).alias("a")
    joined = (modification_flag(source, mods).alias("s").join(before, F.col("s.ORDERID") == F.col("b.orderid"), "left")
              .join(money, F.col("s.ORDERID") == F.col("a.loan_number"), "left"))
    balance, old_balance = F.col("s.BALANCE"), F.col("b.balance")
    share = F.when(old_balance != 0, F.col("b.spv").cast("double") / old_balance.cast("double"))
    since = F.date_diff(F.lit(day), F.col("b.as_of_date"))
    built = {name: F.col(f"s.{own}") for name, own in FROM_SOURCE.items()} | {
        "as_of_date": F.lit(day), "orderid": F.col("s.ORDERID"), "accountid": F.col("a.acctrefno"),
        "preloads": F.coalesce("a.staged", F.lit(0)), "modification_flg": F.col("s.MODIFICATION_FLG"),
        "spv": F.when(share.isNotNull(), F.round(balance.cast("double") * share, 2)).otherwise(balance),
        "pcpddays": F.when(F.col("b.pcpddays") > 0, F.col("b.pcpddays") + since).otherwise(F.col("b.pcpddays"))}
    return joined.select(*[built.get(c, F.col(f"b.{c}")).cast(types[c]).alias(c) for c in tape.columns])
