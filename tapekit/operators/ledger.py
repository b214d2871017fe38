"""Facts built from the loan ledger.

Inputs: loan accounts, collateral links and items, ledger transactions, the
code attribute table, general-ledger (GL) lines and deposit batches.

* Item-level rows are transactions whose text slot ``userdef04`` holds the
  financed item's id as plain decimal text; account-level rows have it NULL.
* An *offset* of a payment is a non-reversed transaction with an offset code
  on the same account whose ``payment_method_reference`` names the payment's
  ``transaction_reference_no``. A payment with no offset is still a *preload*.

Plans: the small dimension side (accounts, links, items) is joined first so
the ledger is shuffled once; the code table is broadcast after a size check;
offsets are pre-aggregated per (account, reference) where only their number
matters. Skewed keys are left to adaptive execution's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import id_text
from tapekit.functions.joins import broadcast_if_small
from tapekit.policy import LedgerRules
from tapekit.session import work_root
from tapekit.sources.dataset import read_table, read_tables
from tapekit.sources.warehouse import ensure_table, replace_table

MONEY = "decimal(18,2)"


def account_level(transactions: DataFrame) -> DataFrame:
    """Transactions without an item reference (an empty string is a reference)."""
    return transactions.where(F.col("userdef04").isNull())


def account_transactions(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Account-level transactions of known accounts, with the account's loan number."""
    t = account_level(transactions)
    a = accounts.select("acctrefno", "loan_number")
    return t.join(a, "acctrefno").select(
        "transrefno", "acctrefno", "loan_number", "transaction_code", "transaction_amount",
        "transaction_date")


def collateral_transactions(collateral: DataFrame, transactions: DataFrame) -> DataFrame:
    """Item-level transactions matched to their item through the text slot.

    The item id is written as plain decimal text; leading zeros, spaces or
    other text in the slot never match.
    """
    items = collateral.select("collateral_id", id_text(F.col("collateral_id")).alias("item_key"))
    t = transactions.where(F.col("userdef04").isNotNull()).select(
        "transrefno", "acctrefno", "transaction_code", "transaction_amount", "userdef04")
    return t.join(items, t["userdef04"] == items["item_key"]).select(
        "transrefno", "collateral_id", "acctrefno", "transaction_code", "transaction_amount")


def customer_transactions(accounts: DataFrame, links: DataFrame, collateral: DataFrame,
                          transactions: DataFrame, codes: DataFrame,
                          rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Item-level revenue lines: one row per (link row, matching transaction).

    Operational charge-offs and the excluded code name are dropped; a NULL
    description or name drops the row too. An item linked to two accounts, or
    a repeated link row, repeats its transactions.
    """
    kept_codes = codes.where(F.col("name") != rules.excluded_code_name)
    kept_codes, _ = broadcast_if_small(kept_codes)
    dims = (accounts.select("acctrefno", "loan_number")
            .join(links.select("acctrefno", "collateral_id"), "acctrefno")
            .join(collateral, "collateral_id")
            .withColumn("item_key", id_text(F.col("collateral_id"))))
    txns = transactions.where(F.col("userdef04").isNotNull()
                              & (F.col("transaction_description") != rules.charge_off_description))
    t, d, c = txns.alias("t"), dims.alias("d"), kept_codes.alias("c")
    joined = (t.join(c, F.col("t.transaction_code") == F.col("c.transaction_code"))
              .join(d, F.col("t.userdef04") == F.col("d.item_key")))
    return joined.select(
        F.col("d.loan_number").alias("purchase_order"),
        F.col("t.transaction_reference_no").alias("trx_number"),
        F.col("t.transaction_code").alias("cust_trx_type_id"),
        F.col("c.set_of_books_id"),
        F.col("t.transaction_date").alias("trx_date"),
        F.col("c.account_class"),
        F.col("d.acctrefno").alias("customer_trx_id"),
        F.col("t.transrefno").alias("customer_trx_line_id"),
        F.col("c.name").alias("trans_type"),
        F.col("c.code_description").alias("tran_desc"),
        F.col("c.trans_type").alias("tran_type_code"),
        F.col("d.userdef14").alias("reason_code"),
        F.col("c.action"),
        F.col("d.userdef04").alias("inventory_item_id"),
        F.col("d.userdef03").alias("line_id"),
        F.col("d.userdef19").alias("oe_line_id"),
        F.col("d.userdef06").alias("description"),
        F.col("t.transaction_date").alias("posted"),
        F.col("t.gl_date").alias("revenue_gl_date"),
        F.col("t.transaction_amount").alias("revenue"),
        F.col("d.userdef04").alias("warrenty_item"),
        F.col("d.userdef08").alias("display_price"),
        F.lit("LINE").alias("line_type"),
        F.col("c.transaction_code"),
        F.col("c.base_classification"),
        F.col("c.type"),
        F.col("d.userdef11"),
        F.col("d.userdef18"),
    )


def offsets(transactions: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Non-reversed offset transactions: (acctrefno, reference they offset, transrefno)."""
    return transactions.where(F.col("transaction_code").isin(*rules.offset_codes)
                              & (F.col("reversal_transrefno") == 0)).select(
        "acctrefno", F.col("payment_method_reference").alias("offset_reference"),
        F.col("transrefno").alias("offset_transrefno"))


def offset_match(transactions: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Per account-level transaction: its number of offsets and its preload amount.

    Offsets are counted per (account, reference) before the join, so a payment
    meets at most one row and nothing fans out.
    """
    counts = offsets(transactions, rules).groupBy("acctrefno", "offset_reference").agg(
        F.count(F.lit(1)).alias("offset_count"))
    t = account_level(transactions).alias("t")
    o = counts.alias("o")
    joined = t.join(o, (F.col("t.acctrefno") == F.col("o.acctrefno"))
                    & (F.col("t.transaction_reference_no") == F.col("o.offset_reference")), "left")
    n = F.coalesce(F.col("o.offset_count"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("t.transrefno"), F.col("t.acctrefno"), n.alias("offset_count"),
        F.when(n == 0, F.col("t.transaction_amount")).otherwise(F.lit(0).cast(MONEY))
        .cast(MONEY).alias("preload_amount"))


def is_cash(rules: LedgerRules = LedgerRules()) -> Column:
    """Whether a transaction ``t`` with its code ``c``, if known, is a payment that changes the balance."""
    return (((F.col("c.financial_classificiation") == rules.payments_class)
             & (F.col("c.tc_balance_affected1") != rules.balance_not_affected))
            | (F.col("t.transaction_code") == rules.always_cash_code))


def cash_transactions(accounts: DataFrame, transactions: DataFrame, codes: DataFrame,
                      gl_postings: DataFrame, batches: DataFrame,
                      rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Account-level payments with preload amount, code attributes, GL lines and batch.

    Grain: one row per (transaction, GL line or none, offset or none). Several
    GL lines or offsets multiply a payment's row, so summing amounts over this
    fact double-counts; sum ``preload_amount`` per distinct ``transrefno``.
    The keep filter runs before the multiplying joins.
    """
    small_codes, _ = broadcast_if_small(codes)
    small_batches, _ = broadcast_if_small(batches.select("batch_no", "batch_reference", "deposit_date"))
    t = account_level(transactions).alias("t")
    a = accounts.select("acctrefno", "loan_number").alias("a")
    c = small_codes.alias("c")
    # The small code table decides which rows stay, before anything is shuffled.
    payments = (t.join(c, F.col("t.transaction_code") == F.col("c.transaction_code"), "left").where(is_cash(rules))
                .join(a, F.col("t.acctrefno") == F.col("a.acctrefno")))
    g = gl_postings.select(F.col("transrefno").alias("gl_transrefno"), "transcode",
                           "gl_credit_string", "gl_debit_string").alias("g")
    b = small_batches.alias("b")
    o = offsets(transactions, rules).alias("o")
    joined = (payments
              .join(o, (F.col("o.acctrefno") == F.col("a.acctrefno"))
                    & (F.col("o.offset_reference") == F.col("t.transaction_reference_no")), "left")
              .join(g, F.col("g.gl_transrefno") == F.col("t.transrefno"), "left")
              .join(b, F.col("b.batch_no") == F.col("t.batch_no"), "left"))
    return joined.select(
        F.col("a.loan_number"), F.col("a.acctrefno"), F.col("t.transrefno"),
        F.col("t.transaction_reference_no"), F.col("t.reversal_transrefno"),
        F.col("t.transaction_code"), F.col("t.transaction_date"), F.col("t.transaction_amount"),
        F.when(F.col("o.offset_transrefno").isNull(), F.col("t.transaction_amount"))
        .otherwise(F.lit(0).cast(MONEY)).cast(MONEY).alias("preload_amount"),
        F.col("c.tc_balance_affected1").alias("loan_balance_1_affected"),
        F.col("t.user_reference"), F.col("t.transaction_type"), F.col("t.gl_date"),
        F.col("t.payment_method_no"), F.col("t.payment_method_reference"), F.col("t.date_due"),
        F.col("c.cust_trx_type_id"), F.col("c.code_description"),
        F.col("c.tc_transaction_description"), F.col("c.trans_type"),
        F.col("c.base_classification"), F.col("c.financial_classificiation"),
        F.col("c.default_status"), F.col("c.name"),
        F.col("g.transcode"), F.col("g.gl_transrefno"),
        F.col("b.batch_no"), F.col("b.batch_reference"), F.col("b.deposit_date"),
        F.col("g.gl_credit_string"), F.col("g.gl_debit_string"),
    )


def enrich_transactions(transactions: DataFrame, codes: DataFrame, gl_postings: DataFrame,
                        batches: DataFrame) -> DataFrame:
    """Every transaction with code attributes, GL lines and batch; unmatched rows kept.

    One row per (transaction, GL line); a transaction without GL lines gives one
    row with NULL GL columns.
    """
    small_codes, _ = broadcast_if_small(codes.select(
        "transaction_code", "name", "financial_classificiation", "tc_balance_affected1"))
    small_batches, _ = broadcast_if_small(batches.select(
        "batch_no", F.col("batch_reference"), F.col("deposit_date")))
    t = transactions.select("transrefno", "transaction_code", "batch_no").alias("t")
    g = gl_postings.select(F.col("row_id").alias("gl_row_id"), F.col("transrefno").alias("gl_ref"),
                           "gl_credit_string", "gl_debit_string").alias("g")
    joined = (t.join(small_codes.alias("c"), F.col("t.transaction_code") == F.col("c.transaction_code"), "left")
              .join(g, F.col("g.gl_ref") == F.col("t.transrefno"), "left")
              .join(small_batches.alias("b"), F.col("b.batch_no") == F.col("t.batch_no"), "left"))
    return joined.select(
        F.col("t.transrefno"), F.col("t.transaction_code"), F.col("c.name"),
        F.col("c.financial_classificiation"), F.col("c.tc_balance_affected1"),
        F.col("g.gl_row_id"), F.col("g.gl_credit_string"), F.col("g.gl_debit_string"),
        F.col("t.batch_no"), F.col("b.batch_reference"), F.col("b.deposit_date"))


def batch_deposit_totals(batches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per deposit batch: number and total amount of transactions posted to it.

    Transactions are summed per batch before the join (map-side partial
    aggregation absorbs a hot batch); empty batches show 0 and 0.00.
    """
    sums = (transactions.where(F.col("batch_no").isNotNull()).groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("transaction_amount").alias("amount")))
    joined = batches.select("batch_no", "batch_reference", "deposit_date").join(sums, "batch_no", "left")
    return joined.select(
        "batch_no", "batch_reference", "deposit_date",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


def orphan_audit(transactions: DataFrame, codes: DataFrame, batches: DataFrame,
                 links: DataFrame, collateral: DataFrame, gl_postings: DataFrame,
                 preloads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counts of dangling references, one row per named check (0 when none).

    Each check is an anti join counted as stored rows (repeats included).
    """
    small_codes, _ = broadcast_if_small(codes.select("transaction_code"))
    small_batches, _ = broadcast_if_small(batches.select("batch_no"))
    items = collateral.select("collateral_id", id_text(F.col("collateral_id")).alias("item_key"))
    checks = {
        "unknown_code": transactions.join(small_codes, "transaction_code", "left_anti"),
        "unknown_batch": transactions.where(F.col("batch_no").isNotNull())
                                     .join(small_batches, "batch_no", "left_anti"),
        "missing_collateral": links.join(collateral.select("collateral_id"), "collateral_id", "left_anti"),
        "orphan_gl": gl_postings.join(transactions.select("transrefno"), "transrefno", "left_anti"),
        "unmatched_item_ref": transactions.where(F.col("userdef04").isNotNull()).join(
            items, transactions["userdef04"] == items["item_key"], "left_anti"),
        "unknown_account": preloads.join(accounts.select("acctrefno"), "acctrefno", "left_anti"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")
             for name, df in checks.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Jobs over a data-set folder -------------------------------------------------

def _fact_table(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    """Replace the rows of fact table ``name`` with ``df``; create it on first use."""
    location = f"{warehouse or work_root(spark) + '/tapekit/warehouse'}/{name}"
    ensure_table(spark, name, df.schema, location)
    replace_table(spark, df, name)
    return spark.table(name)


def customer_transaction_fact_job(spark: SparkSession, root: str, table: str = "customer_transaction_fact",
                                  warehouse: str | None = None) -> DataFrame:
    """Rebuild the item-level revenue fact table and return its rows."""
    accounts, links, collateral, txns, codes = read_tables(
        spark, root, "loan_accounts", "collateral_links", "loan_collateral", "loan_transactions", "txn_codes")
    fact = customer_transactions(accounts, links, collateral, txns, codes)
    return _fact_table(spark, fact, table, warehouse)


def cash_transaction_fact_job(spark: SparkSession, root: str, table: str = "cash_transaction_fact",
                              warehouse: str | None = None) -> DataFrame:
    """Rebuild the account-level cash fact table and return its rows."""
    accounts, txns, codes, gl, batches = read_tables(
        spark, root, "loan_accounts", "loan_transactions", "txn_codes", "gl_postings", "txn_batches")
    fact = cash_transactions(accounts, txns, codes, gl, batches)
    return _fact_table(spark, fact, table, warehouse)


def account_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Account-level transactions of known accounts."""
    return account_transactions(*read_tables(spark, root, "loan_accounts", "loan_transactions"))


def collateral_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Item-level transactions matched to their items."""
    return collateral_transactions(*read_tables(spark, root, "loan_collateral", "loan_transactions"))


def offset_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Offset count and preload amount per account-level transaction."""
    return offset_match(read_table(spark, root, "loan_transactions"))


def enrich_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its lookups, unmatched rows kept."""
    return enrich_transactions(*read_tables(spark, root, "loan_transactions", "txn_codes",
                                            "gl_postings", "txn_batches"))


def batch_deposit_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amount per deposit batch."""
    return batch_deposit_totals(*read_tables(spark, root, "txn_batches", "loan_transactions"))


def ledger_orphan_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Dangling-reference counts across ledger, staging and lookups."""
    return orphan_audit(*read_tables(spark, root, "loan_transactions", "txn_codes", "txn_batches",
                                     "collateral_links", "loan_collateral", "gl_postings",
                                     "payment_preloads", "loan_accounts"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

ACCOUNT_TRANSACTIONS_SQL = """
  SELECT t.transrefno, t.acctrefno, a.loan_number, t.transaction_code, t.transaction_amount,
         t.transaction_date
  FROM loan_transactions t JOIN loan_accounts a ON a.acctrefno = t.acctrefno
  WHERE t.userdef04 IS NULL"""

COLLATERAL_TRANSACTIONS_SQL = """
  SELECT t.transrefno, c.collateral_id, t.acctrefno, t.transaction_code, t.transaction_amount
  FROM loan_transactions t JOIN loan_collateral c ON t.userdef04 = CAST(c.collateral_id AS VARCHAR)"""

OFFSET_MATCH_SQL = """
  SELECT t.transrefno, t.acctrefno, CAST(COUNT(o.transrefno) AS BIGINT) AS offset_count,
    CASE WHEN COUNT(o.transrefno) = 0 THEN t.transaction_amount ELSE 0.00 END AS preload_amount
  FROM loan_transactions t
  LEFT JOIN loan_transactions o ON o.transaction_code IN (520, 522) AND o.reversal_transrefno = 0
    AND o.acctrefno = t.acctrefno AND o.payment_method_reference = t.transaction_reference_no
  WHERE t.userdef04 IS NULL
  GROUP BY t.transrefno, t.acctrefno, t.transaction_amount"""

ENRICH_TRANSACTIONS_SQL = """
  SELECT t.transrefno, t.transaction_code, c.name, c.financial_classificiation, c.tc_balance_affected1,
    g.row_id AS gl_row_id, g.gl_credit_string, g.gl_debit_string, t.batch_no, b.batch_reference,
    b.deposit_date
  FROM loan_transactions t
  LEFT JOIN txn_codes c ON c.transaction_code = t.transaction_code
  LEFT JOIN gl_postings g ON g.transrefno = t.transrefno
  LEFT JOIN txn_batches b ON b.batch_no = t.batch_no"""

BATCH_DEPOSIT_TOTALS_SQL = """
  SELECT b.batch_no, b.batch_reference, b.deposit_date, CAST(COUNT(t.transrefno) AS BIGINT) AS transactions,
    COALESCE(SUM(t.transaction_amount), 0) AS amount
  FROM txn_batches b LEFT JOIN loan_transactions t ON t.batch_no = b.batch_no
  GROUP BY b.batch_no, b.batch_reference, b.deposit_date"""

LEDGER_ORPHAN_AUDIT_SQL = """
  SELECT 'unknown_code' AS check_name, CAST(COUNT(*) AS BIGINT) AS rows FROM loan_transactions t
    WHERE NOT EXISTS (SELECT 1 FROM txn_codes c WHERE c.transaction_code = t.transaction_code)
  UNION ALL SELECT 'unknown_batch', COUNT(*) FROM loan_transactions t WHERE t.batch_no IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM txn_batches b WHERE b.batch_no = t.batch_no)
  UNION ALL SELECT 'missing_collateral', COUNT(*) FROM collateral_links l
    WHERE NOT EXISTS (SELECT 1 FROM loan_collateral c WHERE c.collateral_id = l.collateral_id)
  UNION ALL SELECT 'orphan_gl', COUNT(*) FROM gl_postings g
    WHERE NOT EXISTS (SELECT 1 FROM loan_transactions t WHERE t.transrefno = g.transrefno)
  UNION ALL SELECT 'unmatched_item_ref', COUNT(*) FROM loan_transactions t WHERE t.userdef04 IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM loan_collateral c WHERE CAST(c.collateral_id AS VARCHAR) = t.userdef04)
  UNION ALL SELECT 'unknown_account', COUNT(*) FROM payment_preloads p
    WHERE NOT EXISTS (SELECT 1 FROM loan_accounts a WHERE a.acctrefno = p.acctrefno)"""
