import datetime as dt
from decimal import Decimal

import pytest

from support import assert_same_rows, duck, rows_like
from tapekit.operators import ledger as lg
from tapekit.sources.dataset import read_tables


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (lg.account_transactions_job, lg.ACCOUNT_TRANSACTIONS_SQL),
    (lg.collateral_transactions_job, lg.COLLATERAL_TRANSACTIONS_SQL),
    (lg.offset_match_job, lg.OFFSET_MATCH_SQL),
    (lg.enrich_transactions_job, lg.ENRICH_TRANSACTIONS_SQL),
    (lg.batch_deposit_totals_job, lg.BATCH_DEPOSIT_TOTALS_SQL),
    (lg.ledger_orphan_audit_job, lg.LEDGER_ORPHAN_AUDIT_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


TXN_SCHEMA = ("transrefno long, acctrefno long, reversal_transrefno long, batch_no long, "
              "transaction_code int, transaction_type int, payment_method_no int, "
              "transaction_amount decimal(18,2), transaction_date date, gl_date date, date_due date, "
              "transaction_reference_no string, payment_method_reference string, user_reference string, "
              "transaction_description string, userdef04 string")


def _txn(spark, rows):
    """Ledger rows made up for the test."""
    d = dt.date(2026, 9, 1)
    full = [(r[0], r[1], r[2], None, r[3], 1, 1, Decimal(r[4]), d, d, d, r[5], r[6], None, "Regular", r[7])
            for r in rows]
    return spark.createDataFrame(full, TXN_SCHEMA)


def test_offsets_multiply_and_reversed_offsets_do_not_count(spark):
    # transrefno, acct, reversal, code, amount, ref, payment ref, item slot
    txns = _txn(spark, [
        (1, 7, 0, 200, "10.00", "R1", None, None),   # two live offsets
        (2, 7, 0, 520, "1.00", "X1", "R1", None),
        (3, 7, 0, 522, "1.00", "X2", "R1", None),
        (4, 7, 0, 200, "20.00", "R2", None, None),   # only a reversed offset
        (5, 7, 9, 520, "1.00", "X3", "R2", None),
        (6, 8, 0, 200, "30.00", "R1", None, None),   # same reference, other account
        (7, 7, 0, 200, "40.00", "R9", None, "15"),   # item-level row
    ])
    got = {r.transrefno: (r.offset_count, r.preload_amount) for r in lg.offset_match(txns).collect()}
    assert got[1] == (2, Decimal("0.00"))
    assert got[4] == (0, Decimal("20.00"))
    assert got[6] == (0, Decimal("30.00"))
    assert 7 not in got


def test_item_key_is_exact_decimal_text(spark):
    txns = _txn(spark, [(1, 1, 0, 100, "1.00", "a", None, "15"), (2, 1, 0, 100, "1.00", "b", None, "015"),
                        (3, 1, 0, 100, "1.00", "c", None, "15 "), (4, 1, 0, 100, "1.00", "d", None, "")])
    items = spark.createDataFrame([(15,)], "collateral_id long")
    assert [r.transrefno for r in lg.collateral_transactions(items, txns).collect()] == [1]


def _codes(spark, small):
    """Made-up codes: a payment, one that leaves the balance alone, a fee, an excluded one, and an offset."""
    like, = read_tables(spark, small, "txn_codes")
    return rows_like(spark, like, [
        {"transaction_code": c, "name": n, "financial_classificiation": f, "tc_balance_affected1": b, "action": "CREDIT"}
        for c, n, f, b in ((200, "PAY", "Payments", "Y"), (210, "MEMO", "Payments", "N"), (300, "FEE", "Fees", "Y"),
                           (400, "NA", "Fees", "Y"), (520, "OFFSET", "Offsets", "Y"))])


def test_cash_fact_rows(spark, small):
    accounts, postings, batches = read_tables(spark, small, "loan_accounts", "gl_postings", "txn_batches")
    txns = _txn(spark, [
        (1, 7, 0, 200, "10.00", "R1", None, None), (2, 7, 0, 520, "1.00", "X1", "R1", None),  # offset once
        (3, 7, 0, 200, "20.00", "R2", None, None),                                          # two ledger lines
        (4, 7, 0, 210, "30.00", "R3", None, None), (5, 7, 0, 300, "40.00", "R4", None, None),  # neither is cash
        (6, 7, 0, 510, "50.00", "R5", None, None),                                          # unknown code, always cash
        (7, 9, 0, 200, "60.00", "R6", None, None), (8, 7, 0, 200, "70.00", "R7", None, "15")])  # no account; item level
    got = lg.cash_transactions(
        rows_like(spark, accounts, [{"acctrefno": 7, "loan_number": "L7"}]), txns, _codes(spark, small),
        rows_like(spark, postings, [{"row_id": i, "transrefno": 3, "gl_credit_string": c} for i, c in enumerate("ab")]),
        batches.limit(0))
    assert sorted((r.transrefno, r.loan_number, r.preload_amount, r.name or "", r.gl_credit_string or "") for r in got.collect()) == [
        (1, "L7", Decimal("0.00"), "PAY", ""), (3, "L7", Decimal("20.00"), "PAY", "a"), (3, "L7", Decimal("20.00"), "PAY", "b"),
        (6, "L7", Decimal("50.00"), "", "")]


def test_customer_fact_rows(spark, small):
    accounts, links, items = read_tables(spark, small, "loan_accounts", "collateral_links", "loan_collateral")
    txns = _txn(spark, [(1, 7, 0, 300, "10.00", "a", None, "15"), (2, 7, 0, 400, "1.00", "b", None, "15"),
                        (3, 7, 0, 300, "2.00", "c", None, "16"), (4, 7, 0, 999, "3.00", "d", None, "15"),
                        (5, 7, 0, 300, "4.00", "e", None, None)])
    charged_off = txns.where("transrefno = 1").selectExpr("* EXCEPT (transrefno, transaction_description)", "6L AS transrefno",
                                                          "'Operational Charge-Off' AS transaction_description")
    got = lg.customer_transactions(
        rows_like(spark, accounts, [{"acctrefno": a, "loan_number": f"L{a}"} for a in (7, 8)]),
        # The item is on two accounts; item 16 has a link but no row.
        rows_like(spark, links, [{"acctrefno": a, "collateral_id": i} for a, i in ((7, 15), (8, 15), (7, 16))]),
        rows_like(spark, items, [{"collateral_id": 15, "userdef18": "vendor"}]), txns.unionByName(charged_off), _codes(spark, small))
    assert sorted((r.customer_trx_line_id, r.purchase_order, r.revenue, r.trans_type, r.userdef18, r.line_type)
                  for r in got.collect()) == [(1, f"L{a}", Decimal("10.00"), "FEE", "vendor", "LINE") for a in (7, 8)]
