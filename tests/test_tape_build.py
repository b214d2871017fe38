"""The built tape day, against hand-worked rows and the data set's promises."""

import datetime as dt
from decimal import Decimal

import pytest

from support import rows_like
from tapekit.operators import build
from tapekit.operators.reconcile import reconcile_tape
from tapekit.plans import load
from tapekit.policy import TAPE_COLUMNS
from tapekit.sources.dataset import read_table, read_tables
from tapekit.sources.warehouse import create_table

INPUTS = ("contract_source", "loan_accounts", "payment_preloads", "contract_mods", "loan_tape")


def made_up_inputs(spark, small):
    """A few contracts cut from the data set's schemas: A with two accounts, B new, C last seen long ago."""
    source, accounts, preloads, mods, tape = read_tables(spark, small, *INPUTS)

    day, money = dt.date, Decimal
    return (
        rows_like(spark, source, [{"ORDERID": o, "SOLDTO": s, "SOLDAMT": money(a), "BALANCE": money(b), "CONTRACTVERSION": money(2)}
                      for o, s, a, b in (("A", "X", "10.50", "50.00"), ("B", None, "0.00", "70.00"), ("C", "Y", "1.00", "0.00"))]),
        rows_like(spark, accounts, [{"acctrefno": a, "loan_number": n} for a, n in ((12, "A"), (9, "A"), (30, "A "), (40, None), (50, "C"))]),
        rows_like(spark, preloads, [{"imp_date": d, "acctrefno": a, "payment_ref": r, "preloads": p} for d, a, r, p in (
            (day(2026, 10, 9), 12, "p1", money("5.00")), (day(2026, 10, 9), 12, "p1", money("5.00")),
            (day(2026, 10, 9), 9, "p2", money("-1.25")), (day(2026, 10, 9), 9, "p3", None),
            (day(2026, 10, 8), 9, "p4", money("8.00")), (day(2026, 10, 9), 30, "p5", money("9.00")))]),
        rows_like(spark, mods, [{"MOD_ID": 1, "ORDERID": "C"}, {"MOD_ID": 1, "ORDERID": "C"}]),
        rows_like(spark, tape, [{"as_of_date": d, "orderid": o, "account_name": n, "balance": money(b), "spv": money(s), "pcpddays": p}
                    for d, o, n, b, s, p in (
                        (day(2026, 10, 7), "A", "new name", "100.00", "80.00", 3.0), (day(2026, 10, 7), "A", "new name", "100.00", "80.00", 3.0),
                        (day(2026, 10, 6), "A", "old name", "100.00", "90.00", 2.0), (day(2026, 9, 8), "C", "long ago", "0.00", "0.00", 0.0),
                        (day(2026, 9, 7), "C", "longer ago", "5.00", "5.00", 9.0), (day(2026, 10, 8), "B", "of the day itself", "1.00", "1.00", 1.0))]))


def test_hand_worked_day(spark, small):
    built = build.build_tape_day(*made_up_inputs(spark, small), "2026-10-09")
    assert built.columns == list(TAPE_COLUMNS) and built.dtypes == read_table(spark, small, "loan_tape").dtypes
    got = {r.orderid: (r.accountid, r.preloads, r.modification_flg, r.account_name, r.soldto, r.soldamt, r.balance, r.spv,
                       r.pcpddays, r.contractversion, r.as_of_date) for r in built.collect()}
    day, money = dt.date(2026, 10, 8), Decimal
    assert got == {
        "A": ("9", money("3.75"), "0", "new name", "X", money("10.50"), money("50.00"), money("40.00"), 4.0, 2, day),
        "B": (None, money("0.00"), "0", None, None, money("0.00"), money("70.00"), money("70.00"), None, 2, day),
        "C": ("50", money("0.00"), "1", "long ago", "Y", money("1.00"), money("0.00"), money("0.00"), 0.0, 2, day)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rerun_replaces_the_day(spark, request, scratch, folder):
    inputs = read_tables(spark, request.getfixturevalue(folder), *INPUTS)
    table = f"built_twice_{folder}"
    create_table(spark, table, inputs[-1].schema, f"{scratch}/tape", partition_by=("as_of_date",))
    first = load.publish_built_day(spark, table, *inputs, "2026-10-09")
    rows = spark.table(table).collect()
    assert load.publish_built_day(spark, table, *inputs, "2026-10-09") == first == inputs[0].count()
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, rows))
    assert reconcile_tape(spark.table(table), inputs[0], "2026-10-08", null_safe=True).count() == 0
    # No preloads were staged for this run day.
    assert load.publish_built_day(spark, table, *inputs, "2026-09-24") == 0
    assert spark.table(table).count() == first
