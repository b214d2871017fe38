"""Pool reports against SQL, their laws, and a hand-worked schedule."""

import datetime as dt
from decimal import Decimal

import pytest

from support import assert_same_rows, duck, rows_like
from tapekit.operators import pools
from tapekit.sources.dataset import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (pools.pool_balance_movement_job, pools.POOL_BALANCE_MOVEMENT_SQL),
    (pools.pool_cash_flow_schedule_job, pools.POOL_CASH_FLOW_SCHEDULE_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_movements_add_up(spark, small):
    moved = pools.pool_balance_movement_job(spark, small)
    assert moved.where("closing_balance <> opening_balance + entered_balance - left_balance - paid_down").isEmpty()


def test_hand_worked_schedule(spark, small):
    """10.00 in three monthly payments from 31 January; 5.00 in three semimonthly ones; one charged off."""
    tape = rows_like(spark, read_table(spark, small, "loan_tape"), [
        {"as_of_date": dt.date(2027, 1, 1), "orderid": o, "soldpool": "P", "balance": Decimal(b), "payfreq": f,
         "nextduedate": dt.date(2027, 1, d), "remainingpayments": 3, "contractual_co": c}
        for o, b, f, d, c in (("A", "10.00", "Monthly", 31, None), ("B", "5.00", "Semimonthly", 20, "N"), ("C", "7.00", "Weekly", 5, "Y"))])
    got = {r.month: (r.payments, r.amount, r.outstanding) for r in pools.pool_cash_flows(tape).collect()}
    money = Decimal
    assert got == {dt.date(2027, 1, 1): (2, money("4.99"), money("10.01")), dt.date(2027, 2, 1): (3, money("6.67"), money("3.34")),
                   dt.date(2027, 3, 1): (1, money("3.34"), money("0.00")), None: (0, money("7.00"), money("0.00"))}
