"""Servicing reports against SQL, and a hand-worked contract."""

import datetime as dt

import pytest

from support import assert_same_rows, duck, rows_like
from tapekit.operators import servicing as sv
from tapekit.sources.dataset import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sv.delinquency_episodes_job, sv.DELINQUENCY_EPISODES_SQL),
    (sv.never_paid_contracts_job, sv.NEVER_PAID_CONTRACTS_SQL),
    (sv.account_statements_job, sv.ACCOUNT_STATEMENTS_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_spells_of_a_hand_worked_contract(spark, small):
    """Days past due per day; None is an unknown state, and day 6 is missing."""
    days = {1: 40.0, 2: 40.0, 3: 0.0, 4: 0.0, 5: 31.0, 7: None, 8: 151.0, 9: 60.0, 10: 30.0, 11: 35.0}
    tape = rows_like(spark, read_table(spark, small, "loan_tape"), [
        {"as_of_date": dt.date(2026, 9, d), "orderid": "A", "pcpddays": p, "empstatus": "active"} for d, p in [*days.items(), (2, 40.0)]])
    got = sorted((r.first_day.day, r.last_day.day, r.snapshots, r.peak_days, r.reached_default, r.cured_on and r.cured_on.day)
                 for r in sv.delinquency_episodes(tape).collect())
    assert got == [(1, 2, 2, 40.0, False, 3), (5, 9, 3, 151.0, True, 10), (11, 11, 1, 35.0, False, None)]
