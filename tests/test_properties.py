"""Randomised checks against plain-Python versions of the rules.

The generated tapes are made up for the tests: a few days, clients and
contracts, NULLs in every rule input, and exact copies of some rows.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapekit.operators import eligibility as el
from tapekit.operators import snapshots as sn

DAYS = [dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 4)]
SCHEMA = ("as_of_date date, orderid string, contracthostid string, pcpddays double, spv decimal(18,2), "
          "empstatus string, bankrupttype string, soldto string, soldpool string, soldamt decimal(18,2)")

row = st.tuples(
    st.sampled_from(DAYS), st.sampled_from(["o1", "o2", "o3", "o4", "o5"]),
    st.sampled_from(["c1", "c2", "1040", None]),
    st.one_of(st.none(), st.sampled_from([0.0, 30.0, 31.0, 150.0, 151.0, 400.0])),
    st.one_of(st.none(), st.integers(min_value=0, max_value=500).map(lambda v: Decimal(v))),
    st.sampled_from(["Active", "deceased", "DECEASED ", None]),
    st.sampled_from([None, None, "CH7", ""]),
    st.sampled_from([None, "B1", "b1"]), st.sampled_from([None, "P1"]),
    st.sampled_from([None, Decimal("1.00"), Decimal("1.01")]),
)


def _tape_rows(raw):
    """One row per (day, contract); some of them stored twice as exact copies."""
    by_key = {}
    for r in raw:
        by_key.setdefault((r[0], r[1]), r)
    rows = list(by_key.values())
    return rows + rows[: len(rows) // 3]


def _flags(rows):
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for day, _, client, days, spv, emp, bk, *_ in rows:
        s = sums[(day, client)]
        status = emp.upper() if emp is not None else None
        clean = status is not None and status != "DECEASED" and bk is None
        value = spv if spv is not None else Decimal(0)
        if days is not None and 30 < days <= 150 and clean:
            s[0] += value
        if (days is not None and days > 150) or status == "DECEASED" or bk is not None:
            s[1] += value
        if days is not None and days <= 150 and clean:
            s[2] += value
        s[3] += value
    out = {}
    for key, (dq, dflt, dq_total, total) in sums.items():
        r_dq = 0.0 if dq == 0 else float(dq) / float(dq_total)
        r_dflt = 0.0 if dflt == 0 else float(dflt) / float(total)
        out[key] = "No" if key[1] == "1040" or r_dq > 0.25 or r_dflt > 0.20 else "Yes"
    return out


def _diffs(rows):
    by_day = defaultdict(dict)
    for r in rows:
        by_day[r[0]][r[1]] = (r[7], r[8], r[9])
    days = sorted(by_day)
    out = set()
    for prev, day in zip(days, days[1:]):
        a, b = by_day[prev], by_day[day]
        out |= {(day, prev, o, "added") for o in b.keys() - a.keys()}
        out |= {(day, prev, o, "removed") for o in a.keys() - b.keys()}
        out |= {(day, prev, o, "sale_changed") for o in a.keys() & b.keys() if a[o] != b[o]}
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_eligibility_matches_rules(spark, raw):
    rows = _tape_rows(raw)
    got = {(r.as_of_date, r.contracthostid): r.spv_eligible
           for r in el.client_eligibility(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _flags(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_day_diff_matches_rules(spark, raw):
    rows = _tape_rows(raw)
    got = {(r.as_of_date, r.prev_as_of_date, r.orderid, r.change_type)
           for r in sn.tape_day_diff(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _diffs(rows)


def _pool(rows):
    """Per day: (total, eligible, unassigned) spv and the eligible client count, by brute force."""
    flags = _flags(rows)
    totals = defaultdict(Decimal)
    for day, _, client, _, spv, *_ in rows:
        totals[(day, client)] += spv if spv is not None else Decimal(0)
    out = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0), 0])
    for (day, client), value in totals.items():
        o = out[day]
        o[0] += value
        if client is None:
            o[2] += value
        elif flags[(day, client)] == "Yes":
            o[1] += value
            o[3] += 1
    return {day: tuple(v) for day, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_eligible_pool_matches_rules(spark, raw):
    rows = _tape_rows(raw)
    result = el.eligible_pool(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.as_of_date: (r.total_spv, r.eligible_spv, r.unassigned_spv, r.eligible_clients) for r in result}
    assert got == _pool(rows)
    for r in result:
        assert (r.eligible_spv + r.excluded_spv + r.delinquency_spv + r.default_spv + r.both_spv
                + r.unassigned_spv) == r.total_spv
