import datetime as dt
import math
from collections import defaultdict

import pytest

from support import assert_same_rows, duck
from tapekit.operators import checks as ck
from tapekit.operators import portfolio as pf
from tapekit.sources.dataset import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (pf.portfolio_daily_summary_job, pf.PORTFOLIO_DAILY_SUMMARY_SQL),
    (pf.roll_rate_matrix_job, pf.ROLL_RATE_MATRIX_SQL),
    (pf.top_clients_by_spv_job, pf.TOP_CLIENTS_BY_SPV_SQL),
    (pf.sale_pool_summary_job, pf.SALE_POOL_SUMMARY_SQL),
    (pf.vintage_delinquency_job, pf.VINTAGE_DELINQUENCY_SQL),
    (pf.client_daily_metrics_job, pf.CLIENT_DAILY_METRICS_SQL),
    (pf.client_scorecard_job, pf.CLIENT_SCORECARD_SQL),
    (ck.snapshot_readiness_job, ck.SNAPSHOT_READINESS_SQL),
    (ck.freshness_sla_job, ck.FRESHNESS_SLA_SQL),
    (ck.table_row_counts_job, ck.TABLE_ROW_COUNTS_SQL),
    (ck.high_water_mark_job, ck.HIGH_WATER_MARK_SQL),
    (ck.missing_snapshot_days_job, ck.MISSING_SNAPSHOT_DAYS_SQL),
    (ck.volume_guard_job, ck.VOLUME_GUARD_SQL),
    (ck.tape_duplicate_audit_job, ck.TAPE_DUPLICATE_AUDIT_SQL),
    (ck.preload_control_totals_job, ck.PRELOAD_CONTROL_TOTALS_SQL),
    (ck.preload_duplicate_audit_job, ck.PRELOAD_DUPLICATE_AUDIT_SQL),
    (ck.recent_arrivals_job, ck.RECENT_ARRIVALS_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _groups(spark, root):
    """Brute force: distinct contract-day values per (day, client) in plain Python."""
    tape = read_table(spark, root, "loan_tape").select(
        "as_of_date", "contracthostid", "orderid", "pcpddays").collect()
    rows, days, orders = defaultdict(int), defaultdict(dict), defaultdict(set)
    for r in tape:
        rows[(r.as_of_date, r.contracthostid)] += 1
        orders[(r.as_of_date, r.contracthostid)].add(r.orderid)
        if r.pcpddays is not None and r.contracthostid is not None:
            days[(r.as_of_date, r.contracthostid)][r.orderid] = r.pcpddays
    return rows, days, orders


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quantiles_against_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, days, _ = _groups(spark, root)
    got = {(r.as_of_date, r.contracthostid): r for r in pf.delinquency_quantiles_job(spark, root).collect()}
    assert set(got) == set(days)
    for key, per_order in days.items():
        values = sorted(per_order.values())
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n, (key, q, v, target)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_distinct_against_exact(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows, _, orders = _groups(spark, root)
    got = {(r.as_of_date, r.contracthostid): r for r in pf.approx_distinct_contracts_job(spark, root).collect()}
    assert set(got) == set(rows)
    for key, ids in orders.items():
        exact = len(ids)
        assert got[key].rows == rows[key]
        if exact <= 10:
            assert got[key].contracts_approx == exact
        else:
            assert abs(got[key].contracts_approx - exact) <= 0.05 * exact


def test_readiness_cases(spark):
    tape = spark.createDataFrame([(dt.date(2026, 10, 8),)], "as_of_date date")
    empty = spark.createDataFrame([], "as_of_date date")
    assert ck.readiness(tape, "2026-10-09").first().ready is True
    assert ck.readiness(tape, "2026-10-10").first().ready is False
    assert ck.readiness(tape, "2026-10-08").first().ready is False
    row = ck.readiness(empty, "2026-10-09").first()
    assert row.ready is False and row.latest_key is None
