import math
from collections import defaultdict

import pytest

from support import assert_same_rows, duck
from tapekit.operators import merchandise, performance, reconcile
from tapekit.sources.dataset import read_tables


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (performance.loss_performance_job, performance.LOSS_PERFORMANCE_SQL),
    (merchandise.vendor_return_rates_job, merchandise.VENDOR_RETURN_RATES_SQL),
    (merchandise.product_affinity_job, merchandise.PRODUCT_AFFINITY_SQL),
    (reconcile.contract_coverage_job, reconcile.CONTRACT_COVERAGE_SQL),
    (reconcile.sale_change_lag_job, reconcile.SALE_CHANGE_LAG_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_large_accounts_are_paired_in_parts(spark, small):
    tables = read_tables(spark, small, "loan_accounts", "collateral_links", "loan_collateral")
    assert_same_rows(merchandise.product_affinity(*tables, paired_products=1), duck(small), merchandise.PRODUCT_AFFINITY_SQL)


def test_forecast_follows_the_observed_moves(spark):
    """Half of the current contracts became delinquent, and delinquent ones never moved."""
    days = [("a", 1, 10.0), ("b", 1, 10.0), ("a", 2, 10.0), ("b", 2, 60.0), ("b", 2, 60.0)]
    tape = spark.createDataFrame([(f"2026-10-0{d}", o, past_due) for o, d, past_due in days],
                                 "day string, orderid string, pcpddays double").selectExpr(
        "cast(day AS date) AS as_of_date", "orderid", "pcpddays", "'active' AS empstatus",
        "cast(NULL AS string) AS bankrupttype", "cast(100 AS decimal(18,2)) AS spv")
    steps = defaultdict(dict)
    for r in performance.roll_rate_forecast(tape, steps=2).collect():
        steps[r.step][r.state] = r.spv
    assert [steps[i]["current"] for i in range(3)] == [100.0, 50.0, 25.0]
    assert [steps[i]["delinquent"] for i in range(3)] == [100.0, 150.0, 175.0]
    assert all(math.isclose(sum(s.values()), 200.0) and len(s) == 4 for s in steps.values())
