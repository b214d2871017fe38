import datetime as dt
from collections import defaultdict

import pytest

from tapekit.operators import demand
from tapekit.sources.dataset import read_table

LAST = dt.date(2026, 10, 7)


def expected(weekly: dict[int, int]) -> tuple[str, float | None, list[float]]:
    """The closest way for one product, from its items by weeks before the latest sale, counted week by week."""
    oldest = max(weekly)

    def mean(half_life: int, since: int) -> float:
        weights = {age: 0.5 ** ((age - since) / half_life) for age in range(since, oldest + 1)}
        return sum(w * weekly.get(age, 0) for age, w in weights.items()) / sum(weights.values())

    if oldest < 4:
        return "mean, half-life 8 weeks", None, [mean(8, 0)] * 4
    ways = {f"mean, half-life {h} weeks": ([mean(h, 4)] * 4, [mean(h, 0)] * 4) for h in (2, 8, 26)}
    if oldest >= 55:
        ways["year before"] = tuple([float(weekly.get(first - i, 0)) for i in range(4)] for first in (55, 51))
    errors = {name: sum(abs(weekly.get(3 - i, 0) - guess[i]) for i in range(4)) / 4 for name, (guess, _) in ways.items()}
    best = min(errors, key=lambda name: (round(errors[name], 6), name))
    return best, errors[best], ways[best][1]


def check(forecast, daily) -> dict:
    last, weekly, got = max(r.day for r in daily), defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for r in daily:
        weekly[r.product][(last - r.day).days // 7] += r["items"]
    for r in sorted(forecast, key=lambda r: r.week_start):
        got[r.product].append(r)
    assert set(got) == set(weekly)
    for product, rows in got.items():
        method, error, items = expected(weekly[product])
        assert [r.week_start for r in rows] == [last + dt.timedelta(days=1 + 7 * i) for i in range(4)]
        assert [r.mean_error for r in rows] == [error if error is None else pytest.approx(error, abs=1e-6)] * 4
        assert {r.method for r in rows} == {method} and [r.forecast_items for r in rows] == pytest.approx(items)
    return {product: rows[0].method for product, rows in got.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_forecast_matches_week_by_week_counting(spark, request, folder):
    root = request.getfixturevalue(folder)
    daily = demand.daily_product_sales(read_table(spark, root, "loan_collateral"),
                                       read_table(spark, root, "loan_transactions"))
    check(demand.product_demand_forecast_job(spark, root).collect(), daily.collect())


def test_each_kind_of_product_gets_its_method(spark):
    """Made-up sales: a yearly peak, a sudden rise, a steady product, a new one and one that is no longer sold."""
    weeks = {"heaters": {age: 40 if age % 52 in (0, 1, 50, 51) else 2 for age in range(110)},
             "fans": {age: 30 if age < 8 else 1 for age in range(60)},
             "chairs": {age: 5 + age % 2 for age in range(50)}, "lamps": {1: 3}, "radios": {70: 9}}
    daily = spark.createDataFrame([(p, LAST - dt.timedelta(days=7 * age), n) for p, sold in weeks.items()
                                   for age, n in sold.items()], "product string, day date, items long")
    methods = check(demand.forecast_demand(daily).collect(), daily.collect())
    assert methods["heaters"] == "year before" and methods["fans"] == "mean, half-life 2 weeks"
    assert demand.forecast_demand(daily.limit(0)).count() == 0


def test_only_standing_sales_of_known_products_count(spark):
    items = spark.createDataFrame([(7, "sofa"), (8, None)], "collateral_id long, userdef06 string")
    lines = [(100, 0, None, "7"), (100, 0, "Sale", " 007 "), (100, 5, "Sale", "7"), (300, 0, "Return", "7"),
             (100, 0, "Operational Charge-Off", "7"), (100, 0, "Sale", "8"), (100, 0, "Sale", "9"), (100, 0, "Sale", None),
             (100, 0, "Sale", "x7")]
    ledger = spark.createDataFrame([(*line, LAST) for line in lines],
                                   "transaction_code int, reversal_transrefno long, transaction_description string, "
                                   "userdef04 string, transaction_date date")
    assert [tuple(r) for r in demand.daily_product_sales(items, ledger).collect()] == [("sofa", LAST, 2)]
