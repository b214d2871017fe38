import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.operators import eligibility as el
from tapekit.policy import TAPE_COLUMNS


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (el.client_exposure_buckets_job, el.CLIENT_EXPOSURE_BUCKETS_SQL),
    (el.client_risk_ratios_job, el.CLIENT_RISK_RATIOS_SQL),
    (el.client_eligibility_job, el.CLIENT_ELIGIBILITY_SQL),
    (el.eligible_pool_daily_job, el.ELIGIBLE_POOL_DAILY_SQL),
    (el.eligibility_reasons_job, el.ELIGIBILITY_REASONS_SQL),
    (el.eligibility_changes_job, el.ELIGIBILITY_CHANGES_SQL),
    (el.tape_with_eligibility_job, el.TAPE_WITH_ELIGIBILITY_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _edge_tape(spark):
    """One day of rows made up for the test, one client per rule."""
    rows = [  # client, days, spv, empstatus, bankrupttype
        ("a", 30.0, "100", "Active", None),
        ("b", 31.0, "25", "Active", None), ("b", 0.0, "75", "Active", None),
        ("c", 150.0, "26", "Active", None), ("c", 0.0, "74", "Active", None),
        ("d", 151.0, "20", "Active", None), ("d", 0.0, "80", "Active", None),
        ("e", 0.0, "21", "deceased", None), ("e", 0.0, "79", "Active", None),
        ("f", 0.0, "100", "Active", "CH7"),
        ("g", 90.0, "100", None, None),
        ("h", None, "100", "Active", None),
        ("i", 0.0, "0", "Active", None),
        ("1040", 0.0, "100", "Active", None),
        (None, 0.0, "100", "Active", None),
        ("k", 0.0, "100", "Active", ""),
    ]
    data = [(dt.date(2024, 1, 31), f"o{i}", c, d, Decimal(s), e, b) for i, (c, d, s, e, b) in enumerate(rows)]
    return spark.createDataFrame(
        data, "as_of_date date, orderid string, contracthostid string, pcpddays double, "
              "spv decimal(18,2), empstatus string, bankrupttype string")


def test_edge_rules(spark):
    flags = {r.contracthostid: (r.spv_eligible, r.reason) for r in
             el.client_eligibility(_edge_tape(spark)).collect()}
    assert flags == {
        "a": ("Yes", None), "b": ("Yes", None), "c": ("No", "delinquency"),
        "d": ("Yes", None), "e": ("No", "default"), "f": ("No", "default"),
        "g": ("Yes", None), "h": ("Yes", None), "i": ("Yes", None),
        "1040": ("No", "excluded"), None: ("Yes", None), "k": ("No", "default"),
    }


def test_eligible_pool_splits_every_client_once(spark):
    (day,) = el.eligible_pool(_edge_tape(spark)).collect()
    assert (day.clients, day.eligible_clients) == (11, 6)
    assert day.total_spv == Decimal("1100.00")
    assert day.eligible_spv == Decimal("500.00")
    assert (day.excluded_spv, day.delinquency_spv, day.default_spv, day.both_spv) == (
        Decimal("100.00"), Decimal("100.00"), Decimal("300.00"), Decimal("0.00"))
    assert day.unassigned_spv == Decimal("100.00")
    parts = (day.eligible_spv + day.excluded_spv + day.delinquency_spv + day.default_spv
             + day.both_spv + day.unassigned_spv)
    assert parts == day.total_spv
    assert day.eligible_share == pytest.approx(500 / 1100)


def test_with_eligibility_keeps_rows_and_nulls_null_client(spark):
    tape = _edge_tape(spark)
    out = el.with_eligibility(spark, tape)
    assert out.count() == tape.count()
    assert out.columns == tape.columns + ["spv_eligible"]
    assert out.where(F.col("contracthostid").isNull()).select("spv_eligible").first()[0] is None


def test_shuffle_join_path_gives_same_rows(spark, small):
    from tapekit.sources.dataset import read_table
    tape = read_table(spark, small, "loan_tape")
    a = el.with_eligibility(spark, tape).exceptAll(el.with_eligibility(spark, tape, broadcast_max_rows=0))
    assert a.count() == 0


def test_zero_denominator_with_nonzero_numerator_raises(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "x", "z", 0.0, Decimal("5"), "DECEASED", None),
         (dt.date(2024, 1, 1), "y", "z", 0.0, Decimal("-5"), "Active", None)],
        "as_of_date date, orderid string, contracthostid string, pcpddays double, "
        "spv decimal(18,2), empstatus string, bankrupttype string")
    with pytest.raises(Exception):
        el.risk_ratios(df).collect()


def test_tape_columns_match_stored_table(spark, small):
    from tapekit.sources.dataset import read_table
    assert tuple(read_table(spark, small, "loan_tape").columns) == TAPE_COLUMNS
