"""Filling missing tape days: a hand-worked gap, and the whole data set twice."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import rows_like
from tapekit.operators.checks import missing_days
from tapekit.plans import backfill
from tapekit.sources.dataset import read_tables
from tapekit.sources.warehouse import create_table_from


def test_hand_worked_gap(spark, small):
    """Wednesday is missing; the made-up feed sells A on Wednesday and B only on Thursday."""
    tape, feed = read_tables(spark, small, "loan_tape", "contract_feed")
    tue, wed, thu = (dt.date(2026, 9, d) for d in (22, 23, 24))
    rows = rows_like(spark, tape, [
        {"as_of_date": d, "orderid": o, "soldto": s, "balance": Decimal(b), "originationdate": g} for d, o, s, b, g in (
            (tue, "A", "tape", "5.00", None), (tue, "A", "tape", "5.00", None), (thu, "A", "late", "4.00", None), (tue, "B", None, "6.00", None),
            (thu, "C", "own", "7.00", wed), (thu, "D", "own", "8.00", thu), (thu, "E", "own", "9.00", None))])

    def version(order, offset, day, hour, buyer):
        millis = int(dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return {"topic": "t", "feed_partition": 0, "feed_offset": offset, "record_ts": dt.datetime(2026, 9, 25), "record_key": order,
                "payload": f'{{"ORDERID":"{order}","CDC_FIELD":{millis},"SOLDTO":"{buyer}","SOLDAMT":1.5}}'}
    records = rows_like(spark, feed, [version("A", 1, 1, 0, "old"), version("A", 2, 23, 23, "new"), version("A", 2, 23, 23, "new"),
                                      version("B", 3, 24, 0, "after")])
    got = backfill.missing_rows(rows, records, backfill.neighbours(rows))
    assert got.columns == tape.columns
    assert sorted((r.as_of_date, r.orderid, r.soldto, r.soldamt, r.balance) for r in got.collect()) == [
        (wed, "A", "new", Decimal("1.50"), Decimal("5.00")), (wed, "B", None, None, Decimal("6.00")), (wed, "C", "own", None, Decimal("7.00"))]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_filling_twice_changes_nothing(spark, request, scratch, folder):
    tape, feed = read_tables(spark, request.getfixturevalue(folder), "loan_tape", "contract_feed")
    table = f"tape_filled_{folder}"
    create_table_from(tape, table, f"{scratch}/tape", partition_by=("as_of_date",))
    filled = backfill.fill_missing_days(spark, table, feed)
    assert filled and missing_days(spark.table(table)).isEmpty() and backfill.fill_missing_days(spark, table, feed) == []
    after = spark.table(table).select(*tape.columns)
    assert after.where(~F.col("as_of_date").isin(filled)).exceptAll(tape).isEmpty()
    new = after.where(F.col("as_of_date").isin(filled))
    assert new.count() == new.select("as_of_date", "orderid").distinct().count() > 0
