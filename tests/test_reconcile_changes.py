import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.operators import changes as ch
from tapekit.operators import reconcile as rc
from tapekit.sources.dataset import read_table
from tapekit.sources.feed import split_records


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (rc.reconcile_sale_fields_job, rc.RECONCILE_SALE_FIELDS_SQL),
    (rc.mismatch_keys_job, rc.MISMATCH_KEYS_SQL),
    (rc.reconcile_three_way_job, rc.RECONCILE_THREE_WAY_SQL),
    (ch.modification_flag_job, ch.MODIFICATION_FLAG_SQL),
    (ch.contract_change_extract_job, ch.CONTRACT_CHANGE_EXTRACT_SQL),
    (ch.incremental_contract_extract_job, ch.INCREMENTAL_CONTRACT_EXTRACT_SQL),
    (ch.feed_record_parse_job, ch.FEED_RECORD_PARSE_SQL),
    (ch.sale_field_history_job, ch.SALE_FIELD_HISTORY_SQL),
    (ch.out_of_order_feed_records_job, ch.OUT_OF_ORDER_FEED_RECORDS_SQL),
    (ch.first_deduction_date_job, ch.FIRST_DEDUCTION_DATE_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _sides(spark):
    """Tape and source sale fields made up for the test, one case per row."""
    schema = "orderid string, soldto string, soldamt decimal(18,2), soldpool string"
    tape = spark.createDataFrame([
        ("1", "A", Decimal("1.00"), "P"),   # equal
        ("2", None, None, None),            # unsold on the tape, sold at source
        ("3", "A", Decimal("1.00"), "P"),   # amount differs by a cent
        ("4", "a", Decimal("1.00"), "P"),   # case differs
        ("5", "A", Decimal("1.00"), "P"),   # tape only
    ], schema)
    source = spark.createDataFrame([
        ("1", "A", Decimal("1.00"), "P"), ("2", "B", Decimal("2.00"), "Q"),
        ("3", "A", Decimal("1.01"), "P"), ("4", "A", Decimal("1.00"), "P"), ("6", "Z", None, None),
    ], schema)
    return tape, source


def test_null_modes(spark):
    tape, source = _sides(spark)
    plain = {r.orderid for r in rc.sale_field_differences(tape, source, "t", "s").collect()}
    safe = {r.orderid for r in rc.sale_field_differences(tape, source, "t", "s", null_safe=True).collect()}
    assert plain == {"3", "4"}
    assert safe == {"2", "3", "4"}


def test_change_time_floor(spark):
    ts = dt.datetime
    utc = dt.timezone.utc
    df = spark.createDataFrame([
        ("a", None, None), ("b", None, ts(1999, 5, 1, tzinfo=utc)),
        ("c", ts(2020, 1, 1, tzinfo=utc), ts(2019, 1, 1, tzinfo=utc)),
    ], "ORDERID string, NIGHTLYUPDATE timestamp, CREATIONDATE timestamp")
    got = {r.ORDERID: r.CDC_FIELD for r in ch.with_change_time(df).collect()}
    assert got["a"] == got["b"] == dt.datetime(2001, 1, 1)
    assert got["c"] == dt.datetime(2020, 1, 1)


def test_bad_payloads_are_quarantined(spark, scratch):
    # Made-up feed records for the test: one good, one truncated, one tombstone, one redelivered.
    good = '{"ORDERID":"1","SOLDTO":"A","SOLDAMT":1.005,"CDC_FIELD":1000}'
    rows = [("t", 0, 1, dt.datetime(2026, 1, 1), "1", good),
            ("t", 0, 1, dt.datetime(2026, 1, 1), "1", good),
            ("t", 0, 2, dt.datetime(2026, 1, 1), "2", '{"ORDERID":"2","SOL'),
            ("t", 0, 3, dt.datetime(2026, 1, 1), "3", None),
            ("t", 0, 4, dt.datetime(2026, 1, 1), "4", "[1, 2]")]
    feed = spark.createDataFrame(rows, "topic string, feed_partition int, feed_offset long, "
                                       "record_ts timestamp, record_key string, payload string")
    parsed = ch.parse_feed(spark, feed, scratch + "/q").collect()
    assert [(r.feed_offset, r.soldamt) for r in parsed] == [(1, Decimal("1.01"))]
    quarantined = sorted(r.feed_offset for r in spark.read.parquet(scratch + "/q").collect())
    assert quarantined == [2, 4]


def test_incremental_extracts_start_from_the_stored_mark(spark, small, scratch):
    """Three runs, the second without a change: the third still finds what is new."""
    source, marks = read_table(spark, small, "contract_source"), f"{scratch}/marks"
    timed = ch.with_change_time(source)
    cut = timed.selectExpr("percentile_approx(CDC_FIELD, 0.5)").first()[0]
    old = timed.where(F.col("CDC_FIELD") <= F.lit(cut)).select(*source.columns)
    first = ch.incremental_extract(spark, old, f"{scratch}/e1", marks)
    empty = ch.incremental_extract(spark, source.limit(0), f"{scratch}/e2", marks)
    assert first.count() == old.count() and empty.count() == 0
    assert empty.columns == first.columns
    third = ch.incremental_extract(spark, source, f"{scratch}/e3", marks)
    assert third.count() == timed.where(F.col("CDC_FIELD") >= F.lit(cut)).count()
    assert third.first()["next_mark"] == timed.agg(F.max("CDC_FIELD")).first()[0]


@pytest.mark.parametrize("payload,valid", [
    ('{"ORDERID": "1"}', True), ('\n {"ORDERID": "1"} \n', True), ('{"ORDERID": "1", "CONTRACTVERSION": 2.5}', True),
    ('{"ORDERID": "1", "BALANCE": "none"}', True), ('{"ORDERID": "1"}{"ORDERID": "2"}', False),
    ('{"ORDERID": "1"},{"ORDERID": "2"}', False), ('{"ORDERID": "1"} trailing}', False), ("{'ORDERID': '1'}", False),
    ('{"ORDERID": "1"', False), ('[{"ORDERID": "1"}]', False), ("null", False), ("", False),
    ('{"ORDERID":"1"}]', False), ('{"ORDERID":"1"}] trailing', False), ('{"ORDERID":"1"}],[{"ORDERID":"2"}', False),
    ('{"ORDERID":"1"},{"_end":true}', False), ('{"ORDERID":"1"},{"_end":true}]', False), ('{"ORDERID":"1","_end":true}', True),
])
def test_a_payload_is_one_json_object(spark, payload, valid):
    feed = spark.createDataFrame([("t", 0, 1, None, "1", payload)], "topic string, feed_partition int, feed_offset long, "
                                 "record_ts timestamp, record_key string, payload string")
    good, bad = split_records(feed)
    assert (good.count(), bad.count()) == ((1, 0) if valid else (0, 1))
    if valid:
        assert good.first()["orderid"] == "1"


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_split_hot_keys_give_the_same_results(spark, request, folder):
    """Forcing every contract with more than two versions onto the chunked path changes nothing."""
    from tapekit.sources.dataset import read_table
    from tapekit.sources.feed import contract_versions
    root = request.getfixturevalue(folder)
    versions = contract_versions(read_table(spark, root, "contract_feed"))
    for fn in (ch.sale_field_history, ch.out_of_order_records):
        plain, split = fn(versions), fn(versions, hot_rows=2)
        assert plain.count() == split.count()
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_reconcile_job_exports_distinct_keys_as_one_csv(spark, small, scratch):
    import os
    diff = rc.reconcile_sale_fields_job(spark, small, keys_csv=f"{scratch}/keys")
    files = [f for f in os.listdir(f"{scratch}/keys") if f.endswith(".csv")]
    assert len(files) == 1
    exported = spark.read.option("header", "true").csv(f"{scratch}/keys")
    assert exported.columns == ["orderid"]
    assert sorted(r.orderid for r in exported.collect()) == sorted({r.orderid for r in diff.collect()})
