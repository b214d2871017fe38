import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.operators import snapshots as sn
from tapekit.session import unique_name
from tapekit.sources.dataset import read_table
from tapekit.sources.warehouse import create_table, insert_by_name, unsorted_partitions
from test_physical_plans import plan_text


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sn.latest_per_key_job, sn.LATEST_PER_KEY_SQL),
    (sn.snapshot_slice_job, sn.SNAPSHOT_SLICE_SQL),
    (sn.monthly_tape_snapshot_job, sn.MONTHLY_TAPE_SNAPSHOT_SQL),
    (sn.tape_day_diff_job, sn.TAPE_DAY_DIFF_SQL),
    (sn.tape_row_validation_job, sn.TAPE_ROW_VALIDATION_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_preview_is_first_rows_in_order(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = [tuple(r) for r in sn.preview_limit_job(spark, root).collect()]
    want = [tuple(r) for r in duck(root).execute(sn.PREVIEW_LIMIT_SQL).fetchall()]
    assert got == want


def test_validation_partitions_rows(spark, odd):
    tape = read_table(spark, odd, "loan_tape")
    clean, quarantine = sn.validate_rows(tape)
    assert clean.count() + quarantine.count() == tape.count()
    assert clean.groupBy("as_of_date", "orderid").count().where(F.col("count") > 1).count() == 0


def test_validation_keeps_whole_rows_out_of_memory(spark, scratch):
    day, text = dt.date(2026, 1, 5), "as_of_date date, orderid string, contracthostid string, pcpddays int, spv double"
    rows = [(day, "a", "h", 0, 1.0), (day, "b", "h", 0, 1.0), (day, "b", "h", 0, 1.0), (day, "b", "h", 0, 1.0)]
    clean, quarantine = sn.validate_rows(spark.createDataFrame(rows, text))
    assert sorted(r.orderid for r in clean.collect()) == ["a", "b"]
    assert [r.reason for r in quarantine.collect()] == ["repeat", "repeat"]
    assert "Aggregate" not in plan_text(clean)


def test_partitions_are_written_without_sorting_whole_tasks(spark, scratch):
    table, rows = unique_name("tape"), spark.range(200).selectExpr("id", "id % 40 AS day")
    create_table(spark, table, rows.schema, f"{scratch}/tape", ("day",))
    insert = f"EXPLAIN INSERT INTO {table} SELECT id, id % 40 FROM range(200)"
    assert "Sort" in spark.sql(insert).first()[0]
    with unsorted_partitions(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    insert_by_name(spark, rows, table)      # more partitions than a task keeps open
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, i % 40) for i in range(200)]


def test_day_diff_on_built_rows(spark):
    d1, d2, d3 = dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 8)
    rows = [(d1, "a", "X", None, None), (d1, "b", "X", "P", None), (d1, "c", None, None, None),
            (d2, "a", "X", None, None), (d2, "b", "Y", "P", None), (d2, "d", None, None, None),
            (d2, "d", None, None, None),
            (d3, "a", "X", None, None)]
    tape = spark.createDataFrame(rows, "as_of_date date, orderid string, soldto string, soldpool string, "
                                       "soldamt decimal(18,2)")
    got = sorted((r.as_of_date, r.prev_as_of_date, r.orderid, r.change_type)
                 for r in sn.tape_day_diff(tape).collect())
    assert got == sorted([(d2, d1, "b", "sale_changed"), (d2, d1, "c", "removed"), (d2, d1, "d", "added"),
                          (d3, d2, "b", "removed"), (d3, d2, "d", "removed")])
