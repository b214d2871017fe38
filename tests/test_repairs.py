import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.operators.mirror import LOWERCASE_COLUMNS_SQL
from tapekit.plans import load, repair
from tapekit.sources.warehouse import create_table_from, replace_partition

D1, D2 = dt.date(2026, 10, 7), dt.date(2026, 10, 8)
SCHEMA = ("as_of_date date, orderid string, soldto string, soldpool string, soldamt decimal(18,2), "
          "spv decimal(18,2)")


def _tape(spark, scratch, name):
    """A small published tape made up for the test: two days, one contract stored twice."""
    rows = [(D1, "a", "X", "P", Decimal("1.00"), Decimal("5")), (D1, "a", "X", "P", Decimal("1.00"), Decimal("5")),
            (D2, "a", "X", "P", Decimal("1.00"), Decimal("5")), (D2, "a", "X", "P", Decimal("1.00"), Decimal("5")),
            (D2, "b", None, None, None, Decimal("7")), (D2, "c", "Y", "Q", Decimal("2.00"), Decimal("9"))]
    create_table_from(spark.createDataFrame(rows, SCHEMA), name, f"{scratch}/{name}", partition_by=("as_of_date",))
    return name


def _rows(spark, table, day=None):
    df = spark.table(table)
    if day:
        df = df.where(F.col("as_of_date") == F.lit(day))
    return sorted(tuple(r) for r in df.select("as_of_date", "orderid", "soldto", "soldpool", "soldamt").collect())


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (load.guarded_insert_job, load.GUARDED_INSERT_SQL),
    (load.append_load_job, load.APPEND_LOAD_SQL),
    (load.snapshot_backup_job, load.SNAPSHOT_BACKUP_SQL),
    (load.contract_table_refresh_job, LOWERCASE_COLUMNS_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_dedupe_is_idempotent_and_keeps_other_days(spark, scratch):
    t = _tape(spark, scratch, "tape_dedupe")
    before_d1 = _rows(spark, t, D1)
    assert repair.dedupe_day(spark, t, D2) == 2 + 0 + 1
    once = _rows(spark, t)
    repair.dedupe_day(spark, t, D2)
    assert _rows(spark, t) == once
    assert _rows(spark, t, D1) == before_d1
    assert len(_rows(spark, t, D2)) == 3


def test_backup_refuses_existing_table(spark, scratch):
    t = _tape(spark, scratch, "tape_backup_twice")
    target = repair.Backup("tape_backup_twice_copy", f"{scratch}/copy")
    assert repair.backup_day(spark, t, D2, target).count() == 4
    with pytest.raises(Exception):
        repair.backup_day(spark, t, D2, target)


def test_delete_day_and_all_keys(spark, scratch):
    t = _tape(spark, scratch, "tape_delete")
    repair.delete_day(spark, t, dt.date(2026, 1, 1))
    assert len(_rows(spark, t)) == 6
    repair.delete_day(spark, t, D1)
    assert {r[0] for r in _rows(spark, t)} == {D2}
    assert repair.delete_keys(spark, t, D2, ["a", "b", "c"]) == 0
    assert _rows(spark, t) == []


def test_delete_some_keys(spark, scratch):
    t = _tape(spark, scratch, "tape_delete_keys")
    assert repair.delete_keys(spark, t, D2, spark.createDataFrame([("a",)], "k string")) == 2
    assert [r[1] for r in _rows(spark, t, D2)] == ["b", "c"]
    assert len(_rows(spark, t, D1)) == 2


def test_repair_then_reconcile_finds_nothing(spark, scratch):
    t = _tape(spark, scratch, "tape_repair")
    source = spark.createDataFrame(
        [("a", "X", "P", Decimal("1.00")), ("b", "Z", "R", Decimal("3.00")), ("c", "Y", None, Decimal("2.50"))],
        "ORDERID string, SOLDTO string, SOLDPOOL string, SOLDAMT decimal(12,2)")
    status = repair.reconcile_and_repair(spark, t, source, D2, work_dir=f"{scratch}/rr").first()
    # b is unsold on the tape (NULL is no difference); c differs in amount.
    assert (status.mismatched_keys, status.rows_replaced, status.remaining_mismatches) == (1, 1, 0)
    assert ("c", "Y", None, Decimal("2.50")) in [(r[1], r[2], r[3], r[4]) for r in _rows(spark, t, D2)]
    again = repair.reconcile_and_repair(spark, t, source, D2, work_dir=f"{scratch}/rr2").first()
    assert (again.mismatched_keys, again.rows_replaced) == (0, 0)
    assert len(_rows(spark, t, D1)) == 2


def test_daily_load_publishes_only_with_preloads(spark, scratch):
    from tapekit.sources.warehouse import create_table
    t = _tape(spark, scratch, "tape_daily")
    pre_schema = "imp_date date, payment_ref string, preloads decimal(18,2)"
    create_table(spark, "staged_daily", pre_schema, f"{scratch}/staged", partition_by=("imp_date",))
    candidates = spark.createDataFrame([(dt.date(2026, 10, 9), "z", "X", "P", Decimal("1.00"), Decimal("1"))] * 2,
                                       SCHEMA)
    empty = spark.createDataFrame([], pre_schema)
    status = load.load_day(spark, empty, candidates, "staged_daily", t, "2026-10-10").first()
    assert (status.preload_rows, status.published, status.tape_rows, status.ready) == (0, False, 0, False)
    pre = spark.createDataFrame([(dt.date(2026, 10, 10), "p1", Decimal("2.50"))] * 2, pre_schema)
    for _ in range(2):
        status = load.load_day(spark, pre, candidates, "staged_daily", t, "2026-10-10").first()
        assert (status.preload_rows, status.preload_amount, status.published, status.tape_rows, status.ready) == \
            (2, Decimal("5.00"), True, 1, True)
    assert spark.table("staged_daily").count() == 2
    assert len(_rows(spark, t)) == 7


def test_replace_table_empties_every_partition(spark, scratch):
    from tapekit.sources.warehouse import replace_table, session_setting
    t = _tape(spark, scratch, "tape_replace_all")
    new = spark.createDataFrame([(D1, "z", "X", "P", Decimal("1.00"), Decimal("1"))], SCHEMA)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        assert replace_table(spark, new, t) == 1
    assert _rows(spark, t) == [(D1, "z", "X", "P", Decimal("1.00"))]


def test_restore_day_undoes_a_repair(spark, scratch):
    t = _tape(spark, scratch, "tape_restore")
    before = _rows(spark, t)
    target = repair.Backup("tape_restore_copy", f"{scratch}/restore_copy")
    repair.delete_keys(spark, t, D2, ["a", "c"], backup=target)
    assert _rows(spark, t) != before
    assert repair.restore_day(spark, t, D2, target.table) == 4
    assert _rows(spark, t) == before


def test_repairs_write_new_files_and_leave_all_others(spark, scratch):
    t = _tape(spark, scratch, "tape_files")

    def files():
        return {str(p): p.stat().st_mtime_ns for p in Path(f"{scratch}/{t}").rglob("*.parquet")}
    before, other_day = files(), _rows(spark, t, D1)
    repair.dedupe_day(spark, t, D2)
    repair.delete_keys(spark, t, D2, ["c"])
    assert files() == before and _rows(spark, t, D1) == other_day
    assert [r[1] for r in _rows(spark, t, D2)] == ["a", "b"]


def test_an_interrupted_repair_leaves_the_old_day_readable(spark, scratch):
    """The new rows fail while they are written (made up for the test)."""
    t = _tape(spark, scratch, "tape_interrupted")
    before = _rows(spark, t)
    broken = spark.table(t).where(F.col("as_of_date") == F.lit(D2)).withColumn("soldto", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        replace_partition(spark, t, "as_of_date", D2, broken)
    assert _rows(spark, t) == before
    repair.delete_day(spark, t, D2)
    assert _rows(spark, t) == _rows(spark, t, D1) != []


def test_only_days_with_repeats_are_deduplicated(spark, scratch):
    t = _tape(spark, scratch, "tape_repeats")
    assert repair.dedupe_days(spark, t) == [D1, D2] and repair.dedupe_days(spark, t) == []
    assert len(_rows(spark, t)) == 4
