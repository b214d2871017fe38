"""The synced copy of the contracts: its log, a failed run, and changes that share a mark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.plans import contract_sync as cs
from tapekit.sources.dataset import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(cs.contract_sync_job(spark, root), duck(root), cs.CONTRACT_SYNC_SQL)


def made_up_source(spark, rows):
    """Contracts with their update time in October 2026 and a pool."""
    return spark.createDataFrame([(o, dt.datetime(2026, 10, d, h, tzinfo=dt.timezone.utc), None, p) for o, d, h, p in rows],
                                 "ORDERID string, NIGHTLYUPDATE timestamp, CREATIONDATE timestamp, SOLDPOOL string")


def log_rows(spark, log):
    return [(r.extracted_rows, r.new_contracts, r.copy_rows) for r in cs.read_log(spark, log).orderBy("run_ts").collect()]


def test_a_failed_run_is_repeated_without_loss_or_repeats(spark, scratch, monkeypatch):
    first = made_up_source(spark, [("A", 1, 9, "p"), ("B", 1, 9, "p")])
    # C appears later with the time of the stored mark; B changes.
    second = made_up_source(spark, [("A", 1, 9, "p"), ("B", 2, 9, "q"), ("C", 1, 9, "p")])
    cs.create_copy(spark, "copy_failed", first, f"{scratch}/copy")
    log = f"{scratch}/log"
    cs.sync_contracts(spark, first, "copy_failed", log, "2026-10-01 13:00:00")

    def fail(*_, **__):
        raise OSError("made up for the test")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        batch = cs.add_batch
        patch.setattr(cs, "add_batch", lambda *a: batch(*a) and fail())  # the copy is written, the mark is not
        cs.sync_contracts(spark, second, "copy_failed", log, "2026-10-02 13:00:00")
    assert log_rows(spark, log) == [(2, 2, 2)]
    for _ in range(2):
        cs.sync_contracts(spark, second, "copy_failed", log, "2026-10-02 13:00:00")
        assert log_rows(spark, log) == [(2, 2, 2), (3, 1, 3)]
        assert {(r.ORDERID, r.SOLDPOOL) for r in cs.read_copy(spark, "copy_failed").collect()} == {("A", "p"), ("B", "q"), ("C", "p")}


def test_a_run_without_changes_keeps_the_mark(spark, scratch):
    source = made_up_source(spark, [("A", 5, 9, "p")])
    cs.create_copy(spark, "copy_idle", source, f"{scratch}/copy")
    for day in (1, 6, 7):
        rows = source if day < 7 else source.where("false")
        cs.sync_contracts(spark, rows, "copy_idle", f"{scratch}/log", f"2026-10-0{day} 13:00:00")
    marks = [r.mark_after for r in cs.read_log(spark, f"{scratch}/log").orderBy("run_ts").collect()]
    assert marks[0] is None and marks[1] == marks[2] is not None


def test_copy_holds_every_column_and_row(spark, small, scratch):
    source = read_table(spark, small, "contract_source")
    cs.create_copy(spark, "copy_whole", source, f"{scratch}/copy")
    for run in ("2026-09-20 13:00:00", "2026-10-12 13:00:00"):
        cs.sync_contracts(spark, source, "copy_whole", f"{scratch}/log", run)
    seen = cs.with_change_time(source).where(F.col("CDC_FIELD") <= cs.ts_literal("2026-10-12 13:00:00"))
    copy = cs.read_copy(spark, "copy_whole")
    assert copy.columns == seen.columns and copy.exceptAll(seen).isEmpty() and seen.exceptAll(copy).isEmpty()
