import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.plans import exports, publish, stage
from tapekit.sources import batches
from tapekit.sources.dataset import read_table
from tapekit.sources.feed import contract_versions
from tapekit.streaming import jobs as st

STAGE_SQL = publish.STAGE_SQL


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (publish.stage_batch_upsert_job, STAGE_SQL),
    (publish.change_feed_publish_job, publish.CHANGE_FEED_PUBLISH_SQL),
    (st.stage_upsert_stream_job, STAGE_SQL),
    (st.feed_window_counts_job, st.FEED_WINDOW_COUNTS_SQL),
    (st.preload_stream_totals_job, st.PRELOAD_STREAM_TOTALS_SQL),
    (exports.csv_export_job, exports.CSV_EXPORT_SQL),
    (exports.keyed_extract_job, exports.KEYED_EXTRACT_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_change_feed_round_trip(spark, small):
    from tapekit.operators.changes import contract_change_extract_job
    back = publish.change_feed_publish_job(spark, small)
    extract = contract_change_extract_job(spark, small).select(
        F.col("ORDERID").alias("record_key"), "ORDERID", "SOLDTO", "SOLDAMT", "SOLDPOOL", "CDC_FIELD",
        "MODIFICATION_FLG")
    assert back.count() == extract.count()
    assert back.exceptAll(extract).count() == 0 and extract.exceptAll(back).count() == 0


def test_upsert_order_and_replay_do_not_matter(spark, odd, scratch):
    versions = contract_versions(read_table(spark, odd, "contract_feed"))
    parts = versions.randomSplit([1.0, 1.0, 1.0], seed=7)
    results = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 1, 0, 2, 2]):
        name = f"stage_order_{len(results)}"
        stage.create_stage(spark, name, f"{scratch}/{name}")
        for i in order:
            stage.upsert_stage(spark, name, parts[i])
        results.append(stage.read_stage(spark, name))
    for other in results[1:]:
        assert results[0].exceptAll(other).count() == 0 and other.exceptAll(results[0]).count() == 0


def test_stream_restart_with_new_files_equals_batch(spark, small, scratch):
    """Feed files arrive in two drops; the stream, restarted in between, ends at the batch result."""
    feed = read_table(spark, small, "contract_feed")
    cut = F.lit(dt.datetime(2026, 9, 25, tzinfo=dt.timezone.utc))
    folder = f"{scratch}/feed"
    feed.where(F.col("record_ts") < cut).write.parquet(f"{folder}/contract_feed.parquet/drop=1")
    stage.create_stage(spark, "stage_restart", f"{scratch}/stage")
    schema = feed.schema
    for drop in (1, 2):
        if drop == 2:
            feed.where(F.col("record_ts") >= cut).write.parquet(f"{folder}/contract_feed.parquet/drop=2")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(
            f"{folder}/contract_feed.parquet")
        st.start_stage_stream(spark, stream, "stage_restart", f"{scratch}/ckpt").awaitTermination()
    got = stage.read_stage(spark, "stage_restart")
    assert_same_rows(got, duck(small), STAGE_SQL)


def test_csv_export_keeps_one_file_when_written_again(spark, small, scratch):
    import os
    target = f"{scratch}/keys_csv"
    first = exports.csv_export_job(spark, small, target).count()
    again = exports.csv_export_job(spark, small, target)
    data_files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(data_files) == 1 and again.count() == first
    with open(os.path.join(target, data_files[0])) as fh:
        assert fh.readline().strip() == "orderid"


def test_preload_totals_stream_counts_a_restaged_day_once(spark, small, scratch):
    """Preloads arrive in two drops; the second stages an earlier day again (exact copies)."""
    preloads = read_table(spark, small, "payment_preloads")
    first_day = preloads.agg(F.min("imp_date")).first()[0]
    folder = f"{scratch}/staging"
    preloads.write.parquet(f"{folder}/drop=1")
    st.create_preload_totals(spark, "preload_totals_restart", f"{scratch}/totals")
    for drop in (1, 2):
        if drop == 2:
            preloads.where(F.col("imp_date") == F.lit(first_day)).write.parquet(f"{folder}/drop=2")
        stream = spark.readStream.schema(preloads.schema).option("recursiveFileLookup", "true").parquet(folder)
        st.start_preload_totals(spark, stream, "preload_totals_restart", f"{scratch}/ckpt").awaitTermination()
    got = st.read_preload_totals(spark, "preload_totals_restart")
    assert_same_rows(got, duck(small), st.PRELOAD_STREAM_TOTALS_SQL)


def data_files(folder: str) -> set[tuple[str, int]]:
    return {(str(p), p.stat().st_mtime_ns) for p in Path(folder).rglob("*.parquet")}


def test_a_small_upsert_leaves_other_files_alone(spark, small, scratch):
    versions = contract_versions(read_table(spark, small, "contract_feed"))
    stage.create_stage(spark, "stage_small", f"{scratch}/stage")
    stage.upsert_stage(spark, "stage_small", versions)
    before = data_files(scratch)
    assert stage.upsert_stage(spark, "stage_small", versions.limit(1)) == 1
    assert before < data_files(scratch) and len(data_files(scratch)) == len(before) + 1


def test_merging_keeps_the_newest_and_few_batches(spark, small, scratch, monkeypatch):
    """Ten batches, merged three at a time; one merge fails (made up) before the old batches go."""
    versions = contract_versions(read_table(spark, small, "contract_feed"))
    stage.create_stage(spark, "stage_merged", f"{scratch}/stage")
    for i, part in enumerate(versions.randomSplit([1.0] * 10, seed=3)):
        if i == 3:
            def fail(*_):
                raise OSError("made up for the test")
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(batches, "_clear_level", fail)
                stage.upsert_stage(spark, "stage_merged", part, fan_in=3)
        stage.upsert_stage(spark, "stage_merged", part, fan_in=3)
    assert spark.sql("SHOW PARTITIONS stage_merged").count() <= 6
    assert_same_rows(stage.read_stage(spark, "stage_merged"), duck(small), STAGE_SQL)


def test_counting_a_batch_again_changes_nothing(spark, small, scratch, monkeypatch):
    """A made-up failure between the two writes of a micro-batch; it is then repeated, and later ones are merged."""
    preloads = read_table(spark, small, "payment_preloads").select("payment_ref", "preloads", "imp_date")
    st.create_preload_totals(spark, "totals_replayed", f"{scratch}/totals")

    def count(rows, number):
        st._count_new("totals_replayed", rows, number, ("payment_ref",), "imp_date", st.DAY_KEYS, st.DAY_SUMS, st.preload_totals, 2)

    for number, part in enumerate(preloads.randomSplit([1.0] * 5, seed=3)):
        def fail_second(session, table, rows, name):
            if not table.endswith("_records"):
                raise OSError("made up for the test")
            return batches.add_batch(session, table, rows, name)
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(st, "add_batch", fail_second)
            count(part, number)
        count(part, number)
    count(preloads, 5)
    assert_same_rows(st.read_preload_totals(spark, "totals_replayed"), duck(small), st.PRELOAD_STREAM_TOTALS_SQL)


def test_records_older_than_all_before_are_counted(spark, small, scratch):
    """The oldest third of the feed arrives last, after a restart, and part of it twice."""
    feed = read_table(spark, small, "contract_feed")
    cut = F.lit(feed.selectExpr("percentile_approx(record_ts, 0.3)").first()[0])
    folder = f"{scratch}/late"
    st.create_window_counts(spark, "late_windows", f"{scratch}/tables")
    for rows in (feed.where(F.col("record_ts") >= cut), feed.where(F.col("record_ts") < cut), feed.limit(20)):
        rows.write.mode("append").parquet(folder)
        stream = spark.readStream.schema(feed.schema).parquet(folder)
        st.start_window_counts(spark, stream, "late_windows", f"{scratch}/ckpt").awaitTermination()
    got = st.read_window_counts(spark, "late_windows")
    assert_same_rows(got, duck(small), st.FEED_WINDOW_COUNTS_SQL)
