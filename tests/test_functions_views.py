import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.functions import columns as fc
from tapekit.operators import checks as ck
from tapekit.operators import eligibility as el
from tapekit.policy import TAPE_REPORT_COLUMNS
from tapekit.sources.dataset import read_table
from tapekit.sources.views import create_view, register_views
from tapekit.streaming import jobs as st


def test_scalar_helpers(spark):
    row = spark.createDataFrame(
        [(dt.date(2026, 10, 8), None, "Deceased ")], "d date, missing date, status string").select(
        fc.date_key(F.col("d")).alias("key"),
        fc.text_date_default(F.col("missing"), "01-JAN-2001").alias("dflt"),
        fc.upper_is(F.col("status"), "deceased").alias("is_deceased"),
        fc.elapsed_minutes(fc.ts_literal("2026-10-09 13:00:00"), fc.ts_literal("2026-10-09 12:15:30"))
        .alias("minutes"),
        F.left(F.lit("reconcile"), F.lit(5)).alias("prefix")).first()
    assert row.key == "20261008" and row.dflt == dt.date(2001, 1, 1)
    assert row.is_deceased is False  # trailing space: exact text after upper-casing
    assert row.minutes == pytest.approx(44.5)
    assert fc.previous_day("2026-10-09") == dt.date(2026, 10, 8)


def test_create_view_is_live(spark):
    register_views(spark, live_base=spark.range(3))
    view = create_view(spark, "live_count", "SELECT count(*) AS n FROM live_base")
    assert view.first().n == 3
    register_views(spark, live_base=spark.range(5))
    assert spark.table("live_count").first().n == 5


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_recent_arrivals_same_from_stream(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = st.feed_window_counts_job(spark, root)
    feed = read_table(spark, root, "contract_feed")
    for now in ("2026-10-09 13:00:00", "2026-09-20 08:15:00", "2026-10-01 00:00:00"):
        batch = ck.recent_arrivals(feed, 3, now).first()
        stream = ck.arrivals_from_windows(counts, 3, now).first()
        assert batch == stream
