"""Plan checks: filters reach the scan, columns are pruned, no Cartesian
products, no Python functions in the hot path, bounded windows."""

import contextlib
import io
import re

import pytest

from tapekit.operators import (changes, checks, eligibility, ledger, mirror, portfolio, reconcile,
                               snapshots)
from tapekit.sources.dataset import read_table

READ_ONLY_JOBS = [
    eligibility.client_exposure_buckets_job, eligibility.client_risk_ratios_job,
    eligibility.client_eligibility_job, eligibility.eligibility_reasons_job, eligibility.eligibility_changes_job,
    eligibility.eligible_pool_daily_job,
    ledger.account_transactions_job, ledger.collateral_transactions_job, ledger.offset_match_job,
    ledger.enrich_transactions_job, ledger.batch_deposit_totals_job, ledger.ledger_orphan_audit_job,
    reconcile.yesterdays_differences, reconcile.reconcile_three_way_job,
    changes.modification_flag_job, changes.contract_change_extract_job, changes.sale_field_history_job,
    changes.out_of_order_feed_records_job, changes.first_deduction_date_job,
    snapshots.latest_per_key_job, snapshots.snapshot_slice_job, snapshots.preview_limit_job,
    snapshots.monthly_tape_snapshot_job, snapshots.tape_day_diff_job,
    portfolio.portfolio_daily_summary_job, portfolio.roll_rate_matrix_job, portfolio.top_clients_by_spv_job,
    portfolio.delinquency_quantiles_job, portfolio.approx_distinct_contracts_job, portfolio.sale_pool_summary_job,
    portfolio.vintage_delinquency_job, portfolio.client_daily_metrics_job,
    checks.snapshot_readiness_job, checks.freshness_sla_job, checks.missing_snapshot_days_job,
    checks.volume_guard_job, checks.tape_duplicate_audit_job, checks.preload_control_totals_job,
    checks.preload_duplicate_audit_job, mirror.not_in_filter_job, mirror.source_query_scan_job,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products_or_python(spark, small, job):
    text = plan_text(job(spark, small))
    assert not [word for word in FORBIDDEN if word in text]


def test_day_filters_reach_the_scan(spark, small):
    text = plan_text(reconcile.yesterdays_differences(spark, small))
    assert "PushedFilters: [IsNotNull(as_of_date), EqualTo(as_of_date,2026-10-08)" in text


def test_ledger_filters_reach_the_scan(spark, small):
    text = plan_text(ledger.customer_transactions(*[
        __import__("tapekit.sources.dataset", fromlist=["read_table"]).read_table(spark, small, t)
        for t in ("loan_accounts", "collateral_links", "loan_collateral", "loan_transactions", "txn_codes")]))
    assert "Not(EqualTo(transaction_description,Operational Charge-Off))" in text
    assert "Not(EqualTo(name,NA))" in text


def test_reports_read_only_the_columns_they_use(spark, small):
    text = plan_text(portfolio.portfolio_daily_summary_job(spark, small))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    names = re.findall(r"[<,]([a-z_0-9]+):", schema)
    assert names == ["as_of_date", "orderid", "balance", "spv", "pcpddays", "bankrupttype", "empstatus"]


def test_latest_row_windows_are_cut_before_the_shuffle(spark, small):
    text = plan_text(snapshots.latest_per_key_job(spark, small))
    tree = text.split("\n\n", 1)[0]
    # The tree runs top-down: a partial limit must sit below (after) the exchange.
    assert tree.rindex("WindowGroupLimit") > tree.index("Exchange")


def test_flags_are_broadcast_not_the_tape_shuffled(spark, small):
    text = plan_text(eligibility.tape_with_eligibility_job(spark, small))
    assert "BroadcastHashJoin LeftOuter" in text
    assert "SortMergeJoin" not in text


def test_broadcast_check_bounds_rows_and_width(spark):
    from pyspark.sql import functions as F

    from tapekit.functions.joins import broadcast_if_small, estimated_row_bytes
    from tapekit.sources.warehouse import session_setting

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    narrow = spark.range(0, 50).withColumnRenamed("id", "k")
    # Fifty text columns make each row about 2.4 kB by the estimate.
    wide = narrow.select("k", *[F.lit("x").alias(f"c{i}") for i in range(50)])
    assert estimated_row_bytes(wide.schema) > 50 * 40

    hinted, rows = broadcast_if_small(narrow)
    assert rows == 50
    assert "BroadcastHashJoin" in plan_text(big.join(hinted, "k"))

    with_rows_over, rows = broadcast_if_small(narrow, max_rows=49)
    assert rows == 50
    with_bytes_over, _ = broadcast_if_small(wide, max_bytes=50 * 1000)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" not in plan_text(big.join(with_rows_over, "k"))
        assert "BroadcastHashJoin" not in plan_text(big.join(with_bytes_over, "k"))
        assert "BroadcastHashJoin" in plan_text(big.join(broadcast_if_small(wide)[0], "k"))



def test_eligible_pool_reads_the_tape_once_and_shuffles_only_partials(spark, small):
    text = plan_text(eligibility.eligible_pool_daily_job(spark, small))
    steps = [line.split("(")[0].strip(" +-:") for line in text.split("\n\n")[0].splitlines()[1:]]
    assert steps.count("Scan parquet") == 1
    assert steps.count("Exchange") == 2
    # Reading the tree bottom-up, every shuffle comes straight after a partial aggregate.
    for i, step in enumerate(steps):
        if step == "Exchange":
            assert steps[i + 1] == "HashAggregate"


def test_many_flags_are_joined_in_day_ranges_without_shuffling_the_tape(spark, small):
    tape = read_table(spark, small, "loan_tape")
    flags = eligibility.client_eligibility(tape).where("contracthostid IS NOT NULL AND spv_eligible = 'No'")
    bound = flags.groupBy("as_of_date").count().agg({"count": "max"}).first()[0]
    assert flags.count() > 3 * bound
    text = plan_text(eligibility.with_eligibility(spark, tape, broadcast_max_rows=bound))
    assert "Union" in text and "BroadcastHashJoin" in text
    assert not re.search(r"(?<!Broadcast)Exchange|SortMergeJoin", text)
