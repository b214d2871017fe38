"""The stored eligibility view: other sessions, changed days, and equality with scoring anew."""

import pytest
from pyspark.sql import functions as F

from tapekit.operators.eligibility import with_eligibility
from tapekit.plans import eligibility_view as ev
from tapekit.plans import repair
from tapekit.policy import TAPE_COLUMNS
from tapekit.sources.dataset import read_table
from tapekit.sources.warehouse import create_table_from, insert_by_name


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_view_follows_the_tape(spark, request, scratch, folder):
    tape, table, view, flags = read_table(spark, request.getfixturevalue(folder), "loan_tape"), f"t_{folder}", f"v_{folder}", f"f_{folder}"
    days = [r[0] for r in tape.select("as_of_date").distinct().orderBy("as_of_date").collect()]
    create_table_from(tape.where(F.col("as_of_date") < F.lit(days[-1])), table, f"{scratch}/tape", partition_by=("as_of_date",))
    ev.create_view(spark, table, view, flags, f"{scratch}/flags")

    def check():
        want = with_eligibility(spark, spark.table(table)).select(*TAPE_COLUMNS, "spv_eligible")
        got = spark.newSession().table(view)
        assert set(got.columns) == {*TAPE_COLUMNS, "spv_eligible"}
        got = spark.table(view).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    assert ev.refresh_flags(spark, table, flags) == days[:-1]
    check()
    insert_by_name(spark, tape.where(F.col("as_of_date") == F.lit(days[-1])), table)
    repaired = repair.dedupe_days(spark, table)
    assert ev.refresh_flags(spark, table, flags) == sorted({*repaired, days[-1]})
    check()
    repair.delete_day(spark, table, days[0])
    assert ev.refresh_flags(spark, table, flags) == []
    check()
    assert spark.table(flags).where(F.col("as_of_date") == F.lit(days[0])).isEmpty()
