"""Filling snapshot days that failed runs left out of the tape.

A missing day is rebuilt from its neighbours on the tape: contracts of the
snapshot before it, and those of the snapshot after it that already existed.
Their sale fields are the ones in force at the end of the day, by the history
of the change feed. Existing days are not touched, and a second run finds
nothing to fill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize
from tapekit.operators.changes import sale_field_history
from tapekit.operators.checks import missing_days
from tapekit.operators.snapshots import one_copy, snapshot_days
from tapekit.sources.feed import contract_versions
from tapekit.sources.warehouse import overwrite_partitions

SALE = ("soldto", "soldpool", "soldamt")


def neighbours(tape: DataFrame) -> list[tuple[dt.date, dt.date, dt.date]]:
    """Each missing day with the nearest earlier and later snapshot day."""
    days = snapshot_days(tape)
    missing = sorted(r.as_of_date for r in missing_days(tape).select("as_of_date").collect())
    return [(d, max(x for x in days if x < d), min(x for x in days if x > d)) for d in missing]


def missing_rows(tape: DataFrame, feed: DataFrame, gaps: list[tuple[dt.date, dt.date, dt.date]]) -> DataFrame:
    """The rows of the missing days in ``gaps``, with all columns of ``tape``."""
    sides = tape.sparkSession.createDataFrame([(day, side, i) for day, *both in gaps for i, side in enumerate(both)],
                                              "_day date, _from date, _later int")
    near = one_copy(tape.where(F.col("as_of_date").isin(sorted({side for _, *both in gaps for side in both}))))
    # Two rows per missing day.
    rows = near.join(F.broadcast(sides), near["as_of_date"] == F.col("_from")).where(
        (F.col("_later") == 0) | (F.col("originationdate") <= F.col("_day")))
    first = F.row_number().over(Window.partitionBy("_day", "orderid").orderBy("_later"))
    r = rows.withColumn("_place", first).where("_place = 1").alias("r")
    history = sale_field_history(contract_versions(feed)).withColumn("_known", F.lit(True)).alias("h")
    # The following midnight in UTC, whatever the session's time zone.
    midnight = F.timestamp_seconds((F.unix_date("r._day") + 1).cast("long") * 86_400)
    in_force = ((F.col("r.orderid") == F.col("h.orderid")) & (F.col("h.valid_from") < midnight)
                & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") >= midnight)))
    return r.join(history, in_force, "left").select(*[
        F.col("r._day").alias(c) if c == "as_of_date"
        else F.when(F.col("h._known"), F.col(f"h.{c}").cast(tape.schema[c].dataType)).otherwise(F.col(f"r.{c}")).alias(c) if c in SALE
        else F.col(f"r.{c}") for c in tape.columns])


def fill_missing_days(spark: SparkSession, table: str, feed: DataFrame) -> list[dt.date]:
    """Write the days that the schedule should have produced and ``table`` lacks; returns them."""
    gaps = neighbours(spark.table(table))
    if gaps:
        overwrite_partitions(spark, materialize(spark, missing_rows(spark.table(table), feed, gaps), "missing-days"), table)
    return [day for day, _, _ in gaps]
