"""A stored view of the tape with each client's eligibility, for reports and other sessions.

The flags are a table, one row per snapshot day and client, and the view joins
them to the published tape. Reading the view scores nothing. A refresh
recomputes the flags of days whose files changed since their flags were stored,
and leaves all other days alone; it finds them from file names, without reading
the tape's columns. The view lives in the session's catalog: with a lasting one
(such as a Hive metastore) every later session can read it by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.operators.eligibility import client_eligibility
from tapekit.policy import EligibilityPolicy
from tapekit.sources.warehouse import create_table, drop_partition, overwrite_partitions, quote_name

DAY = "as_of_date"
FLAGS_SCHEMA = "contracthostid string, spv_eligible string, day_files bigint, as_of_date date"


def create_view(spark: SparkSession, tape: str, view: str, flags: str, location: str) -> None:
    """Create the table ``flags``, still empty, and the view of the table ``tape`` with them."""
    create_table(spark, flags, FLAGS_SCHEMA, location, partition_by=(DAY,))
    spark.sql(f"""CREATE VIEW {quote_name(view)} AS
        SELECT t.*, f.spv_eligible FROM {quote_name(tape)} t LEFT JOIN {quote_name(flags)} f
        ON t.{DAY} = f.{DAY} AND t.contracthostid = f.contracthostid""")


def day_files(spark: SparkSession, tape: str) -> DataFrame:
    """Each day of the tape with a number that changes when its files do."""
    files = spark.table(tape).select(DAY, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    return files.distinct().groupBy(DAY).agg(F.bit_xor(F.xxhash64("path", "size")).alias("day_files"))


def refresh_flags(spark: SparkSession, tape: str, flags: str,
                  policy: EligibilityPolicy = EligibilityPolicy()) -> list[dt.date]:
    """Bring the stored flags up to date with the tape; returns the days that were recomputed.

    Flags of days that left the tape are removed.
    """
    now = {r[DAY]: r.day_files for r in day_files(spark, tape).collect()}
    stored = {r[DAY]: r.day_files for r in spark.table(flags).select(DAY, "day_files").distinct().collect()}
    changed = sorted(day for day, files in now.items() if stored.get(day) != files)
    if changed:
        # One entry per snapshot day.
        files = F.create_map(*[F.lit(x) for day in changed for x in (day, now[day])])
        rows = client_eligibility(spark.table(tape).where(F.col(DAY).isin(changed)), policy)
        overwrite_partitions(spark, rows.select("contracthostid", "spv_eligible", files[F.col(DAY)].alias("day_files"), DAY), flags)
    for day in stored.keys() - now.keys():
        drop_partition(spark, flags, DAY, day)
    return changed


def view_summary(spark: SparkSession, view: str, refreshed: list[dt.date]) -> DataFrame:
    """Rows of the view per day by flag, and whether the day is among the ``refreshed`` ones."""
    flag = F.col("spv_eligible")
    return spark.table(view).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("view_rows"), F.count_if(flag == "Yes").alias("eligible_rows"),
        F.count_if(flag == "No").alias("ineligible_rows"), F.count_if(flag.isNull()).alias("unflagged_rows"),
    ).select(DAY, F.col(DAY).isin(refreshed).alias("refreshed") if refreshed else F.lit(False).alias("refreshed"),
             "view_rows", "eligible_rows", "ineligible_rows", "unflagged_rows")
