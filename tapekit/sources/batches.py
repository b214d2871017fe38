"""Tables that grow by batches and are merged when they are read.

A writer adds its rows as one new batch (a partition), so a small batch writes
about its own size and touches no other file. Readers keep the newest row of
each key among all batches. When a level holds ``FAN_IN`` batches, they are
merged into one batch of the next level: a row is rewritten once per level, and
the number of partitions grows with the logarithm of the number of batches.

The merged batch is written before the old ones go. In between, rows are there
twice, which changes nothing, because only one row of a key counts. Writing a
batch again under its own name replaces it, so a failed writer just runs again.
There is one writer per table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.session import unique_name
from tapekit.sources.warehouse import counted, create_table, overwrite_partitions, quote_name, session_setting

LEVEL, BATCH = "batch_level", "batch_name"
# Batches of one level that are merged into one of the next.
FAN_IN = 8


def newest_rows(rows: DataFrame, keys: Iterable[str], order: Iterable[str | Column]) -> DataFrame:
    """The row of each key that is greatest in ``order``; only one row per key and task is shuffled."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.desc(c) if isinstance(c, str) else c.desc() for c in order]))
    return rows.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def create_batches(spark: SparkSession, table: str, schema: str, location: str) -> None:
    """Create an empty table with the columns of ``schema`` (DDL text) that takes batches."""
    create_table(spark, table, f"{schema}, {LEVEL} int, {BATCH} string", location, partition_by=(LEVEL, BATCH))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of all batches, older versions included."""
    return spark.table(table).drop(LEVEL, BATCH)


def add_batch(spark: SparkSession, table: str, rows: DataFrame, name: str) -> int:
    """Write ``rows`` as the batch ``name``, replacing one of that name; returns their number."""
    return _write(spark, table, rows, 0, name)


def _write(spark: SparkSession, table: str, rows: DataFrame, level: int, name: str) -> int:
    observed, count = counted(rows.withColumns({LEVEL: F.lit(level), BATCH: F.lit(name)}))
    overwrite_partitions(spark, observed, table)
    return int(count.get["rows"])


def _levels(spark: SparkSession, table: str) -> Counter:
    """The number of batches on each level."""
    names = spark.sql(f"SHOW PARTITIONS {quote_name(table)}").collect()
    return Counter(int(r[0].split("/")[0].split("=")[1]) for r in names)


def _clear_level(spark: SparkSession, table: str, level: int) -> None:
    view = unique_name("no_rows")
    spark.createDataFrame([], spark.table(table).drop(LEVEL).schema).createOrReplaceTempView(view)
    try:
        # A static overwrite of part of the partition columns removes every partition under it.
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            spark.sql(f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION ({LEVEL} = {level}, {BATCH}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def merge_batches(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN) -> None:
    """Merge every level that is full; ``merge`` keeps the rows that still count."""
    level = 0
    while _levels(spark, table)[level] >= fan_in:
        rows = spark.table(table).where(F.col(LEVEL) == level).drop(LEVEL, BATCH)
        _write(spark, table, merge(rows), level + 1, unique_name("merged"))
        _clear_level(spark, table, level)
        level += 1
