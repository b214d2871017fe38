"""Streaming jobs: contract staging, feed arrival counts, preload day totals.

* The staging stream upserts each micro-batch into the staging table (see
  ``tapekit.plans.stage``); its state is the table itself, so it needs no
  watermark and late old versions simply lose.
* The counting streams keep the identity of every record they have counted.
  A micro-batch counts only records that are not among them, and adds a newer
  version of the totals it changes. Records may arrive any time late and any
  number of times. Both tables grow by batches (``tapekit.sources.batches``)
  that carry the number of their micro-batch, so replaying one starts from what
  was there before it. A result table belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapekit.plans.stage import create_stage, read_stage, upsert_stage
from tapekit.session import new_work_dir, unique_name
from tapekit.sources.batches import FAN_IN, add_batch, create_batches, merge_batches, newest_rows, read_batches
from tapekit.sources.dataset import stream_table
from tapekit.sources.feed import RECORD_ID, contract_versions

# The micro-batch that wrote a row.
_NUMBER = "counted_in"
WINDOW_KEYS, WINDOW_SUMS = ("window_start", "window_end"), ("records",)
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, records bigint, counted_in bigint"
DAY_KEYS, DAY_SUMS = ("imp_date",), ("payments", "amount")
PRELOAD_TOTALS_SCHEMA = "imp_date date, payments bigint, amount decimal(28,2), counted_in bigint"
# Identities of the records counted so far, beside the result table.
_RECORDS = "_records"
RECORDS_SCHEMA = "topic string, feed_partition int, feed_offset bigint, record_ts timestamp, counted_in bigint"
PAYMENTS_SCHEMA = "payment_ref string, preloads decimal(18,2), imp_date date, counted_in bigint"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _count_new(table: str, batch: DataFrame, number: int, identity: tuple[str, ...], day: str, keys: tuple[str, ...],
               sums: tuple[str, ...], totals: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN) -> None:
    """Add the records of a micro-batch that were not counted before to the totals in ``table``.

    Copies of a record agree in the column ``day``, so only counted records
    of the micro-batch's own range of it are looked at.
    """
    spark, known, name = batch.sparkSession, f"{table}{_RECORDS}", f"{number:012d}"

    def before(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(_NUMBER) < number)

    # Only earlier micro-batches are merged: this one may be a repetition.
    merge_batches(spark, known, lambda rows: newest_rows(before(rows), identity, [_NUMBER]), fan_in)
    merge_batches(spark, table, lambda rows: newest_rows(before(rows), keys, [_NUMBER]), fan_in)
    low, high = batch.agg(F.min(day), F.max(day)).first()
    if low is None:
        return
    b, k = batch.dropDuplicates(list(identity)).alias("b"), before(read_batches(spark, known)).where(
        F.col(day).between(low, high)).alias("k")
    same = reduce(Column.__and__, [F.col(f"b.{c}").eqNullSafe(F.col(f"k.{c}")) for c in identity])
    if not add_batch(spark, known, b.join(k, same, "left_anti").withColumn(_NUMBER, F.lit(number).cast("long")), name):
        return
    added = totals(read_batches(spark, known).where(F.col(_NUMBER) == number)).alias("a")
    old = newest_rows(before(read_batches(spark, table)), keys, [_NUMBER]).alias("o")
    rows = added.join(old, reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"o.{c}") for c in keys]), "left").select(
        *[F.col(f"a.{c}").alias(c) for c in keys],
        *[(F.col(f"a.{c}") + F.coalesce(F.col(f"o.{c}"), F.lit(0))).cast(added.schema[c].dataType).alias(c) for c in sums],
        F.lit(number).cast("long").alias(_NUMBER))
    add_batch(spark, table, rows, name)


# Contract staging -------------------------------------------------------------

def start_stage_stream(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the newest version of each contract from a feed stream in ``table``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_stage(batch.sparkSession, table, contract_versions(batch), f"stream-{batch_id:012d}")
    return _run(feed, apply, checkpoint, available_now=available_now)


def stage_upsert_stream_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the whole change feed into a new staging table; restart once to show no double apply."""
    base = work_dir or new_work_dir(spark, "stage-stream")
    table = unique_name("contract_stage_stream")
    create_stage(spark, table, f"{base}/table")
    for _ in range(2):
        start_stage_stream(spark, stream_table(spark, root, "contract_feed"), table,
                           f"{base}/checkpoint").awaitTermination()
    return read_stage(spark, table)


# Feed arrivals per window ---------------------------------------------------------

def create_window_counts(spark: SparkSession, table: str, location: str) -> None:
    """Create the empty result table of :func:`start_window_counts` and its table of records."""
    create_batches(spark, table, WINDOW_SCHEMA, f"{location}/counts")
    create_batches(spark, f"{table}{_RECORDS}", RECORDS_SCHEMA, f"{location}/records")


def window_counts(records: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Records per tumbling arrival window (aligned to 00:00 UTC)."""
    return records.groupBy(F.window("record_ts", window).alias("w")).agg(F.count(F.lit(1)).alias("records")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")


def start_window_counts(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str,
                        window: str = "15 minutes", available_now: bool = True) -> StreamingQuery:
    """Maintain per-window record counts of a feed stream; ``window`` divides a day."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        _count_new(table, batch, batch_id, RECORD_ID, "record_ts", WINDOW_KEYS, WINDOW_SUMS,
                   lambda records: window_counts(records, window))
    return _run(feed.select(*RECORD_ID, "record_ts"), apply, checkpoint, available_now=available_now)


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """The record count of each window so far."""
    return newest_rows(read_batches(spark, table), WINDOW_KEYS, [_NUMBER]).select(*WINDOW_KEYS, *WINDOW_SUMS)


def feed_window_counts_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Count change records per 15-minute window from the feed stream; restart once."""
    base = work_dir or new_work_dir(spark, "feed-windows")
    table = unique_name("feed_window_counts")
    create_window_counts(spark, table, f"{base}/table")
    for _ in range(2):
        start_window_counts(spark, stream_table(spark, root, "contract_feed"), table,
                            f"{base}/checkpoint").awaitTermination()
    return read_window_counts(spark, table)


# Preload totals per import date --------------------------------------------------

def create_preload_totals(spark: SparkSession, table: str, location: str) -> None:
    """Create the empty result table of :func:`start_preload_totals` and its table of payments."""
    create_batches(spark, table, PRELOAD_TOTALS_SCHEMA, f"{location}/totals")
    create_batches(spark, f"{table}{_RECORDS}", PAYMENTS_SCHEMA, f"{location}/payments")


def preload_totals(payments: DataFrame) -> DataFrame:
    """Payments and their amount per import date."""
    return payments.groupBy("imp_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("preloads"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


def start_preload_totals(spark: SparkSession, preloads: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain per-import-date preload totals of a stream in ``table``; copies count once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        _count_new(table, batch, batch_id, ("payment_ref",), "imp_date", DAY_KEYS, DAY_SUMS, preload_totals)
    return _run(preloads.select("payment_ref", "preloads", "imp_date"), apply, checkpoint, available_now=available_now)


def read_preload_totals(spark: SparkSession, table: str) -> DataFrame:
    """Payments and amount of each import date so far."""
    return newest_rows(read_batches(spark, table), DAY_KEYS, [_NUMBER]).select(*DAY_KEYS, *DAY_SUMS)


def preload_stream_totals_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the preload staging into per-day totals; restart once to show no double count."""
    base = work_dir or new_work_dir(spark, "preload-totals")
    table = unique_name("preload_stream_totals")
    create_preload_totals(spark, table, f"{base}/table")
    for _ in range(2):
        start_preload_totals(spark, stream_table(spark, root, "payment_preloads"), table,
                             f"{base}/checkpoint").awaitTermination()
    return read_preload_totals(spark, table)


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

FEED_WINDOW_COUNTS_SQL = """
  SELECT time_bucket(INTERVAL 15 MINUTE, record_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
    time_bucket(INTERVAL 15 MINUTE, record_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 15 MINUTE
      AS window_end,
    CAST(COUNT(*) AS BIGINT) AS records
  FROM (SELECT DISTINCT topic, feed_partition, feed_offset, record_ts FROM contract_feed) r
  GROUP BY 1, 2"""

PRELOAD_STREAM_TOTALS_SQL = """
  SELECT imp_date, CAST(COUNT(*) AS BIGINT) AS payments, COALESCE(SUM(preloads), 0) AS amount
  FROM (SELECT DISTINCT ON (payment_ref) * FROM payment_preloads) p GROUP BY 1"""
