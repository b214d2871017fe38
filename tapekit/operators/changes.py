"""Contract extracts for the change feed, and what the feed tells about contracts.

* The change timestamp (``CDC_FIELD``) is the later of the nightly update and
  the creation time, each defaulting to 2001-01-01 when missing.
* The modification flag is '1' when any modification row exists for the order.
* Incremental extracts re-read from the stored mark inclusively, so rows that
  share the mark's timestamp are not lost; the upsert downstream absorbs them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import CHANGE_TIME_FLOOR, change_time, ts_literal
from tapekit.functions.joins import broadcast_if_small
from tapekit.functions.schema import best_fit_type
from tapekit.functions.sequences import HOT_KEY_ROWS, with_neighbours, with_prior_max
from tapekit.session import new_work_dir
from tapekit.sources.dataset import read_table, read_tables
from tapekit.sources.feed import PARSED_COLUMNS, VERSION_ORDER, contract_versions, split_records
from tapekit.sources.warehouse import written_folders

# Amount fields that the published extract carries as doubles.
EXTRACT_DOUBLE_FIELDS = (
    "SOLDAMT", "INTRATE", "INVAMT", "ORDERNETAMT", "NETPRINCIPAL", "ORIGINAL", "BALANCE",
    "CREDITED", "ADJUSTED", "APPLIED", "PCPDAMT", "FEESBALANCE", "FEESPDDAYS", "FEESPDCNT",
    "ORDER_TOTAL", "ORDER_SHIPPED", "ORDER_UNSHIPPED", "ORDER_CANCELLED", "CONTRACTUAL_CO_BAL",
    "COLLSOLDAMT",
)
DEFAULT_MARK = "2026-10-01 00:00:00"


def with_change_time(source: DataFrame) -> DataFrame:
    """Add ``CDC_FIELD``, the contract's change timestamp."""
    return source.withColumn("CDC_FIELD", change_time(F.col("NIGHTLYUPDATE"), F.col("CREATIONDATE")))


def modification_flag(source: DataFrame, mods: DataFrame) -> DataFrame:
    """Add ``MODIFICATION_FLG``: '1' if the order has any modification row, else '0'.

    Modification keys are made distinct (partial aggregation first), so repeated
    rows cannot multiply contracts.
    """
    keys = mods.select(F.col("ORDERID").alias("_mod_order")).distinct()
    s = source.alias("s")
    joined = s.join(keys, F.col("s.ORDERID") == F.col("_mod_order"), "left")
    flag = F.when(F.col("_mod_order").isNotNull(), "1").otherwise("0")
    return joined.select("s.*", flag.alias("MODIFICATION_FLG"))


def select_keys(source: DataFrame, keys: DataFrame | list[str] | None,
                column: str = "CONTRACTID") -> DataFrame:
    """Rows of ``source`` whose ``column`` is in ``keys`` (all rows when None).

    A literal list becomes a pushed-down IN filter; a key DataFrame (one
    column) becomes a semi join, broadcast when small.
    """
    if keys is None:
        return source
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
        key_df, _ = broadcast_if_small(key_df)
        return source.join(key_df, source[column] == key_df["_key"], "left_semi")
    return source.where(F.col(column).isin(list(keys)))


def contract_change_extract(source: DataFrame, mods: DataFrame,
                            keys: DataFrame | list[str] | None = None,
                            key_column: str = "CONTRACTID") -> DataFrame:
    """Contracts ready for the change feed: change time, modification flag, amounts as doubles.

    Scale-0 decimals such as the contract version narrow to the smallest
    integer type; the other listed amount fields become double.
    """
    selected = with_change_time(select_keys(source, keys, key_column))
    flagged = modification_flag(selected, mods)
    cols = []
    for field in flagged.schema.fields:
        if field.name in EXTRACT_DOUBLE_FIELDS:
            cols.append(F.col(field.name).cast("double").alias(field.name))
        elif field.name == "CONTRACTVERSION":
            cols.append(F.col(field.name).cast(best_fit_type(field.dataType) or "int").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return flagged.select(*cols)


def extract_since(source: DataFrame, mark: dt.datetime | str) -> DataFrame:
    """Contracts whose change time is at or after ``mark`` (inclusive)."""
    return with_change_time(source).where(F.col("CDC_FIELD") >= ts_literal(mark))


def stored_mark(spark: SparkSession, mark_path: str) -> dt.datetime | None:
    """The greatest mark that earlier runs stored under ``mark_path``, if any."""
    runs = written_folders(spark, mark_path)
    micros = spark.read.parquet(*runs).agg(F.unix_micros(F.max("next_mark"))).first()[0] if runs else None
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def incremental_extract(spark: SparkSession, source: DataFrame, target: str, mark_path: str,
                        first_mark: dt.datetime | str = CHANGE_TIME_FLOOR) -> DataFrame:
    """Write the contracts changed since the stored mark, then store the next one.

    The first run starts from ``first_mark``. The next mark (greatest change
    time written) is stored only after the extract is written, so a failed run
    re-reads from the old mark; a run that finds no change keeps it. Every run
    adds a small file and none is replaced, so a mark is never lost. Returns
    the written extract with ``next_mark`` on every row.
    """
    mark = stored_mark(spark, mark_path) or first_mark
    extract = extract_since(source, mark).select(
        "ORDERID", "CONTRACTID", "SOLDTO", "SOLDAMT", "SOLDPOOL", "CDC_FIELD")
    extract.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    next_mark = written.agg(F.max("CDC_FIELD").alias("next_mark")).where("next_mark IS NOT NULL")
    next_mark.write.parquet(f"{mark_path.rstrip('/')}/{uuid.uuid4().hex}")
    return written.withColumn("next_mark", ts_literal(stored_mark(spark, mark_path) or first_mark))


def first_deduction_dates(feed: DataFrame) -> DataFrame:
    """Each contract's first deduction date: the earliest one any feed version reports."""
    return (contract_versions(feed).where(F.col("first_ded_date").isNotNull())
            .groupBy(F.col("orderid").alias("ORDERID"))
            .agg(F.min("first_ded_date").alias("FIRST_DED_DATE")))


def with_first_deduction(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """The contract extract with ``FIRST_DED_DATE`` attached (NULL when unknown)."""
    return extract.join(first_deduction_dates(feed), "ORDERID", "left")


def sale_field_runs(versions: DataFrame, hot_rows: int = HOT_KEY_ROWS, row_bound: int | None = None) -> DataFrame:
    """Runs of consecutive versions with equal sale fields, NULL equal to NULL.

    Versions are ordered by (cdc_field, feed_partition, feed_offset). A run is
    named by its first version; ``next_cdc_field`` is where the next run
    starts and ``first_run`` tells the contract's first one. A contract with
    more than ``hot_rows`` versions is split into ordered chunks instead of
    being sorted in one task; ``row_bound`` (an upper bound on the number of
    versions) skips that check when no contract could be that large.
    """
    sale = ("soldto", "soldpool", "soldamt")
    cols = versions.select("orderid", *VERSION_ORDER, *sale)
    steps = with_neighbours(cols, ["orderid"], list(VERSION_ORDER), prev_cols=list(sale), hot_rows=hot_rows,
                            row_bound=row_bound)
    same = F.struct(*[F.col(f"prev_{c}") for c in sale]).eqNullSafe(F.struct(*[F.col(c) for c in sale]))
    starts = steps.where(~F.col("has_prev") | ~same).select("orderid", *VERSION_ORDER, *sale,
                                                            (~F.col("has_prev")).alias("first_run"))
    return with_neighbours(starts, ["orderid"], list(VERSION_ORDER), next_cols=["cdc_field"], hot_rows=hot_rows,
                           row_bound=row_bound)


def sale_field_history(versions: DataFrame, hot_rows: int = HOT_KEY_ROWS,
                       row_bound: int | None = None) -> DataFrame:
    """Validity intervals of each contract's sale fields, one per run of equal versions."""
    return sale_field_runs(versions, hot_rows, row_bound).select(
        "orderid", F.col("cdc_field").alias("valid_from"), F.col("next_cdc_field").alias("valid_to"),
        "soldto", "soldpool", "soldamt")


def out_of_order_records(versions: DataFrame, hot_rows: int = HOT_KEY_ROWS,
                         row_bound: int | None = None) -> DataFrame:
    """Per feed partition: usable records and those that arrived after a newer version.

    A record is late when an earlier offset in its partition carries the same
    contract with a strictly greater change time.
    """
    keyed = versions.select("feed_partition", "orderid", "feed_offset", "cdc_field")
    prior = with_prior_max(keyed, ["feed_partition", "orderid"], ["feed_offset"], "cdc_field", hot_rows,
                           row_bound)
    late = F.coalesce(F.col("prior_max_cdc_field") > F.col("cdc_field"), F.lit(False))
    return prior.groupBy("feed_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(late.cast("long")).cast("bigint").alias("late_records"))


def parse_feed(spark: SparkSession, feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Parsed change records, each once; bad payloads go to ``quarantine_path``.

    The quarantine keeps each bad record's partition, offset and raw payload.
    """
    good, bad = split_records(feed)
    bad.write.mode("append").parquet(quarantine_path)
    return good.select(*PARSED_COLUMNS)


# Jobs over a data-set folder -------------------------------------------------

def feed_record_parse_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Parse the change feed with its declared schema and quarantine bad payloads."""
    target = quarantine_path or new_work_dir(spark, "feed-quarantine")
    return parse_feed(spark, read_table(spark, root, "contract_feed"), target)


def contract_change_extract_job(spark: SparkSession, root: str,
                                keys: list[str] | None = None) -> DataFrame:
    """All (or the listed) contracts prepared for the change feed."""
    return contract_change_extract(*read_tables(spark, root, "contract_source", "contract_mods"), keys)


def modification_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Modification flag per source contract."""
    source, mods = read_tables(spark, root, "contract_source", "contract_mods")
    return modification_flag(source, mods).select("ORDERID", "MODIFICATION_FLG")


def incremental_contract_extract_job(spark: SparkSession, root: str,
                                     mark: dt.datetime | str = DEFAULT_MARK,
                                     work_dir: str | None = None) -> DataFrame:
    """Contracts changed since ``mark``, written, with the next mark stored after."""
    base = work_dir or new_work_dir(spark, "incremental-extract")
    return incremental_extract(spark, read_table(spark, root, "contract_source"), f"{base}/extract",
                               f"{base}/mark", first_mark=mark)


def first_deduction_date_job(spark: SparkSession, root: str) -> DataFrame:
    """The contract extract with each contract's first deduction date."""
    source, mods, feed = read_tables(spark, root, "contract_source", "contract_mods", "contract_feed")
    return with_first_deduction(contract_change_extract(source, mods), feed)


def sale_field_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Sale-field validity intervals per contract from the change feed."""
    feed = read_table(spark, root, "contract_feed")
    # The stored record count (from file footers) bounds the versions of any contract.
    return sale_field_history(contract_versions(feed), row_bound=feed.count())


def out_of_order_feed_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving change records per feed partition."""
    feed = read_table(spark, root, "contract_feed")
    return out_of_order_records(contract_versions(feed), row_bound=feed.count())


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

# Each distinct feed record with a parsable object payload, typed like the parser's output.
PARSED_FEED_SQL = """
  SELECT DISTINCT topic, feed_partition, feed_offset, record_ts,
    json_extract_string(payload, '$.ORDERID') AS orderid,
    json_extract_string(payload, '$.CONTRACTID') AS contractid,
    json_extract_string(payload, '$.CONTRACTHOSTID') AS contracthostid,
    json_extract_string(payload, '$.SOLDTO') AS soldto,
    CAST(ROUND(CAST(json_extract_string(payload, '$.SOLDAMT') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS soldamt,
    json_extract_string(payload, '$.SOLDPOOL') AS soldpool,
    CAST(to_timestamp(CAST(json_extract_string(payload, '$.SOLDDATE') AS BIGINT) / 1000) AS DATE) AS solddate,
    make_timestamp(CAST(json_extract_string(payload, '$.CREATIONDATE') AS BIGINT) * 1000) AS creationdate,
    make_timestamp(CAST(json_extract_string(payload, '$.NIGHTLYUPDATE') AS BIGINT) * 1000) AS nightlyupdate,
    make_timestamp(CAST(json_extract_string(payload, '$.CDC_FIELD') AS BIGINT) * 1000) AS cdc_field,
    CAST(to_timestamp(CAST(json_extract_string(payload, '$.FIRST_DED_DATE') AS BIGINT) / 1000) AS DATE)
      AS first_ded_date,
    json_extract_string(payload, '$.MODIFICATION_FLG') AS modification_flg
  FROM contract_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'"""

_CDC_SQL = ("greatest(coalesce(NIGHTLYUPDATE, TIMESTAMPTZ '2001-01-01 00:00:00+00'), "
            "coalesce(CREATIONDATE, TIMESTAMPTZ '2001-01-01 00:00:00+00'))")

MODIFICATION_FLAG_SQL = """
  SELECT s.ORDERID, CASE WHEN EXISTS (SELECT 1 FROM contract_mods m WHERE m.ORDERID = s.ORDERID)
                         THEN '1' ELSE '0' END AS MODIFICATION_FLG
  FROM contract_source s"""

CONTRACT_CHANGE_EXTRACT_SQL = f"""
  SELECT ORDERID, CONTRACTID, CONTRACTHOSTID, LAUNCH_TYPE, SOLDTO, CAST(SOLDAMT AS DOUBLE) AS SOLDAMT,
    SOLDDATE, SOLDPOOL, CREATIONDATE, NIGHTLYUPDATE, CAST(CONTRACTVERSION AS SMALLINT) AS CONTRACTVERSION,
    CAST(INTRATE AS DOUBLE) AS INTRATE, CAST(INVAMT AS DOUBLE) AS INVAMT,
    CAST(ORDERNETAMT AS DOUBLE) AS ORDERNETAMT, CAST(NETPRINCIPAL AS DOUBLE) AS NETPRINCIPAL,
    CAST(ORIGINAL AS DOUBLE) AS ORIGINAL, CAST(BALANCE AS DOUBLE) AS BALANCE,
    CAST(CREDITED AS DOUBLE) AS CREDITED, CAST(ADJUSTED AS DOUBLE) AS ADJUSTED,
    CAST(PCPDAMT AS DOUBLE) AS PCPDAMT, CAST(FEESBALANCE AS DOUBLE) AS FEESBALANCE,
    CAST(APPLIED AS DOUBLE) AS APPLIED, CAST(FEESPDDAYS AS DOUBLE) AS FEESPDDAYS,
    CAST(FEESPDCNT AS DOUBLE) AS FEESPDCNT, CAST(ORDER_TOTAL AS DOUBLE) AS ORDER_TOTAL,
    CAST(ORDER_SHIPPED AS DOUBLE) AS ORDER_SHIPPED, CAST(ORDER_UNSHIPPED AS DOUBLE) AS ORDER_UNSHIPPED,
    CAST(ORDER_CANCELLED AS DOUBLE) AS ORDER_CANCELLED,
    CAST(CONTRACTUAL_CO_BAL AS DOUBLE) AS CONTRACTUAL_CO_BAL, CAST(COLLSOLDAMT AS DOUBLE) AS COLLSOLDAMT,
    {_CDC_SQL} AS CDC_FIELD,
    CASE WHEN EXISTS (SELECT 1 FROM contract_mods m WHERE m.ORDERID = s.ORDERID) THEN '1' ELSE '0' END
      AS MODIFICATION_FLG
  FROM contract_source s"""

FEED_RECORD_PARSE_SQL = f"""
  SELECT feed_partition, feed_offset, record_ts, orderid, contractid, contracthostid, soldto, soldamt,
    soldpool, solddate, creationdate, nightlyupdate, cdc_field, first_ded_date, modification_flg
  FROM ({PARSED_FEED_SQL}) p"""

SALE_FIELD_HISTORY_SQL = f"""
  WITH v AS (SELECT * FROM ({PARSED_FEED_SQL}) p WHERE orderid IS NOT NULL),
  o AS (SELECT *, lag(soldto) OVER w AS pt, lag(soldpool) OVER w AS pp, lag(soldamt) OVER w AS pa,
               row_number() OVER w AS rn
        FROM v WINDOW w AS (PARTITION BY orderid ORDER BY cdc_field NULLS FIRST, feed_partition, feed_offset)),
  s AS (SELECT * FROM o WHERE rn = 1 OR pt IS DISTINCT FROM soldto OR pp IS DISTINCT FROM soldpool
                          OR pa IS DISTINCT FROM soldamt)
  SELECT orderid, cdc_field AS valid_from,
    lead(cdc_field) OVER (PARTITION BY orderid ORDER BY cdc_field NULLS FIRST, feed_partition, feed_offset)
      AS valid_to,
    soldto, soldpool, soldamt
  FROM s"""

OUT_OF_ORDER_FEED_RECORDS_SQL = f"""
  WITH v AS (SELECT * FROM ({PARSED_FEED_SQL}) p WHERE orderid IS NOT NULL)
  SELECT feed_partition, CAST(COUNT(*) AS BIGINT) AS records,
    CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM v e WHERE e.feed_partition = v.feed_partition
                                AND e.orderid = v.orderid AND e.feed_offset < v.feed_offset
                                AND e.cdc_field > v.cdc_field) THEN 1 ELSE 0 END) AS BIGINT) AS late_records
  FROM v GROUP BY feed_partition"""

FIRST_DEDUCTION_DATE_SQL = f"""
  SELECT x.*, d.FIRST_DED_DATE FROM ({CONTRACT_CHANGE_EXTRACT_SQL}) x
  LEFT JOIN (SELECT orderid AS ORDERID, min(first_ded_date) AS FIRST_DED_DATE
             FROM ({PARSED_FEED_SQL}) p WHERE orderid IS NOT NULL GROUP BY 1) d ON d.ORDERID = x.ORDERID"""

INCREMENTAL_CONTRACT_EXTRACT_SQL = f"""
  WITH e AS (SELECT ORDERID, CONTRACTID, SOLDTO, SOLDAMT, SOLDPOOL, {_CDC_SQL} AS CDC_FIELD
             FROM contract_source)
  SELECT e.*, (SELECT max(CDC_FIELD) FROM e WHERE CDC_FIELD >= TIMESTAMPTZ '2026-10-01 00:00:00+00')
    AS next_mark
  FROM e WHERE CDC_FIELD >= TIMESTAMPTZ '2026-10-01 00:00:00+00'"""
