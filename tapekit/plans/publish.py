"""Publishing contract extracts on the change feed and batch staging from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.columns import ts_literal
from tapekit.operators.changes import CONTRACT_CHANGE_EXTRACT_SQL, contract_change_extract
from tapekit.operators.reconcile import STAGE_FROM_FEED_SQL
from tapekit.plans.stage import create_stage, read_stage, upsert_stage
from tapekit.session import new_work_dir, unique_name
from tapekit.sources.dataset import read_table, read_tables
from tapekit.sources.feed import contract_versions, publish, read_feed

CONTRACT_TOPIC = "contract_source"
DEFAULT_CUT = "2026-09-25 00:00:00"


def publish_extract(extract: DataFrame, feed_dir: str, topic: str = CONTRACT_TOPIC,
                    key: str = "ORDERID") -> None:
    """Publish extract rows as keyed JSON records on the table's own topic."""
    publish(extract, key, feed_dir, topic)


def change_feed_publish_job(spark: SparkSession, root: str, feed_dir: str | None = None) -> DataFrame:
    """Publish the full contract extract on its feed and read it back with its schema."""
    target = feed_dir or new_work_dir(spark, "contract-feed")
    extract = contract_change_extract(*read_tables(spark, root, "contract_source", "contract_mods"))
    publish_extract(extract, target)
    back = read_feed(spark, target, CONTRACT_TOPIC, extract.schema)
    return back.select("record_key", "ORDERID", "SOLDTO", "SOLDAMT", "SOLDPOOL", "CDC_FIELD",
                       "MODIFICATION_FLG")


def stage_batch_upsert_job(spark: SparkSession, root: str, cut: dt.datetime | str = DEFAULT_CUT) -> DataFrame:
    """Stage the feed before ``cut``, then upsert the later records as one batch."""
    table = unique_name("contract_stage")
    create_stage(spark, table, new_work_dir(spark, table))
    versions = contract_versions(read_table(spark, root, "contract_feed"))
    cut_ts = ts_literal(cut)
    upsert_stage(spark, table, versions.where(F.col("record_ts") < cut_ts))
    upsert_stage(spark, table, versions.where(F.col("record_ts") >= cut_ts))
    return read_stage(spark, table)


# Equivalent SQL (DuckDB dialect, tables as views under their names) ---------

STAGE_SQL = (f"SELECT feed_partition, feed_offset, orderid, contractid, contracthostid, soldto, soldamt, "
             f"soldpool, solddate, creationdate, nightlyupdate, cdc_field, modification_flg "
             f"FROM ({STAGE_FROM_FEED_SQL}) s")

CHANGE_FEED_PUBLISH_SQL = f"""
  SELECT ORDERID AS record_key, ORDERID, SOLDTO, SOLDAMT, SOLDPOOL, CDC_FIELD, MODIFICATION_FLG
  FROM ({CONTRACT_CHANGE_EXTRACT_SQL}) x"""
