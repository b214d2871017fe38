"""The staging table: the newest known version of every contract.

Rows come from the change feed. A version is newer when it is greater in
(cdc_field, feed_partition, feed_offset); the offset makes the order total,
so applying a batch twice, applying batches in any order, or meeting an
older version late never changes the result.

An upsert cuts its records to one row per contract and adds them as one batch
(see :mod:`tapekit.sources.batches`), without reading or rewriting the table.
Readers keep the newest version of each contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapekit.session import unique_name
from tapekit.sources.batches import FAN_IN, add_batch, create_batches, merge_batches, read_batches
from tapekit.sources.feed import newest_per_contract

STAGE_COLUMNS = ("feed_partition", "feed_offset", "orderid", "contractid", "contracthostid",
                 "soldto", "soldamt", "soldpool", "solddate", "creationdate", "nightlyupdate",
                 "cdc_field", "modification_flg")
STAGE_SCHEMA = (
    "feed_partition int, feed_offset bigint, orderid string, contractid string, contracthostid string, "
    "soldto string, soldamt decimal(18,2), soldpool string, solddate date, creationdate timestamp, "
    "nightlyupdate timestamp, cdc_field timestamp, modification_flg string")


def create_stage(spark: SparkSession, table: str, location: str) -> None:
    """Create an empty staging table."""
    create_batches(spark, table, STAGE_SCHEMA, location)


def upsert_stage(spark: SparkSession, table: str, versions: DataFrame, batch: str | None = None,
                 fan_in: int = FAN_IN) -> int:
    """Merge contract versions into the staging table; returns contracts in the batch.

    ``versions`` are parsed feed records with an order id (any number per
    contract, any order, repeats allowed). A batch that is applied again under
    the same name takes no further space.
    """
    merge_batches(spark, table, newest_per_contract, fan_in)
    return add_batch(spark, table, newest_per_contract(versions.select(*STAGE_COLUMNS)), batch or unique_name("batch"))


def read_stage(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of each staged contract."""
    return newest_per_contract(read_batches(spark, table)).select(*STAGE_COLUMNS)
