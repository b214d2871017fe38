"""The contract change feed: keyed JSON records on a per-table topic.

Each record carries (topic, feed_partition, feed_offset) as its identity, the
arrival time ``record_ts``, the key and a JSON payload with the contract's
fields in upper case. Redelivered records are exact copies with the same
identity. A NULL payload is a deletion (tombstone); a payload that is not one
complete JSON object is quarantined.

Times in the payload (CREATIONDATE, NIGHTLYUPDATE, CDC_FIELD) are epoch
milliseconds; SOLDDATE and FIRST_DED_DATE are epoch milliseconds of a UTC
midnight and become dates without going through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType, StructField, StructType

RECORD_ID = ("topic", "feed_partition", "feed_offset")

# The payload fields that are used; numbers are parsed exactly before rounding.
# Others are not declared, so their values cannot spoil a record.
PAYLOAD_SCHEMA = StructType([
    StructField("ORDERID", StringType()), StructField("CONTRACTID", StringType()),
    StructField("CONTRACTHOSTID", StringType()),
    StructField("SOLDTO", StringType()), StructField("SOLDAMT", DecimalType(38, 10)),
    StructField("SOLDDATE", LongType()), StructField("SOLDPOOL", StringType()),
    StructField("CREATIONDATE", LongType()), StructField("NIGHTLYUPDATE", LongType()),
    StructField("CDC_FIELD", LongType()), StructField("FIRST_DED_DATE", LongType()),
    StructField("MODIFICATION_FLG", StringType()),
])

# The field of the element behind a payload.
_END = "_end"

# Columns of a parsed record, in output order.
PARSED_COLUMNS = ("feed_partition", "feed_offset", "record_ts", "orderid", "contractid",
                  "contracthostid", "soldto", "soldamt", "soldpool", "solddate", "creationdate",
                  "nightlyupdate", "cdc_field", "first_ded_date", "modification_flg")

# Version order of a contract's records: the greatest is the newest.
VERSION_ORDER = ("cdc_field", "feed_partition", "feed_offset")


def millis_to_date(col: Column) -> Column:
    """Epoch milliseconds to a UTC calendar date (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(col / F.lit(86_400_000)).cast("int"))


def distinct_records(feed: DataFrame) -> DataFrame:
    """Each record once: redelivered copies are exact copies of the original.

    Dropping equal rows is a hash aggregate on the record itself; records with
    the same identity are the same record.
    """
    return feed.distinct()


def parse_payloads(feed: DataFrame) -> DataFrame:
    """Add the parsed payload ``p`` and flags ``tombstone`` and ``bad_payload``.

    The payload is read as the first element of a JSON array whose second and
    last one holds the payload's hash. An object cut short, a second object or
    any text after the object, closing brackets included, moves or hides it.
    """
    end = F.xxhash64("payload")
    listed = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]")),
                         ArrayType(StructType([*PAYLOAD_SCHEMA, StructField(_END, LongType())])),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    is_object = (F.col("payload").rlike(r"^\s*\{") & (F.size("_listed") == 2)
                 & (F.get("_listed", F.lit(1))[_END] == end))
    parsed = feed.withColumn("_listed", listed).withColumn("p", F.get("_listed", F.lit(0)))
    return parsed.withColumns({
        "tombstone": F.col("payload").isNull(),
        "bad_payload": F.col("payload").isNotNull()
        & (~F.coalesce(is_object, F.lit(False)) | F.col("p").isNull()),
    }).drop("_listed")


def payload_columns() -> list[Column]:
    """The parsed payload as typed lower-case columns."""
    p = "p."
    return [
        F.col(p + "ORDERID").alias("orderid"), F.col(p + "CONTRACTID").alias("contractid"),
        F.col(p + "CONTRACTHOSTID").alias("contracthostid"), F.col(p + "SOLDTO").alias("soldto"),
        F.round(F.col(p + "SOLDAMT"), 2).cast("decimal(18,2)").alias("soldamt"),
        F.col(p + "SOLDPOOL").alias("soldpool"),
        millis_to_date(F.col(p + "SOLDDATE")).alias("solddate"),
        F.timestamp_millis(F.col(p + "CREATIONDATE")).alias("creationdate"),
        F.timestamp_millis(F.col(p + "NIGHTLYUPDATE")).alias("nightlyupdate"),
        F.timestamp_millis(F.col(p + "CDC_FIELD")).alias("cdc_field"),
        millis_to_date(F.col(p + "FIRST_DED_DATE")).alias("first_ded_date"),
        F.col(p + "MODIFICATION_FLG").alias("modification_flg"),
    ]


def split_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct records split into (parsed rows, quarantine of bad payloads).

    Tombstones are in neither: they are deletions, not errors.
    """
    parsed = parse_payloads(distinct_records(feed))
    good = parsed.where(~F.col("tombstone") & ~F.col("bad_payload")).select(
        "feed_partition", "feed_offset", "record_ts", *payload_columns())
    quarantine = parsed.where(F.col("bad_payload")).select(
        "topic", "feed_partition", "feed_offset", "record_ts", "record_key", "payload")
    return good, quarantine


def contract_versions(feed: DataFrame) -> DataFrame:
    """Usable versions: parsed records with an order id, each record once."""
    good, _ = split_records(feed)
    return good.where(F.col("orderid").isNotNull())


def newest_per_contract(versions: DataFrame, outer_keys: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of each contract (greatest cdc_field, partition, offset).

    ``row_number() == 1`` lets Spark cut each key to one row per task before
    the shuffle (a window group limit), so a hot contract does not pile up.
    ``outer_keys`` are columns determined by the contract (such as its hash
    bucket) to partition by as well, so an existing partitioning on them is
    reused instead of shuffling again.
    """
    w = Window.partitionBy(*outer_keys, "orderid").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    return (versions.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


# Publishing rows on a feed and reading them back ------------------------------

# JSON options for published records: timestamps keep microseconds and their offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_records(df: DataFrame, key: str, topic: str) -> DataFrame:
    """Rows as feed records: key text and a JSON object of all fields."""
    return df.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("value"))


def publish(df: DataFrame, key: str, feed_dir: str, topic: str) -> None:
    """Append rows as records to the feed folder of ``topic`` (one folder per table)."""
    to_records(df, key, topic).write.mode("append").parquet(f"{feed_dir.rstrip('/')}/{topic}")


def read_feed(spark: SparkSession, feed_dir: str, topic: str, schema: StructType) -> DataFrame:
    """Read a topic back, parsing each value with ``schema``; one row per record."""
    raw = spark.read.parquet(f"{feed_dir.rstrip('/')}/{topic}")
    return raw.select(F.col("key").alias("record_key"),
                      F.from_json("value", schema, JSON_OPTIONS).alias("v")).select("record_key", "v.*")


def subscribe(spark: SparkSession, feed_dir: str, topic: str, schema: StructType) -> DataFrame:
    """Stream a topic's records as they are appended, parsed with ``schema``."""
    raw = (spark.readStream.schema("topic string, key string, value string")
           .parquet(f"{feed_dir.rstrip('/')}/{topic}"))
    return raw.select(F.col("key").alias("record_key"),
                      F.from_json("value", schema, JSON_OPTIONS).alias("v")).select("record_key", "v.*")


