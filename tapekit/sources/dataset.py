"""The lending data set as Parquet tables, one folder per table.

``read_table(spark, root, name)`` is the single entry point jobs use to load an
input; column pruning and filters written after it reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve tables of the lending data set.
DATASET_TABLES: tuple[str, ...] = (
    "loan_tape", "contract_source", "contract_feed", "contract_mods", "payment_preloads",
    "loan_accounts", "collateral_links", "loan_collateral", "loan_transactions",
    "txn_codes", "gl_postings", "txn_batches",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data-set folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data set."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several tables of the data set, in the order given."""
    return tuple(read_table(spark, root, n) for n in names)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the data set as a file stream with its stored schema.

    A table stored as a folder is streamed as it is; a table stored as a
    single file is streamed from its parent folder with a file-name filter.
    New files appearing later are picked up by the next micro-batch.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
