"""Warehouse tables the jobs write: the published tape, staged preloads,
facts, backups and exports.

Tables are Parquet catalog tables at an explicit location. The tape is
partitioned by ``as_of_date``, so a job that changes one day rewrites only that
day's folder and every other day stays untouched:

* replacing a day writes a new folder and then points the day's partition at
  it, so an interrupted job leaves the old day readable;
* jobs of many partitions overwrite those that they have rows for;
* inserts match columns by name and fail on any difference, never by position.

Overwrites are not atomic across partitions and assume one writer per table;
back a day up before changing it. Replaced folders of a day are kept in
``<table location>-days`` until the owner of the table removes them.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapekit.functions.joins import pin
from tapekit.session import unique_name

# Partitions that a writing task keeps open; each takes a few megabytes of buffers.
OPEN_PARTITIONS = 32


def quote_name(name: str) -> str:
    """A table name that SQL text can hold."""
    return ".".join(f"`{part}`" for part in name.split("."))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a runtime SQL setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def unsorted_partitions(spark: SparkSession):
    """Write partitioned tables inside this block without sorting each task's rows.

    To write one partition after the other, Spark sorts all rows of a task,
    which then takes memory for all of them. Here a task keeps the files of
    its partitions open instead, and sorts only the rows of partitions beyond
    :data:`OPEN_PARTITIONS`.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create an external Parquet table unless the catalog already has ``name``.

    Existing files at ``location`` are attached (with their partitions).
    """
    if spark.catalog.tableExists(name):
        return
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema.toDDL()}) USING parquet"
              f"{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for.

    A dynamic partition overwrite: other partitions stay, and ``df`` may read
    ``table`` itself (the new files are committed after the old are read).
    """
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), unsorted_partitions(spark):
        align_to_table(spark, df, table).write.insertInto(table, overwrite=True)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def written_folders(spark: SparkSession, parent: str) -> list[str]:
    """The folders under ``parent`` that a Spark write has completed."""
    path, files = _hadoop_path(spark, parent)
    if not files.exists(path):
        return []
    found = [status.getPath().toString() for status in files.listStatus(path)]
    return [f for f in found if files.exists(_hadoop_path(spark, f"{f}/_SUCCESS")[0])]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling function wrote itself."""
    path, files = _hadoop_path(spark, folder)
    files.delete(path, True)


def create_table(spark: SparkSession, name: str, schema: StructType | str, location: str,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty external Parquet table with ``schema`` (or DDL text) at ``location``."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.format("parquet").option("path", location).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_table_from(df: DataFrame, name: str, location: str,
                      partition_by: tuple[str, ...] = ()) -> None:
    """Create a table at ``location`` holding ``df``; fails if it already exists."""
    writer = df.write.format("parquet").option("path", location).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(df.sparkSession):
        writer.saveAsTable(name)


def attach_table(spark: SparkSession, name: str, location: str, partitioned: bool) -> DataFrame:
    """Register existing Parquet files as a catalog table (e.g. in a new session)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} USING parquet LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    return spark.table(name)


def align_to_table(spark: SparkSession, df: DataFrame, table: str,
                   exclude: tuple[str, ...] = ()) -> DataFrame:
    """Reorder ``df``'s columns to ``table``'s order, matching names exactly.

    Fails when a column is missing or extra, so an insert can never shift
    values into the wrong column.
    """
    target = [f.name for f in spark.table(table).schema.fields if f.name not in exclude]
    have = df.columns
    missing = [c for c in target if c not in have]
    extra = [c for c in have if c not in target]
    if missing or extra:
        raise ValueError(f"columns differ from {table}: missing {missing}, extra {extra}")
    return df.select(*target)


def insert_by_name(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` matching columns by name.

    With ``overwrite`` and dynamic partition overwrite (the session setting),
    only the partitions present in ``df`` are replaced.
    """
    with unsorted_partitions(spark):
        align_to_table(spark, df, table).write.insertInto(table, overwrite=overwrite)


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by whatever action runs ``df``."""
    obs = Observation(unique_name(name))
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Append ``df`` to ``table`` by column name; return the rows written.

    The count comes from the write itself, so the input is read only once.
    """
    observed, obs = counted(df)
    insert_by_name(spark, observed, table)
    return int(obs.get["rows"])


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace every row of ``table`` with ``df``, keeping its definition.

    The table is emptied and refilled, not dropped and recreated, so its
    schema, location and grants stay. Returns the rows written.
    """
    observed, obs = counted(df)
    view = unique_name("replace_rows")
    align_to_table(spark, observed, table).createOrReplaceTempView(view)
    try:
        # Static mode: every partition goes, not only those the new rows touch.
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"), unsorted_partitions(spark):
            spark.sql(f"INSERT OVERWRITE TABLE {quote_name(table)} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return int(obs.get["rows"])


def _date_literal(day: dt.date | str) -> str:
    return f"DATE'{day.isoformat() if isinstance(day, dt.date) else day}'"


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").where("col_name = 'Location'").first()["data_type"]


def replace_partition(spark: SparkSession, table: str, column: str, day: dt.date | str,
                      rows: DataFrame) -> int:
    """Make ``rows`` the whole content of one ``column`` partition of ``table``.

    The rows are written to a new folder beside the table, then the catalog is
    pointed at it. Until that last step readers see the old content, which
    also stays on disk, so an interrupted replacement changes nothing. Other
    partitions are untouched. Empty ``rows`` remove the partition. Returns the
    number of rows written.
    """
    observed, obs = counted(rows)
    target = StructType([f for f in spark.table(table).schema.fields if f.name != column])
    body = align_to_table(spark, observed.drop(column), table, exclude=(column,))
    folder = f"{_location(spark, table).rstrip('/')}-days/{column}={day}/{unique_name('version')}"
    body.select(*[F.col(f.name).cast(f.dataType) for f in target]).write.parquet(folder)
    written = int(obs.get["rows"])
    if not written:
        drop_partition(spark, table, column, day)
        return 0
    partition = f"PARTITION (`{column}` = {_date_literal(day)})"
    spark.sql(f"ALTER TABLE {quote_name(table)} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {quote_name(table)} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return written


def drop_partition(spark: SparkSession, table: str, column: str, day: dt.date | str) -> None:
    """Remove one partition of ``table`` and its rows; a day that is absent changes nothing."""
    partition = f"PARTITION (`{column}` = {_date_literal(day)})"
    view = unique_name("no_rows")
    schema = StructType([f for f in spark.table(table).schema.fields if f.name != column])
    spark.createDataFrame([], schema).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {quote_name(table)} {partition} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    # The rows are gone; keep the catalog's partition list in step.
    spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {partition}")


def backup_partition(spark: SparkSession, table: str, column: str, day: dt.date | str,
                     backup_table: str, location: str) -> DataFrame:
    """Copy one partition of ``table`` into a new table; fail if it exists.

    The backup keeps every column of the table. Returns the backup table.
    """
    rows = spark.table(table).where(F.col(column) == F.lit(day).cast("date"))
    create_table_from(rows, backup_table, location)
    return spark.table(backup_table)


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as exactly one CSV file with a header, replacing earlier output.

    One task writes the file: it streams the rows through Spark's external
    sort, so a long list takes time and scratch disk but no memory. Returns
    the rows written.
    """
    kept, rows = pin(df)
    try:
        (kept.repartition(1).sortWithinPartitions(*kept.columns)
             .write.mode("overwrite").option("header", "true").csv(path))
    finally:
        kept.unpersist()
    return rows


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export back with its header, every column as text."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
