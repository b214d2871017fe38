"""Exact duplicates by Grace hash partitioning on whole texts.

Records are partitioned by a hash of their content. A task keeps its bucket in
an open-addressing table (a Python dictionary) that compares complete contents.
A bucket that outgrows the table is written to the shared folder and
partitioned again, into more buckets and by another hash, until every bucket
fits. Copies collapse where they are read, before anything is moved, so a text
that makes up a third of the corpus reaches its bucket as one record per task.

Two texts are equal when they are identical after lower-casing A-Z; a missing
text is an empty one. The row with the largest id stays. Rows without an id
count towards their group and stay only if no copy has an id; rows that repeat
an id share that id's fate. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.llm.textbatch import map_texts, raw_texts
from tapekit.sources.dataset import read_table

# Bytes of distinct content that one task holds in its table.
TABLE_BYTES = 128 << 20
# Buckets that a bucket is split into when it does not fit.
FAN_OUT = 16
# The column that tells rows apart when some are dropped.
ROW = "_row"
_ASIDE, _NUMBERS = "_row_as_given", "row_numbers"
# Memory of a table entry besides its content.
_ENTRY_BYTES = 200

_COPIES = "content binary, keep_id long, n long"
_BUCKET = "text_sha256 string, content binary, keep_id long, n long"


def _merge(table: dict, content: bytes, keep_id: int | None, n: int) -> int:
    """Add a record to the table; the bytes that it grew by."""
    entry = table.get(content)
    if entry is None:
        table[content] = [keep_id, n]
        return len(content) + _ENTRY_BYTES
    if entry[0] is None or (keep_id is not None and keep_id > entry[0]):
        entry[0] = keep_id
    entry[1] += n
    return 0


def _rows(table: dict, settled: bool | None = None) -> Iterator[pa.RecordBatch]:
    """The table as record batches of bounded size.

    ``settled`` is None for copies collapsed before partitioning; otherwise a
    settled group carries its digest, and an unsettled one its content.
    """
    items = list(table.items())
    at = 0
    while at < len(items):
        part, size = [], 0
        while at < len(items) and size < 8 << 20:
            part.append(items[at])
            size += len(items[at][0]) + 32
            at += 1
        columns = {"keep_id": pa.array([e[0] for _, e in part], pa.int64()),
                   "n": pa.array([e[1] for _, e in part], pa.int64())}
        contents = pa.array([None if settled else c for c, _ in part], pa.binary())
        if settled is None:
            yield pa.RecordBatch.from_pydict({"content": contents, **columns})
        else:
            digests = [hashlib.sha256(c).hexdigest() if settled else None for c, _ in part]
            yield pa.RecordBatch.from_pydict({"text_sha256": pa.array(digests, pa.string()),
                                              "content": contents, **columns})


def _collapse(table_bytes: int) -> Callable:
    """Copies within a task become one record, a table's worth at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, size = {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                size += _merge(table, text.lower(), doc_id, 1)
                if size > table_bytes:
                    yield from _rows(table)
                    table, size = {}, 0
        yield from _rows(table)
    return run


def _settle(table_bytes: int) -> Callable:
    """Groups of one bucket, or its records again if it outgrows the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, size, fits = {}, 0, True
        for batch in batches:
            for content, keep_id, n in zip(raw_texts(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:])):
                if size > table_bytes and content not in table:
                    fits = False
                    yield from _rows(table, settled=False)
                    table, size = {}, 0
                size += _merge(table, content, keep_id, n)
        yield from _rows(table, settled=fits)
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(text.lower()).hexdigest() for text in raw_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())],
                                         ["doc_id", "text_sha256"])


def copy_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """One row per distinct text: its SHA-256, the id that stays and the number of rows."""
    spark = docs.sparkSession
    records = map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text")), _collapse(table_bytes // 4), _COPIES)
    buckets, depth, settled = int(spark.conf.get("spark.sql.shuffle.partitions")), 0, []
    while True:
        digit = F.xxhash64(F.lit(depth), "content")
        level = materialize(spark, map_texts(records.repartition(buckets, digit), _settle(table_bytes), _BUCKET),
                            f"copies-{depth}")
        settled.append(level.where("content IS NULL").select("text_sha256", "keep_id", "n"))
        records = level.where("content IS NOT NULL").select("content", "keep_id", "n")
        if records.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        buckets, depth = buckets * fan_out, depth + 1


def mark_copies(docs: DataFrame, **options) -> DataFrame:
    """Each row's group: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Only digests and ids meet in the join, which adaptive execution can split
    where one group is very large.
    """
    members = map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text")), _digests, "doc_id long, text_sha256 string")
    return members.join(copy_groups(docs, **options), "text_sha256").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _has_numbers(docs: DataFrame) -> bool:
    return ROW in docs.columns and docs.schema[ROW].metadata.get(_NUMBERS, False)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number in ``_row`` that no other row has, or as they are if this function gave them one.

    Ids may be missing or repeated, so rows are chosen and dropped by this
    number. The rows are written with it: numbers given anew at each read could
    differ. The column is marked as such, also in Parquet files; another column
    of that name steps aside until :func:`as_given`.
    """
    if _has_numbers(docs):
        return docs
    rows = docs.withColumnRenamed(ROW, _ASIDE).withColumn(ROW, F.monotonically_increasing_id())
    return materialize(docs.sparkSession, rows.withMetadata(ROW, {_NUMBERS: True}), "numbered")


def as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Numbered ``rows`` with the columns of ``docs``, which they were numbered from."""
    if ROW in docs.columns and not _has_numbers(docs):
        rows = rows.drop(ROW).withColumnRenamed(_ASIDE, ROW)
    return rows.select(docs.columns)


def by_row(docs: DataFrame) -> DataFrame:
    """Numbered ``docs`` with the row number in place of the id."""
    return docs.withColumn("doc_id", F.col(ROW))


def surplus_rows(docs: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """``_row`` of all but one row of each group in ``groups`` (``_row, _group``).

    The row with the largest or smallest id stays, one without an id only if
    no other has one; among equal ids the row number decides.
    """
    ids = docs.select(ROW, F.col("doc_id").cast("long").alias("_id"))
    members = materialize(docs.sparkSession, groups.join(ids, ROW), "groups")
    order = F.struct(F.col("_id").isNotNull() if largest else F.col("_id").isNull(), "_id", ROW)
    stays = members.groupBy("_group").agg((F.max if largest else F.min)(order)[ROW].alias("_stays"),
                                          F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # Written, so that adaptive execution can split a very large group in the join.
    stays = materialize(docs.sparkSession, stays.select("_group", "_stays"), "stays")
    return members.join(stays, "_group").where(F.col(ROW) != F.col("_stays")).select(ROW)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows whose ``_row`` is in ``dropped``."""
    dropped = materialize(docs.sparkSession, dropped.select(F.col(ROW).alias("_dropped")), "dropped")
    rows, _ = broadcast_if_small(dropped)
    return docs.join(rows, docs[ROW] == rows["_dropped"], "left_anti")


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows = numbered(docs)
    copies = mark_copies(by_row(rows), **options).where("group_size > 1")
    groups = copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("_group"))
    return as_given(without_rows(rows, surplus_rows(rows, groups, largest=True)), docs)


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return mark_copies(read_table(spark, root, "documents"))
