"""Join helpers that keep broadcasts bounded.

A side is broadcast only after its row count is checked against a limit;
above it, the join stays a shuffle join, where adaptive execution can still
split skewed keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapekit.session import new_work_dir

# Rows a lookup side may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# Estimated bytes a broadcast side may take in each executor's memory.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Assumed width of a value whose size the type does not fix (text, binary, nested).
_VARIABLE_WIDTH = 48


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the whole input) and lets the next step count it cheaply.
    """
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pin(df: DataFrame) -> tuple[DataFrame, int]:
    """Keep ``df`` in executor memory (spilling to disk) for reuse; return it and its rows.

    For results that are read more than once, such as a lookup side that is
    counted and then joined. A lost executor recomputes its share from the
    lineage. Call ``unpersist()`` when done.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count()


def estimated_row_bytes(schema: T.StructType) -> int:
    """A rough in-memory width of one row of ``schema``, in bytes.

    Fixed-width types count their size; text, binary and nested values count
    an assumed average width, so the estimate grows with the column count.
    """
    def width(dtype: T.DataType) -> int:
        if isinstance(dtype, (T.ByteType, T.BooleanType)):
            return 1
        if isinstance(dtype, T.ShortType):
            return 2
        if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
            return 4
        if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
            return 8
        if isinstance(dtype, T.DecimalType):
            return 8 if dtype.precision <= 18 else 16
        if isinstance(dtype, T.StructType):
            return sum(width(f.dataType) for f in dtype.fields)
        return _VARIABLE_WIDTH
    # Eight bytes of row overhead on top of the values.
    return 8 + sum(width(f.dataType) for f in schema.fields)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, int]:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows and fits ``max_bytes``.

    The byte bound uses :func:`estimated_row_bytes`, so a wide side needs
    fewer rows to qualify. Returns the (possibly hinted) frame and its row
    count. Count a frame that is cheap to count: a small table, or one
    written by :func:`materialize`.
    """
    rows = df.count()
    small = rows <= max_rows and rows * estimated_row_bytes(df.schema) <= max_bytes
    return (F.broadcast(df) if small else df), rows
