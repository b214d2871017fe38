"""Ordered steps within a key that stay bounded per task.

A window partitioned by a key sorts all of that key's rows in one task. For
most keys that is small, but one key may hold a large share of all rows (a
contract with a flood of change records). These helpers first count rows per
key with a map-side partial aggregate. Keys above ``hot_rows`` rows are split:
their rows are range-partitioned on (key, order) into contiguous chunks of
bounded size, each chunk is processed by its own window, and chunk boundaries
are stitched with a small per-chunk summary. Other keys take the plain window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize

# Rows of one key that a single task may sort; above this a key is split.
HOT_KEY_ROWS = 2_000_000


def _split_hot(df: DataFrame, keys: list[str], hot_rows: int,
               row_bound: int | None) -> tuple[DataFrame, DataFrame | None, int]:
    """(rows of ordinary keys, rows of hot keys or None, number of hot-key rows).

    ``row_bound``, a known upper bound on the rows of ``df`` (such as the
    stored row count of its source table), skips the per-key count when no
    key could reach ``hot_rows``.
    """
    if row_bound is not None and row_bound <= hot_rows:
        return df, None, 0
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    # At most (all rows / hot_rows) keys: a proven bound for the broadcast.
    hot = materialize(df.sparkSession, counts, "hot-keys")
    n_hot = hot.count()
    if n_hot == 0:
        return df, None, 0
    hot_total = hot.agg(F.sum("_n")).first()[0]
    hot_keys = F.broadcast(hot.select(*keys))
    return df.join(hot_keys, keys, "left_anti"), df.join(hot_keys, keys, "left_semi"), int(hot_total)


def _chunked(hot: DataFrame, keys: list[str], order: list[str], hot_total: int, hot_rows: int) -> DataFrame:
    """Hot-key rows range-partitioned on (key, order) into chunks of bounded size.

    The chunks are written before anything reads them: range bounds are
    sampled anew in every evaluation, so rows and chunk edges would otherwise
    disagree about where a chunk ends.
    """
    chunks = max(2, math.ceil(hot_total / hot_rows) * 2)
    dealt = hot.repartitionByRange(chunks, *keys, *order).withColumn("_chunk", F.spark_partition_id())
    return materialize(hot.sparkSession, dealt, "hot-chunks")


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], prev_cols: list[str] = (),
                    next_cols: list[str] = (), hot_rows: int = HOT_KEY_ROWS,
                    row_bound: int | None = None) -> DataFrame:
    """Add each row's previous and next row values within its key, in ``order``.

    Adds ``has_prev``, ``prev_<c>`` for ``prev_cols``, ``has_next`` and
    ``next_<c>`` for ``next_cols``. ``order`` must be unique within a key.
    """
    keys, order = list(keys), list(order)
    cold, hot, hot_total = _split_hot(df, keys, hot_rows, row_bound)
    w = Window.partitionBy(*keys).orderBy(*order)
    plain = cold.select("*", *_neighbour_cols(w, prev_cols, next_cols))
    if hot is None:
        return plain
    chunked = _chunked(hot, keys, order, hot_total, hot_rows)
    wc = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    inner = chunked.select("*", *_neighbour_cols(wc, prev_cols, next_cols))
    by_order = F.struct(*order)
    ends = chunked.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(F.lit(True).alias("_on"), *prev_cols), by_order).alias("_last"),
        F.min_by(F.struct(F.lit(True).alias("_on"), *next_cols), by_order).alias("_first"))
    we = Window.partitionBy(*keys).orderBy("_chunk")
    ends = ends.select(*keys, "_chunk", F.lag("_last").over(we).alias("_prev_last"),
                       F.lead("_first").over(we).alias("_next_first"))
    # One row per (hot key, chunk): at most hot keys + chunks rows.
    joined = inner.join(F.broadcast(ends), [*keys, "_chunk"])
    fixed = {
        "has_prev": F.col("has_prev") | F.col("_prev_last._on").isNotNull(),
        "has_next": F.col("has_next") | F.col("_next_first._on").isNotNull(),
        **{f"prev_{c}": F.when(F.col("has_prev"), F.col(f"prev_{c}")).otherwise(F.col(f"_prev_last.{c}"))
           for c in prev_cols},
        **{f"next_{c}": F.when(F.col("has_next"), F.col(f"next_{c}")).otherwise(F.col(f"_next_first.{c}"))
           for c in next_cols},
    }
    stitched = joined.withColumns(fixed).drop("_chunk", "_prev_last", "_next_first")
    return plain.unionByName(stitched.select(*plain.columns))


def _neighbour_cols(w, prev_cols, next_cols) -> list[Column]:
    return [F.coalesce(F.lag(F.lit(True)).over(w), F.lit(False)).alias("has_prev"),
            *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev_cols],
            F.coalesce(F.lead(F.lit(True)).over(w), F.lit(False)).alias("has_next"),
            *[F.lead(c).over(w).alias(f"next_{c}") for c in next_cols]]


def with_prior_max(df: DataFrame, keys: list[str], order: list[str], value: str,
                   hot_rows: int = HOT_KEY_ROWS, row_bound: int | None = None) -> DataFrame:
    """Add ``prior_max_<value>``: the greatest ``value`` among earlier rows of the key."""
    keys, order = list(keys), list(order)
    name = f"prior_max_{value}"
    cold, hot, hot_total = _split_hot(df, keys, hot_rows, row_bound)
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    plain = cold.withColumn(name, F.max(value).over(earlier))
    if hot is None:
        return plain
    chunked = _chunked(hot, keys, order, hot_total, hot_rows)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("_within", F.max(value).over(within))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = (chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
            .select(*keys, "_chunk", F.max("_chunk_max").over(before).alias("_before")))
    joined = inner.join(F.broadcast(ends), [*keys, "_chunk"])
    stitched = joined.withColumn(name, F.greatest("_within", "_before")).drop("_chunk", "_within", "_before")
    return plain.unionByName(stitched.select(*plain.columns))
