"""Bounded, repeatable samples of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = 1 << 40


def sample_rows(df: DataFrame, key: str, rows: int, label: str | None = None) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``.

    With ``label``, every label gets an equal share, so rare ones are not
    missed. Only keys and labels are ranked; the chosen keys then find their rows.
    """
    ranked = df.select(F.col(key).alias("_key"), *([F.col(label).alias("_label")] if label else []))
    mixed = F.pmod(F.xxhash64("_key"), F.lit(_RANGE))
    if label:
        sizes = ranked.groupBy(F.col("_label").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
        share = max(1, rows // max(1, sizes.count()))
        # The lowest hashes are ranked; of a common label only about four times its share can be among them.
        low = mixed <= F.lit(4.0 * share * _RANGE) / F.col("_n")
        ranked = ranked.join(sizes, F.col("_label") == F.col("_of")).where(low)
        place = F.row_number().over(Window.partitionBy("_label").orderBy(mixed, "_key"))
        chosen = ranked.withColumn("_place", place).where(F.col("_place") <= share)
    else:
        chosen = ranked.orderBy(mixed, "_key").limit(rows)
    chosen = F.broadcast(chosen.select(F.col("_key").alias("_chosen")).distinct())
    return df.join(chosen, df[key] == chosen["_chosen"], "left_semi")
