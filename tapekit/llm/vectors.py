"""Embedding vectors as whole numbers, and as NumPy matrices inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries whose whole number needs more bits cannot be squared and summed exactly.
_LARGEST = 1 << 28


def whole_vectors(vectors: DataFrame, scale: int, column: str = "embedding") -> tuple[DataFrame, int]:
    """``vectors`` with ``floor(scale * entry)`` of each entry in ``_x``, and the length of the vectors.

    Rows whose vector is missing or has a missing, non-finite or huge entry
    (beyond ``2**28 / scale``) are left out; so are vectors of another length than
    most rows have, and empty ones.
    """
    def scaled(entry):
        return F.lit(float(scale)) * entry.cast("double")

    usable = F.forall(column, lambda e: F.coalesce(F.abs(scaled(e)) < _LARGEST, F.lit(False)))
    kept = vectors.where(F.col(column).isNotNull() & usable & (F.size(column) > 0))
    lengths = kept.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    return kept.where(F.size(column) == length).withColumn("_x", F.transform(column, lambda e: F.floor(scaled(e)))), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
