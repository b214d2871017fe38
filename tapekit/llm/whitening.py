"""Whitening of embeddings: uncorrelated components of unit variance.

The vectors become whole numbers, so that sums are exact and equal vectors are
recognised; each distinct one is fitted once. Every task reduces its centred
rows to a small triangular factor by QR decompositions of one block at a time,
and the factors are combined in the same way. The driver gets factors of the
size of one vector squared, never rows. It finds the components by
:mod:`tapekit.llm.bidiagonal`, and the tasks project all rows on them.

Rows with an unusable vector (see :func:`tapekit.llm.vectors.whole_vectors`)
are left out. A component without variance cannot be whitened and is left out
too, so a single distinct vector, like an empty table, gives an empty result.
Rows may repeat or lack an id; each is projected as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize
from tapekit.llm.bidiagonal import bidiagonalise, right_vectors, singular_values
from tapekit.llm.vectors import matrix, whole_vectors
from tapekit.sources.dataset import read_table

SCALE = 256
COMPONENTS = 4
# Triangular factors that one task combines, and that the driver takes.
_FACTORS = 32
_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def _factor(length: int, mean: np.ndarray) -> Callable:
    """The triangular factor of all rows of a task, minus ``mean``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.zeros((0, length))
        for batch in batches:
            if len(batch):
                rows = matrix(batch.column(0), length) - mean
                upper = np.linalg.qr(np.vstack([upper, rows]), mode="r")
        if len(upper):
            yield pa.RecordBatch.from_pydict({"row": pa.array(upper.tolist(), pa.list_(pa.float64()))})
    return run


def triangular_factor(rows: DataFrame, length: int, mean: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all ``rows`` (one list column) minus ``mean``."""
    spark, centre = rows.sparkSession, mean
    while True:
        rows = materialize(spark, rows.mapInArrow(_factor(length, centre), "row array<double>"), "factors")
        count, centre = rows.count(), np.zeros(length)
        if count <= _FACTORS * length:
            stacked = np.array([r.row for r in rows.toLocalIterator()]).reshape(-1, length)
            return np.linalg.qr(np.vstack([stacked, np.zeros((length, length))]), mode="r")
        rows = rows.repartition(-(-count // (_FACTORS * length)))


def _products(length: int, mean: np.ndarray, directions: np.ndarray) -> Callable:
    """Sums of the whitened rows of a task and of their products."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            whitened = (matrix(batch.column(0), length) - mean) @ directions
            whitened = np.column_stack([whitened, np.ones(len(whitened))])
            total = total + whitened.T @ whitened
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total.ravel()})
    return run


def identity_error(rows: DataFrame, length: int, mean: np.ndarray, directions: np.ndarray) -> float:
    """How far the covariance of the whitened ``rows`` is from the identity, at most."""
    size = directions.shape[1] + 1
    totals = np.zeros((size, size))
    found = rows.mapInArrow(_products(length, mean, directions), "i long, j long, total double")
    for r in found.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        totals[r.i, r.j] = r.total
    n, sums = totals[-1, -1], totals[-1, :-1]
    covariance = totals[:-1, :-1] / n - np.outer(sums / n, sums / n)
    return float(np.abs(covariance - np.eye(size - 1)).max())


def _exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of ``(n * x - sum) ** 2`` of each row; None where no long can hold it."""
    most = max(n * int(np.abs(x).max()) + abs(s) for s in sums)
    if len(sums) * most ** 2 < 1 << 63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
    return [e if e < 1 << 63 else None for e in exact]


def _project(length: int, n: int, sums: list[int], directions: np.ndarray, explained: np.ndarray, error: float) -> Callable:
    mean, k = np.array(sums) / n, directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, rows = matrix(batch.column(1), length), len(batch)
                row = pa.array(np.repeat(np.arange(rows), k))
                deviations = pa.array(_exact_deviations(x, n, sums), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                     deviations.take(row), pa.array(((x - mean) @ directions).ravel()),
                     pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """A row for each usable vector and each of the first ``components`` components.

    ``deviation`` is the exact squared distance from the mean, times n squared;
    ``explained`` the component's share of the variance; ``identity_error`` the
    largest departure of the whitened covariance from the identity.
    """
    spark = vectors.sparkSession
    whole, length = whole_vectors(vectors, scale)
    fit = materialize(spark, whole.select("_x").distinct(), "distinct-vectors")
    totals = fit.agg(F.count(F.lit(1)), *[F.sum(F.get("_x", F.lit(i))) for i in range(length)]).first()
    n, sums = totals[0], list(totals[1:])
    if n < 2:
        return spark.createDataFrame([], _SCHEMA)
    mean = np.array(sums) / n
    diagonal, upper, basis = bidiagonalise(triangular_factor(fit, length, mean))
    values = singular_values(diagonal, upper)
    first = values[:components][values[:components] > length * np.finfo(float).eps * values[0]]
    directions = basis @ right_vectors(diagonal, upper, first) * np.sqrt(n) / first
    error = identity_error(fit, length, mean, directions)
    explained = first ** 2 / (values ** 2).sum()
    return whole.select(F.col("vec_id").cast("long"), "_x").mapInArrow(
        _project(length, n, sums, directions, explained, error), _SCHEMA)


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
