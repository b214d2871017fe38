"""Compression of embeddings into one byte per part, by Lloyd's algorithm on cover trees.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. The codebooks come from rounds of
Lloyd's algorithm over all vectors: assign every part, then move every entry to
the mean of its parts.

A task keeps the parts of some thousand vectors in cover trees, which are
written once. A node knows its centre, its radius and the sum of its points.
If, by the triangle inequality, one entry is nearest to all points of a node,
they are assigned together and their sum is taken as it stands; only the points
of nodes where this is open are compared one by one. All arithmetic on
coordinates is in whole numbers, so the result does not depend on how the
vectors are spread over tasks.

Rows with an unusable vector (see :func:`tapekit.llm.vectors.whole_vectors`)
are left out. Rows that repeat count as often as they occur. Rows without an id
come last when the first entries are chosen. If there are fewer vectors than
entries, the codebooks are shorter. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.llm.vectors import matrix, whole_vectors
from tapekit.sources.dataset import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Vectors whose trees one task builds together.
CHUNK_VECTORS = 8192
_LEAF_POINTS = 16


@dataclass
class CoverTree:
    """Points in an order that keeps every subtree together, and its nodes level by level.

    Node ``i`` holds ``points[low[i]:high[i]]``, the first of them its centre,
    and has the nodes ``children[i]:children[i] + n_children[i]`` below it.
    """

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    sums: np.ndarray
    children: np.ndarray
    n_children: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``a`` to every row of ``b``."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def build_tree(points: np.ndarray) -> CoverTree:
    """The cover tree of at least one point.

    The children of a node cover it with half its radius, their centres are
    more than that apart, and the first child keeps the node's own centre.
    """
    order = np.arange(len(points))
    low, high, squares, children = [0], [len(points)], [int(((points - points[0]) ** 2).sum(axis=1).max())], []
    for node, start in enumerate(low):  # the lists grow while nodes are split
        children.append(len(low))
        if high[node] - start <= _LEAF_POINTS or not squares[node]:
            continue
        rest, at = order[start:high[node]].copy(), start
        while len(rest):
            squared = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1)
            covered = 4 * squared <= squares[node]
            own = rest[covered]
            order[at:at + len(own)] = own
            low.append(at)
            at += len(own)
            high.append(at)
            squares.append(int(squared[covered].max()))
            rest = rest[~covered]
    ordered = points[order]
    running = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(ordered, axis=0)])
    low, high, children = np.array(low), np.array(high), np.array(children)
    return CoverTree(order, ordered, low, high, np.sqrt(np.array(squares, float)), running[high] - running[low],
                     children, np.diff(children, append=len(low)))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all spans one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, and each entry's number and sum of points."""
    codes = np.zeros(len(tree.points), np.uint8)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        distances = np.sqrt(squared_distances(tree.points[tree.low[nodes]], entries).astype(float))
        best = distances.argmin(axis=1)
        nearest = distances[np.arange(len(nodes)), best]
        distances[np.arange(len(nodes)), best] = np.inf
        # The margin covers the rounding of the roots.
        whole = distances.min(axis=1) - nearest > 2 * tree.radius[nodes] + 1e-9 * (1 + nearest)
        settled, own = nodes[whole], best[whole]
        sizes = tree.high[settled] - tree.low[settled]
        codes[_spans(tree.low[settled], sizes)] = np.repeat(own, sizes)
        np.add.at(counts, own, sizes)
        np.add.at(sums, own, tree.sums[settled])
        nodes = nodes[~whole]
        leaves = nodes[tree.n_children[nodes] == 0]
        at = _spans(tree.low[leaves], tree.high[leaves] - tree.low[leaves])
        codes[at] = squared_distances(tree.points[at], entries).argmin(axis=1)
        np.add.at(counts, codes[at], 1)
        np.add.at(sums, codes[at], tree.points[at])
        nodes = _spans(tree.children[nodes], tree.n_children[nodes])
    return codes, counts, sums


def _plant(length: int, parts: int, chunk: int) -> Callable:
    """Each chunk of rows as its other columns and a tree per part."""
    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        x = matrix(table.column("_x").chunk(0), length)
        trees = [build_tree(part) for part in np.split(x, parts, axis=1)]
        return pa.RecordBatch.from_pydict({"trees": pa.array([pickle.dumps(trees)], pa.binary()),
                                           "rows": pa.array([pickle.dumps(table.drop(["_x"]))], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for at in range(0, len(batch), chunk):
                waiting.append(batch.slice(at, chunk))
                n += len(waiting[-1])
                if n >= chunk:
                    yield packed(waiting)
                    waiting, n = [], 0
        if waiting:
            yield packed(waiting)
    return run


def _moved(codebooks: list[np.ndarray]) -> Callable:
    """Number and sum of the points of each entry, a row for each part, entry and chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees in batch.column("trees"):
                for part, (tree, entries) in enumerate(zip(pickle.loads(trees.as_py()), codebooks)):
                    _, counts, sums = assign(tree, entries)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part] * len(counts), pa.int64()), "entry": pa.array(range(len(counts)), pa.int64()),
                        "n": pa.array(counts), "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})
    return run


def _encoded(codebooks: list[np.ndarray]) -> Callable:
    """The rows of each chunk with their code and squared error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees, rows in zip(batch.column("trees"), batch.column("rows")):
                table = pickle.loads(rows.as_py())
                codes, error = np.zeros((len(table), len(codebooks)), np.uint8), np.zeros(len(table), np.int64)
                for part, (tree, entries) in enumerate(zip(pickle.loads(trees.as_py()), codebooks)):
                    own, _, _ = assign(tree, entries)
                    codes[tree.order, part] = own
                    error[tree.order] += ((tree.points - entries[own]) ** 2).sum(axis=1)
                table = table.append_column("code", pa.array([c.tobytes().hex() for c in codes], pa.string()))
                yield from table.append_column("error", pa.array(error)).to_batches()
    return run


def learn_codebooks(trees: DataFrame, codebooks: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """``codebooks`` after so many rounds of Lloyd's algorithm; an entry that no part is nearest to stays."""
    width = codebooks[0].shape[1]
    for _ in range(rounds):
        moved = trees.select("trees").mapInArrow(_moved(codebooks), "part long, entry long, n long, sums array<long>")
        codebooks = [c.copy() for c in codebooks]
        for r in moved.groupBy("part", "entry").agg(
                F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")).collect():
            if r.n:
                codebooks[r.part][r.entry] = [total // r.n for total in r.sums]
    return codebooks


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
             chunk: int = CHUNK_VECTORS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` of each usable vector, and the codebook of each part."""
    spark = vectors.sparkSession
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    whole, length = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "label", "embedding"), scale)
    if length % parts:
        raise ValueError(f"vectors of {length} entries cannot be cut into {parts} equal parts")
    rows = whole.select("vec_id", "label", "_x")
    label = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "_x").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], schema), []
    trees = materialize(spark, rows.mapInArrow(_plant(length, parts, chunk), "trees binary, rows binary"), "cover-trees")
    codebooks = learn_codebooks(trees, np.split(np.array([r["_x"] for r in first]), parts, axis=1), rounds)
    return trees.mapInArrow(_encoded(codebooks), schema), codebooks


def vector_code_report(vectors: DataFrame, **options) -> DataFrame:
    """``vec_id, code, error``, the error of all vectors of the same label, and a digest of the codebooks."""
    coded, codebooks = compress(vectors, **options)
    coded = materialize(vectors.sparkSession, coded, "codes")
    digest = hashlib.sha256(",".join(str(v) for c in codebooks for v in c.ravel().tolist()).encode()).hexdigest()
    errors, _ = broadcast_if_small(coded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error")))
    return coded.join(errors, coded["label"].eqNullSafe(errors["_of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with their errors."""
    return vector_code_report(read_table(spark, root, "embeddings"))
