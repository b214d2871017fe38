"""Best-fit packing of documents into training sequences of fixed capacity.

Only documents longer than a sequence are cut. Pieces and gaps are matched by
size in bulk-synchronous steps: in descending order of length, all pieces of
one length sweep upwards from their own size to the tightest gaps, conflicts
are settled by rank (the first ranks take the first gaps), the gaps shrink, and
the next step begins. New sequences are opened only when no gap is left.

A size is at most the capacity, so the sorted state of a step is one count per
size, however many documents there are; that state is all the driver holds. The
documents themselves are ranked within their length and matched to their places
in parallel.

A missing text is an empty one and holds only its end id. Rows that repeat an
id are packed one by one, as are rows without an id. An empty table needs no sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize
from tapekit.llm.textbatch import map_texts, slices
from tapekit.llm.tokens import encoder, load_spec
from tapekit.sources.dataset import read_table

CAPACITY = 2048
# Pieces of one length that are ranked in one task.
RANKED_ROWS = 1_000_000

_PLACE = "sequence_id long, offset long"


def _cut(spec: str, end_id: int, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for texts in slices(batch.column(1)):
                rows = []
                for at, ids in enumerate(encoder(spec).encode(texts), texts.first):
                    doc_id, ids = batch.column(0)[at].as_py(), np.concatenate([ids, end])
                    rows += [(doc_id, i, start, ids[start:start + capacity])
                             for i, start in enumerate(range(0, len(ids), capacity))]
                doc_ids, pieces, starts, parts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(p) for p in parts], pa.int64()),
                     pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
    return run


def cut_documents(docs: DataFrame, spec: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; every document ends with ``end_id``.
    """
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _cut(spec, end_id, capacity), "doc_id long, piece int, start long, length long, ids binary")


def match_sizes(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    One row per match: length, first rank, pieces per sequence, first sequence,
    offset of the first piece in each. Ranks of a length are matched in order.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}    # size -> runs of (first sequence, how many)
    sizes: list[int] = []                          # the sizes of open gaps, ascending
    opened, matches = 0, []

    def release(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = min(size // length, left)
            used = min(n, left // each)
            matches.append((length, rank, each, first, capacity - size))
            release(size, first + used, n - used)
            release(size - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return np.array(matches, np.int64).reshape(-1, 5)


def _places(matches: np.ndarray) -> Callable:
    """Looks up the match of each piece by its length and rank."""
    keys = (matches[:, 0] << 44) + matches[:, 1]
    order = np.argsort(keys)
    keys, matches = keys[order], matches[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, from_rank, each, sequence, offset = matches[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            places = {"sequence_id": sequence + (rank - from_rank) // each,
                      "offset": offset + (rank - from_rank) % each * length}
            kept = [name for name in batch.schema.names if name != "_rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *map(pa.array, places.values())],
                                             [*kept, *places])
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, ranked_rows: int = RANKED_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; columns besides ``length`` are carried along.

    Lengths lie between 1 and ``capacity``. Equal lengths are ranked in groups
    of about ``ranked_rows``, so a very common length does not meet in one task.
    """
    spark = pieces.sparkSession
    pieces = materialize(spark, pieces, "pieces")
    groups = -(-pieces.count() // ranked_rows) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_in_group", F.row_number().over(within) - 1).join(firsts, ["length", "_group"])
              .select(*pieces.columns, (F.col("_first") + F.col("_in_group")).alias("_rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_texts(ranked, _places(match_sizes(counts, capacity)), f"{schema}, {_PLACE}")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id, ids``, from pieces that carry their ``ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` pieces
    return packed.groupBy("sequence_id").agg(pieces.alias("p")).select(
        "sequence_id", F.aggregate("p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def pack_documents(docs: DataFrame, spec: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document, with a checksum of its ids in place of the ids."""
    pieces = cut_documents(docs, spec, end_id, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, capacity)


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, root, "documents"), load_spec())
