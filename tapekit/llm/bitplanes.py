"""Token ids in a compact binary format: shuffled planes under zstandard.

Ids of consecutive documents are cut into fixed-size blocks. Each block is
transposed, so that the first bytes (or bits) of all its ids lie together, then
the second ones, and every plane is compressed by itself: the high planes of
small ids are almost all zeros. A file is a Parquet table with one row per
group of whole documents, which keeps writing and reading on Spark's own file
systems; its chunk index lists the compressed size of every plane, so one block
can be read alone.

Documents are written in ascending id order, those without an id first. A
missing text is an empty one and holds only its end id. Rows that repeat an id
are written one after the other. An empty table gives files without rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.llm.textbatch import map_texts, slices
from tapekit.llm.tokens import encoder, load_spec
from tapekit.session import new_work_dir
from tapekit.sources.dataset import read_table

BLOCK_IDS = 65_536
# Ids after which a row of the file ends, at the end of a document.
ROW_IDS = 1 << 20
LEVEL = 3

_FILE = ("part int, row int, n_ids long, doc_ids array<long>, n_tokens array<long>, "
         "bits boolean, block_ids int, plane_sizes array<int>, planes binary")


def shuffle_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of a block of ``uint32`` ids, lowest byte or highest bit first."""
    if bits:
        return [p.tobytes() for p in np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32).T,
                                                 axis=1)]
    return [p.tobytes() for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def merge_planes(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The ``n`` ids that :func:`shuffle_planes` took apart."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n].T, axis=1)
        return rows.reshape(-1).view(">u4").astype(np.uint32)
    return np.ascontiguousarray(rows.T).reshape(-1).view("<u4").astype(np.uint32)


def _encode(spec: str, end_id: int, bits: bool, block_ids: int, row_ids: int) -> Callable:
    def row(part: int, number: int, docs: list, arrays: list[np.ndarray]) -> pa.RecordBatch:
        ids, press = np.concatenate(arrays), zstandard.ZstdCompressor(level=LEVEL)
        planes = [press.compress(p) for at in range(0, len(ids), block_ids)
                  for p in shuffle_planes(ids[at:at + block_ids], bits)]
        values = [part, number, len(ids), docs, [len(a) for a in arrays], bits, block_ids, [len(p) for p in planes],
                  b"".join(planes)]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.int32(),
                 pa.list_(pa.int32()), pa.binary()]
        names = ["part", "row", "n_ids", "doc_ids", "n_tokens", "bits", "block_ids", "plane_sizes", "planes"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.uint32)
        part, number, docs, arrays, held = 0, 0, [], [], 0
        for batch in batches:
            part, doc_ids = batch.column(0)[0].as_py() if len(batch) else part, batch.column(1).to_pylist()
            for texts in slices(batch.column(2)):
                for at, ids in enumerate(encoder(spec).encode(texts), texts.first):
                    docs.append(doc_ids[at])
                    arrays.append(np.concatenate([ids, end]))
                    held += len(arrays[-1])
                    if held >= row_ids:
                        yield row(part, number, docs, arrays)
                        number, docs, arrays, held = number + 1, [], [], 0
        if docs:
            yield row(part, number, docs, arrays)
    return run


def write_tokens(docs: DataFrame, path: str, spec: str, end_id: int, bits: bool = False,
                 block_ids: int = BLOCK_IDS, row_ids: int = ROW_IDS) -> None:
    """Encode every document, append ``end_id`` and write the ids to the new folder ``path``."""
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    map_texts(ordered, _encode(spec, end_id, bits, block_ids, row_ids), _FILE).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(len(batch)):
            line = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
            per_block, cuts = (32 if line["bits"] else 4), np.cumsum([0, *line["plane_sizes"]])
            left, blocks = line["n_ids"], []
            for first in range(0, len(line["plane_sizes"]), per_block):
                planes = [expand.decompress(line["planes"][cuts[i]:cuts[i + 1]]) for i in range(first, first + per_block)]
                blocks.append(merge_planes(planes, min(left, line["block_ids"]), line["bits"]))
                left -= len(blocks[-1])
            data, ends = np.concatenate(blocks).astype("<u4").tobytes(), np.cumsum([0, *line["n_tokens"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(line["doc_ids"], pa.int64()), pa.array(ends[:-1] + line["row_start"], pa.int64()),
                 pa.array(line["n_tokens"], pa.int64()),
                 pa.array([data[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all documents before this one. The running sums see one number per
    row of the files, and one per file part.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "row", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("n")).join(
        parts, "part").select("part", "row", (F.col("part_start") + F.col("n")).alias("row_start"))
    starts, _ = broadcast_if_small(materialize(spark, starts, "token-starts"))
    return map_texts(files.join(starts, ["part", "row"]), _decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), path, load_spec(), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
