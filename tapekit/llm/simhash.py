"""Near duplicates by SimHash fingerprints and pigeonhole blocks.

A document's fingerprint has a bit set where more than half of its shingle
hashes do. Fingerprints are split into ``distance + 3`` blocks of bits: two of
them within ``distance`` bits agree on three blocks at least, so every close
pair meets in a join on some three blocks, and the Hamming distance is then
verified. Equal fingerprints are one node, however many documents share them.

A crowded block (a large family of near copies) is not joined pair by pair.
Its fingerprints are instead linked through every value one bit away: two
fingerprints within two bits have such a value in common, and a value has at
most 65 fingerprints around it, so the links stay linear and none is lost.

A missing text is an empty one; a text without words has fingerprint zero and
is linked like any other. Rows without an id take part but are never the name of a component.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tapekit.functions.joins import materialize
from tapekit.llm.exact_dedup import ROW, as_given, by_row, numbered, surplus_rows, without_rows
from tapekit.llm.graph import components
from tapekit.llm.textbatch import map_texts, raw_texts
from tapekit.sources.dataset import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints of one block value that are still compared pair by pair.
CROWDED_BLOCK = 32
_SPACE = re.compile(rb"[\t-\r ]")
_PART_BYTES = 1 << 20


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte of text at a time."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + _PART_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned number."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for part in _word_lists(text.lower()):
        words += part
        if len(words) < shingle_words:
            continue
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        joined = b" ".join(words)
        spans = zip((ends - lengths)[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())
        hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes) // 8
        words = words[len(words) - shingle_words + 1:]
    if not total and words:
        ones = np.unpackbits(np.frombuffer(xxh64_digest(b" ".join(words), 42), np.uint8))
        total = 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in raw_texts(batch.column(1))), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])
    return run


def block_masks(distance: int) -> list[int]:
    """Signed 64-bit masks, one for every choice of three among ``distance + 3`` blocks."""
    edges = [round(i * 64 / (distance + 3)) for i in range(distance + 4)]
    blocks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b | c for a, b, c in itertools.combinations(blocks, 3))]


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED_BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (distinct ``fp``) within ``distance`` bits.

    Every link is a pair within that distance. Pairs from crowded blocks may
    be left out when a chain of links joins them.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    if distance == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("block"))
                     for i, m in enumerate(block_masks(distance))])
    keyed = prints.select("fp", F.inline(keys))
    sizes = keyed.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(prints.sparkSession, keyed.join(sizes, ["mask", "block"]), "blocks")
    few = shared.where(F.col("n") <= crowded)
    pairs = (few.select("mask", "block", F.col("fp").alias("a"))
             .join(few.select("mask", "block", F.col("fp").alias("b")), ["mask", "block"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    around = (shared.where(F.col("n") > crowded).select("fp").distinct()
              .select("fp", F.explode(F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips]))
                      .alias("near")))
    if distance == 1:
        # One of a pair within one bit is itself the shared value.
        linked = around.join(prints.select(F.col("fp").alias("near")), "near").select(
            F.col("near").alias("a"), F.col("fp").alias("b"))
    else:
        linked = around.select(F.min("fp").over(Window.partitionBy("near")).alias("a"), F.col("fp").alias("b"))
    return pairs.union(linked.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    crowded: int = CROWDED_BLOCK) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id reachable over close fingerprints."""
    spark = docs.sparkSession
    marked = materialize(spark, map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _fingerprints(shingle_words), "doc_id long, fp long"), "fingerprints")
    prints = materialize(spark, marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "prints")
    roots = components(close_links(prints.select("fp"), distance, crowded))
    classes = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    names = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = classes.join(names, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each component, that with the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates(by_row(rows), **options).select(
        F.col("doc_id").alias(ROW), F.col("component_id").alias("_group"))
    return as_given(without_rows(rows, surplus_rows(rows, groups, largest=False)), docs)


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components over all documents, one row per document."""
    return near_duplicates(read_table(spark, root, "documents"))
