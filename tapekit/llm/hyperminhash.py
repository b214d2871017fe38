"""Near duplicates by the overlap of their word shingles, found with HyperMinHash.

The hashes of a document's distinct shingles fall into buckets; a bucket keeps
its smallest hash in 16 bits, as the count of leading zeros and some mantissa
bits. Bands of these registers are joined, which pairs documents of high
overlap almost surely (a pair at the limit of 0.8 is missed about once in 10**8
cases). The registers then estimate the overlap, corrected for registers that
agree by chance, and what passes is verified on the whole sets.

Documents with the same set are one node, however many there are. In a band
that many nodes share, each is compared with the most central one only; nodes
that this leaves in different components are compared exactly, in blocks, where
a task returns a spanning forest of the links and not the pairs.

A text with fewer words than a shingle is one shingle as a whole. A missing
text, or one without words, has an empty set and is linked with nothing. Rows
without an id take part but never name a component; rows that repeat an id are
judged by their own texts. Other columns are not read. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.llm.graph import components
from tapekit.llm.textbatch import LOWER, SPACE_SEPARATED, Texts, map_texts, masked_hashes, slices, span_hashes
from tapekit.sources.dataset import read_table

SHINGLE_WORDS = 4
# Linked if this many hundredths of the union are shared.
MIN_PERCENT = 80
# Nodes of one band that are still compared pair by pair.
CROWDED_BAND = 16
# Nodes that one task compares with as many others.
BLOCK_NODES = 1000

_BUCKET_BITS = 8
_BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_BAND_REGISTERS = 5
_BANDS = _BUCKETS // _BAND_REGISTERS
# An estimate may fall short of the limit by six standard deviations.
_ESTIMATE_SLACK = 0.15
_VALUE_BITS = 64 - _BUCKET_BITS
_BUCKET_STARTS = np.arange(_BUCKETS, dtype=np.uint64) << np.uint64(_VALUE_BITS)
# The order in which an empty bucket looks for a filled one to copy.
_BORROWING = np.random.RandomState(7).random_sample((_BUCKETS, _BUCKETS))


def shingle_sets(texts: Texts, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    begin, end, row = texts.words(SPACE_SEPARATED)
    words = span_hashes(LOWER[texts.data], begin, end)
    hashes, at = masked_hashes(words, row, "1" * shingle_words)
    numbers = np.arange(len(texts) + 1)
    of_words, of_hashes = np.searchsorted(row, numbers), np.searchsorted(row[at], numbers)
    for i in range(len(texts)):
        own, n = hashes[of_hashes[i]:of_hashes[i + 1]], of_words[i + 1] - of_words[i]
        if 0 < n < shingle_words:
            own, _ = masked_hashes(words[of_words[i]:of_words[i + 1]], np.zeros(n, int), "1" * n)
        yield np.unique(own)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of at least one sorted hash."""
    starts = np.searchsorted(hashes, _BUCKET_STARTS)
    filled = np.flatnonzero(np.diff(starts, append=len(hashes)))
    least = hashes[starts[filled]] & np.uint64((1 << _VALUE_BITS) - 1)
    # A floating-point number is an exponent, which tells the leading zeros, and a mantissa.
    bits = (least + np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - _MANTISSA_BITS)
    registers = np.zeros(_BUCKETS, np.uint16)
    registers[filled] = bits - np.uint64(1023 << _MANTISSA_BITS)
    if len(filled) < _BUCKETS:
        empty = np.setdiff1d(np.arange(_BUCKETS), filled)
        registers[empty] = registers[filled[_BORROWING[np.ix_(empty, filled)].argmin(axis=1)]]
    return registers


@lru_cache(maxsize=256)
def chance_agreement(quarter_log: int) -> float:
    """How often registers of two unlike sets of ``2 ** (quarter_log / 4)`` shingles agree."""
    load = 2 ** (quarter_log / 4) / _BUCKETS
    values = load / -np.expm1(-load)
    steps = 1 + np.arange((1 << _MANTISSA_BITS) + 1) / (1 << _MANTISSA_BITS)
    edges = steps * 0.5 ** np.arange(1, _VALUE_BITS)[:, None]
    return float((np.diff(np.exp(values * np.log1p(-np.minimum(edges, 1 - 1e-16))), axis=1) ** 2).sum())


def _marks(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, registers = [], [], []
            for texts in slices(batch.column(1)):
                for hashes in shingle_sets(texts, shingle_words):
                    sizes.append(len(hashes))
                    keys.append(blake2b(hashes, digest_size=16).digest() if len(hashes) else None)
                    registers.append(sketch(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_key", "registers"])
    return run


def _whole_sets(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                sets = [s for s in shingle_sets(texts, shingle_words) if len(s)]
                if sets:
                    cuts = np.cumsum([0, *map(len, sets)])
                    hashes = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                    keys = pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary())
                    yield pa.RecordBatch.from_arrays([keys, hashes], ["set_key", "hashes"])
    return run


def _likely(least: float) -> Callable:
    """Pairs whose registers estimate an overlap of ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, _BUCKETS)
                    for c in ("a_registers", "b_registers"))
            sizes = np.sqrt(batch.column("a_n").to_numpy() * batch.column("b_n").to_numpy().astype(float))
            chance = np.array([chance_agreement(int(q)) for q in np.rint(4 * np.log2(sizes))])
            estimate = ((a == b).mean(axis=1) - chance) / (1 - chance)
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= least))
    return run


def _sets_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node, n, hashes`` of the ``wanted`` nodes, computed from the text of one of each node's documents."""
    spark = docs.sparkSession
    no_id = F.lit(-(1 << 63))
    wanted = materialize(spark, nodes.join(wanted.distinct(), "node").select(
        "node", "n", "set_key", F.coalesce("least_id", no_id).alias("_id")), "wanted")
    ids, _ = broadcast_if_small(wanted.select("_id").distinct())
    texts = docs.withColumn("_id", F.coalesce("doc_id", no_id)).join(ids, "_id", "left_semi").select("doc_id", "text")
    sets = map_texts(texts, _whole_sets(shingle_words), "set_key binary, hashes array<long>")
    # Repeated ids may bring a set twice, or sets that nobody asked for.
    found = sets.join(wanted.select("node", "n", "set_key"), "set_key").dropDuplicates(["node"])
    return materialize(spark, found.select("node", "n", "hashes"), "sets")


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets overlap enough."""
    a, b = (sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns]) for side in "ab")
    both = pairs.join(a, F.col("a") == F.col("a_node")).join(b, F.col("b") == F.col("b_node"))
    shared = F.size(F.array_intersect("a_hashes", "b_hashes"))
    return (both.select("a", "b", shared.alias("_shared"), (F.col("a_n") + F.col("b_n")).alias("_both"))
            .where(100 * F.col("_shared") >= min_percent * (F.col("_both") - F.col("_shared"))).select("a", "b"))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix of links connects, and no more than needed."""
    new, links = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            a = reached.pop()
            near = np.flatnonzero(linked[a] & new)
            new[near] = False
            links += [(a, b) for b in near.tolist()]
            reached += near.tolist()
    return links


def _shared_counts(owner: np.ndarray, hashes: np.ndarray, n: int, columns: int = 4096) -> np.ndarray:
    """Shared hashes of every two of ``n`` sets, by products of 0/1 matrices."""
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    several = times > 1
    place = np.cumsum(several) - 1
    use = several[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column, counts = owner[order], column[order], np.zeros((n, n), np.float32)
    for low in range(0, int(several.sum()), columns):
        first, last = np.searchsorted(column, [low, low + columns])
        part = np.zeros((n, columns), np.float32)
        part[owner[first:last], column[first:last] - low] = 1
        counts += part @ part.T
    return counts


def _block_links(min_percent: int) -> Callable:
    def run(block: pa.Table) -> pa.Table:
        lists = block.column("hashes").combine_chunks()
        sizes, nodes = block.column("n").to_numpy(), block.column("node").to_numpy()
        owner = np.repeat(np.arange(len(block)), sizes)
        shared = _shared_counts(owner, lists.flatten().to_numpy(), len(block))
        links = spanning_links(100 * shared >= min_percent * (sizes[:, None] + sizes[None, :] - shared))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})
    return run


def _remaining_links(docs: DataFrame, nodes: DataFrame, crowded: DataFrame, links: DataFrame, shingle_words: int,
                     min_percent: int, block_nodes: int) -> DataFrame:
    """Links between components that still meet in a crowded band, from exact comparisons in blocks."""
    spark = docs.sparkSession
    members = crowded.select("band", "node", "members").join(components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    split = members.groupBy("band").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low < _high")
    open_bands = materialize(spark, members.join(split, "band").select("band", "node", "members"), "open-bands")
    if open_bands.isEmpty():
        return links
    sets = _sets_of(docs, nodes, open_bands.select("node"), shingle_words)
    blocks = F.ceil(F.col("members") / F.lit(block_nodes)).cast("int")
    placed = open_bands.withColumn("_own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.select("node", "band", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
    found = placed.join(sets, "node").groupBy("band", "_i", "_j").applyInArrow(_block_links(min_percent), "a long, b long")
    return links.union(found).distinct()


def node_links(docs: DataFrame, nodes: DataFrame, shingle_words: int, min_percent: int, crowded_band: int,
               block_nodes: int) -> DataFrame:
    """Verified links ``a, b`` that connect all nodes whose sets overlap enough."""
    spark = docs.sparkSession
    size = 2 * _BAND_REGISTERS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + i * size, size)) for i in range(_BANDS)])
    banded = nodes.select("node", "n", F.explode(keys).alias("band"))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(spark, banded.join(counts, "band"), "bands")

    few = shared.where(F.col("members") <= crowded_band)
    a, b = (few.select("band", F.col("node").alias(side), F.col("n").alias(f"{side}_n")) for side in "ab")
    pairs = a.join(b, "band").where("a < b").select("a", "b", "a_n", "b_n")
    crowded = shared.where(F.col("members") > crowded_band)
    # The text that the others were made from shares more and larger bands than they do.
    weights = crowded.groupBy("node").agg(F.sum("members").alias("weight"))
    centres = crowded.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node", "n")).alias("centre"))
    stars = crowded.join(centres, "band").where("node <> centre.node").select(
        F.col("node").alias("a"), F.col("centre.node").alias("b"), F.col("n").alias("a_n"), F.col("centre.n").alias("b_n"))
    # Sets of very unlike sizes cannot overlap enough.
    near = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * min_percent
    pairs = pairs.union(stars).where(near).distinct()
    registers = nodes.select("node", "registers")
    for side in "ab":
        pairs = pairs.join(registers.select(F.col("node").alias(side), F.col("registers").alias(f"{side}_registers")), side)
    likely = materialize(spark, pairs.mapInArrow(_likely(min_percent / 100 - _ESTIMATE_SLACK), "a long, b long"), "likely")
    sets = _sets_of(docs, nodes, likely.select(F.explode(F.array("a", "b")).alias("node")), shingle_words)
    links = materialize(spark, _verified(likely, sets, min_percent), "links")
    return _remaining_links(docs, nodes, crowded, links, shingle_words, min_percent, block_nodes)


def overlap_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                   crowded_band: int = CROWDED_BAND, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the smallest id reachable over links, and whether it is the row's own."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marks = materialize(spark, map_texts(docs, _marks(shingle_words), "doc_id long, n_shingles long, set_key binary, registers binary"),
                        "sketches")
    nodes = materialize(spark, marks.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.any_value("n_shingles").alias("n"), F.any_value("registers").alias("registers"),
    ).withColumn("node", F.monotonically_increasing_id()), "nodes")
    roots = components(node_links(docs, nodes, shingle_words, min_percent, crowded_band, block_nodes))
    classes = nodes.select("set_key", "least_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = materialize(spark, classes.join(names, "root").select("set_key", "component_id"), "components")
    rows = marks.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all documents, one row per document."""
    return overlap_groups(read_table(spark, root, "documents"))
