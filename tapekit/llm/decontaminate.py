"""Benchmark passages in training documents, found with spaced seeds.

A seed is a hash of the words under a fixed mask; the positions that the mask
leaves out may hold any word, so a seed survives a substitution there. The
three masks together hit every passage of 15 words in which up to three words
were changed. The seeds of the benchmark are a table, and those of the
documents are joined with it on the hash. Around each hit the two texts are
aligned and compared word by word, and a passage counts if ``PASSAGE_WORDS``
words in a row agree in ``SIMILARITY`` of their places at least.

If the benchmark's hashes are few enough to be broadcast, tasks leave out the
seeds that it does not have before the join; otherwise all seeds are joined.

Words are letters, digits and non-ASCII characters, A-Z in lower case, so
punctuation and line breaks do not hide a passage. An item shorter than
``PASSAGE_WORDS`` must occur as a whole, and one of fewer than five words must
do so word for word. Missing texts and items, and those without words, match
nothing. A document row gives one row per item it repeats, with the longest
such passage; rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import materialize
from tapekit.llm.exact_dedup import ROW, as_given, by_row, numbered, without_rows
from tapekit.llm.textbatch import LOWER, Texts, map_texts, masked_hashes, slices, span_hashes
from tapekit.sources.dataset import read_table

MASKS = ("11111", "111011", "1101011")
PASSAGE_WORDS = 13
SIMILARITY = 0.8
# Items of fewer words than the shortest mask have one seed, of all their words.
SHORT_WORDS = len(MASKS[0])
# Different seed hashes of a benchmark that are still broadcast, at eight bytes each.
BROADCAST_SEEDS = 4_000_000

_LONGS = pa.list_(pa.int64())


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text number of every word."""
    begin, end, row = texts.words()
    return span_hashes(LOWER[texts.data], begin, end), row


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            words, row = _words(texts)
            own = np.split(words.view(np.int64), np.searchsorted(row, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(own, _LONGS)],
                                             ["item_id", "words"])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, words in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = words.values.to_numpy().view(np.uint64)
            masks = MASKS if len(words) >= SHORT_WORDS else ("1" * len(words),)
            found = [masked_hashes(words, np.zeros(len(words), int), mask) for mask in masks]
            seeds, places = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_pydict({"seed": seeds.view(np.int64), "item": np.full(len(seeds), item), "place": places})


def _document_seeds(masks: list[str], present: np.ndarray | None) -> Callable:
    """Words and seeds of the documents that have any seed in ``present`` (sorted), or of all if it is None."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                words, row = _words(texts)
                found = []
                for mask in masks:
                    seeds, at = masked_hashes(words, row, mask)
                    if present is not None:
                        near = np.minimum(np.searchsorted(present, seeds), len(present) - 1)
                        seeds, at = seeds[present[near] == seeds], at[present[near] == seeds]
                    if len(mask) < SHORT_WORDS:
                        # One place of a short item is as good as another.
                        _, first = np.unique(np.stack([row[at].astype(np.uint64), seeds]), axis=1, return_index=True)
                        seeds, at = seeds[first], at[first]
                    found.append((seeds, at))
                seeds, at = (np.concatenate(part) for part in zip(*found))
                order = np.argsort(row[at], kind="stable")
                seeds, at = seeds[order], at[order]
                cuts, hits = (np.searchsorted(r, np.arange(len(texts) + 1)) for r in (row, row[at]))
                with_hits = np.flatnonzero(np.diff(hits))
                if len(with_hits):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(texts.first + with_hits)),
                         pa.array([words[cuts[i]:cuts[i + 1]].view(np.int64) for i in with_hits], _LONGS),
                         pa.array([seeds[hits[i]:hits[i + 1]].view(np.int64) for i in with_hits], _LONGS),
                         pa.array([at[hits[i]:hits[i + 1]] - cuts[i] for i in with_hits], _LONGS)],
                        ["doc_id", "words", "seed", "at"])
    return run


def _overlap(text: np.ndarray, item: np.ndarray, item_words: int) -> tuple[int, int, float] | None:
    """Start, length and similarity of the agreeing stretch of two aligned windows."""
    span = min(PASSAGE_WORDS, item_words)
    if len(text) < span:
        return None
    same = np.concatenate([[0], np.cumsum(text == item)])
    least = span if item_words < SHORT_WORDS else SIMILARITY * span
    good = np.flatnonzero(same[span:] - same[:-span] >= least)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + span
    return first, last - first, float((same[last] - same[first]) / (last - first))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        windows = zip(batch.column("text_words"), batch.column("item_words"), batch.column("n_item").to_pylist())
        for i, (text, item, n) in enumerate(windows):
            passage = _overlap(text.values.to_numpy(), item.values.to_numpy(), n)
            if passage:
                rows.append(i)
                found.append(passage)
        if rows:
            kept = batch.select(["document", "doc_id", "item_id", "start"]).take(pa.array(rows))
            first, length, similarity = (np.array(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), kept.column(2), pa.array(kept.column(3).to_numpy() + first),
                 pa.array(length), pa.array(similarity)],
                ["document", "doc_id", "item_id", "first_word", "n_words", "similarity"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity`` of every benchmark item a document repeats."""
    spark = docs.sparkSession
    items = map_texts(benchmark.select(F.col("item_id").cast("long"), "text"), _item_words, "item_id long, words array<long>")
    items = materialize(spark, items.where(F.size("words") > 0).withColumn("item", F.monotonically_increasing_id()), "items")
    seeds = materialize(spark, items.select("item", "words").mapInArrow(_item_seeds, "seed long, item long, place long"), "seeds")
    short = items.where(F.size("words") < SHORT_WORDS).select(F.size("words").alias("n")).distinct().collect()
    hashes, present = seeds.select("seed").distinct(), None
    if hashes.count() <= broadcast_seeds:
        present = np.sort(hashes.toPandas()["seed"].to_numpy(np.int64).view(np.uint64))
        if not len(present):
            return spark.createDataFrame([], "doc_id long, item_id long, first_word long, n_words long, similarity double")
    masks = [*MASKS, *("1" * r.n for r in short)]
    found = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _document_seeds(masks, present),
                      "doc_id long, words array<long>, seed array<long>, at array<long>")
    found = materialize(spark, found.withColumn("document", F.monotonically_increasing_id()), "document-seeds")
    hits = found.select("document", F.inline(F.arrays_zip("seed", "at")))
    aligned = hits.join(seeds, "seed").select("document", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
    # Only the words that lie over each other are compared.
    start, skipped = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("text") - start, F.size("words") - skipped).cast("int")
    windows = (aligned.join(found.select("document", "doc_id", F.col("words").alias("text")), "document").join(items, "item")
               .select("document", "doc_id", "item_id", start.alias("start"), F.size("words").alias("n_item"),
                       F.slice("text", (start + 1).cast("int"), length).alias("text_words"),
                       F.slice("words", (skipped + 1).cast("int"), length).alias("item_words")))
    passages = windows.mapInArrow(_compare, "document long, doc_id long, item_id long, first_word long, n_words long, similarity double")
    longest = F.max(F.struct("n_words", (-F.col("first_word")).alias("before"), "similarity")).alias("best")
    return passages.groupBy("document", "doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage."""
    rows = numbered(docs)
    found = benchmark_passages(by_row(rows), benchmark).select(F.col("doc_id").alias(ROW)).distinct()
    return as_given(without_rows(rows, found), docs)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a benchmark passage, with the item and the place."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
