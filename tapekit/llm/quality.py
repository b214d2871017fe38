"""Text quality by a factorisation machine.

Features of a text are its hashed words (weighted by how often they occur),
statistics of its structure, and optional numeric metadata; the numbers are cut
into steps, each a feature of its own. Every feature has a weight and a short
vector, and each pair of features interacts through the product of their
vectors. The sum over all pairs equals half of (square of the sum minus sum of
the squares), so a text is scored in time linear in its features.

A missing text is an empty one and is scored from its structure alone. Missing
metadata is a feature of its own. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.llm.exact_dedup import ROW, as_given, by_row, numbered, without_rows
from tapekit.llm.sampling import sample_rows
from tapekit.llm.textbatch import LOWER, WORD_BYTES, Texts, map_texts, slices, span_hashes
from tapekit.sources.dataset import read_table

WORD_FEATURES = 1 << 15
RANK = 8
# Labelled texts that the machine is fitted on.
SAMPLE_ROWS = 8_000
THRESHOLD = 0.7
_STEPS = 24
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_STOP = np.isin(_CODES, list(b".,;:"))
_SYMBOL = ~(WORD_BYTES | _SPACE | _STOP)
_STATISTICS = 9


@dataclass
class QualityModel:
    """Bias, weights and interaction vectors of the features, and the metadata columns."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...]


def _steps(values: np.ndarray) -> np.ndarray:
    return np.clip(values, 0, _STEPS - 1).astype(np.int64)


def features(texts: Texts, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of every non-zero feature, by text."""
    n, data, first = len(texts), texts.data, texts.starts[:-1]
    begin, end, row = texts.words()
    hashes = span_hashes(LOWER[data], begin, end) & np.uint64(WORD_FEATURES - 1)
    repeats = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=n)
    keys, counts = np.unique(row * WORD_FEATURES + hashes.astype(np.int64), return_counts=True)
    rows, values = keys // WORD_FEATURES, np.log1p(counts)
    norm = np.sqrt(np.bincount(rows, values ** 2, minlength=n))
    size = np.diff(texts.starts) - 1
    words = np.bincount(row, minlength=n)

    def share(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data], first, dtype=np.int64) / np.maximum(size, 1)

    distinct = np.bincount(rows, minlength=n) / np.maximum(words, 1)
    statistics = [2 * np.log2(size + 1), 2 * size / np.maximum(words, 1), 40 * share(_UPPER), 40 * share(_DIGIT),
                  80 * share(_SYMBOL), 80 * share(_STOP), 23 * distinct, 60 * (share(_SPACE) - 0.05),
                  40 * repeats / np.maximum(words, 1)]
    numbers = [_steps(s) for s in statistics]
    numbers += [np.where(np.isnan(m), _STEPS - 1, np.minimum(_steps(2 * np.log2(np.maximum(np.nan_to_num(m), 0) + 1)),
                                                             _STEPS - 2)) for m in metadata]
    fixed = np.stack([WORD_FEATURES + i * _STEPS + s for i, s in enumerate(numbers)], axis=1)
    rows = np.concatenate([rows, np.repeat(np.arange(n), fixed.shape[1])])
    order = np.argsort(rows, kind="stable")
    found = np.concatenate([keys % WORD_FEATURES, fixed.ravel()])
    values = np.concatenate([values / np.maximum(norm[keys // WORD_FEATURES], 1e-9), np.ones(fixed.size)])
    return rows[order], found[order], values[order].astype(np.float32)


def margins(bias: float, weights: np.ndarray, vectors: np.ndarray, starts: np.ndarray, found: np.ndarray,
            values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text, and the sums of its weighted vectors. ``starts`` marks where texts begin."""
    scaled = vectors[found] * values[:, None]
    sums = np.add.reduceat(scaled, starts)
    pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
    return bias + np.add.reduceat(weights[found] * values, starts) + pairs, sums


def _metadata(batch: pa.RecordBatch, texts: Texts, first_column: int) -> list[np.ndarray]:
    return [np.array(c.slice(texts.first, len(texts)).to_pandas(), float) for c in batch.columns[first_column:]]


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            row, found, values = features(texts, _metadata(batch, texts, 2))
            cuts = np.searchsorted(row, np.arange(1, len(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)),
                 pa.array([f.astype(np.int32).tobytes() for f in np.split(found, cuts)]),
                 pa.array([v.tobytes() for v in np.split(values, cuts)])], ["quality", "found", "values"])


def fit_quality(labelled: DataFrame, metadata: tuple[str, ...] = (), sample: int = SAMPLE_ROWS,
                rounds: int = 8) -> QualityModel:
    """Fit on a bounded sample of ``labelled``: ``doc_id``, ``text``, ``quality`` (0 or 1) and the metadata."""
    chosen = sample_rows(labelled.where("quality IS NOT NULL"), "doc_id", sample)
    table = map_texts(chosen.select(F.col("quality").cast("int"), "text", *[F.col(m).cast("double") for m in metadata]), _sample_features, "quality int, found binary, values binary").toArrow()
    table = table.sort_by([("quality", "ascending"), ("found", "ascending")])
    size = WORD_FEATURES + (_STATISTICS + len(metadata)) * _STEPS
    rng = np.random.default_rng(7)
    weights, vectors = np.zeros(size, np.float32), rng.normal(0, 0.02, (size, RANK)).astype(np.float32)
    if not len(table):
        return QualityModel(0.0, weights, 0 * vectors, metadata)
    labels = np.array(table["quality"].to_pylist(), np.float32)
    found = [np.frombuffer(f, np.int32) for f in table["found"].to_pylist()]
    values = [np.frombuffer(v, np.float32) for v in table["values"].to_pylist()]
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    seen_w, seen_v = np.full(size, 1e-6, np.float32), np.full((size, RANK), 1e-6, np.float32)
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 256)):
            f, v = np.concatenate([found[i] for i in part]), np.concatenate([values[i] for i in part])
            lengths = np.array([len(found[i]) for i in part])
            odds, sums = margins(bias, weights, vectors, np.cumsum(lengths) - lengths, f, v)
            error = np.repeat((1 / (1 + np.exp(-odds)) - labels[part]) / len(part), lengths)
            slope = (error * v)[:, None] * (np.repeat(sums, lengths, axis=0) - vectors[f] * v[:, None])
            used, place = np.unique(f, return_inverse=True)
            step = np.bincount(place, error * v) + 1e-5 * weights[used]
            seen_w[used] += step ** 2
            weights[used] -= 0.1 * step / np.sqrt(seen_w[used])
            step = np.stack([np.bincount(place, s) for s in slope.T], axis=1) + 1e-5 * vectors[used]
            seen_v[used] += step ** 2
            vectors[used] -= 0.02 * step / np.sqrt(seen_v[used])
    return QualityModel(bias, weights, vectors, metadata)


def _score(model: QualityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                row, found, values = features(texts, _metadata(batch, texts, 2))
                odds, _ = margins(model.bias, model.weights, model.vectors,
                                  np.searchsorted(row, np.arange(len(texts))), found, values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50).astype(float))))], ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: how likely each whole text is to be labelled good."""
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text", *[F.col(m).cast("double") for m in model.metadata]), _score(model), "doc_id long, score double")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _fit_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that are not held out, with their length column if they have one."""
    metadata = tuple(c for c in ("n_chars",) if c in docs.columns)
    known = labels.where(~_held_out()).select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("_quality"))
    read = docs.select("doc_id", "text", *metadata)
    joined = read.join(known, read["doc_id"] == known["_labelled"])
    return fit_quality(joined.select(*read.columns, F.col("_quality").alias("quality")), metadata=metadata)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, _fit_on(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``."""
    rows = numbered(docs)
    low = score_quality(by_row(rows), _fit_on(rows, labels)).where(F.col("score") < threshold)
    return as_given(without_rows(rows, low.select(F.col("doc_id").alias(ROW))), docs)
