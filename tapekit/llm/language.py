"""Language identification by nearest centroids of n-gram vectors.

A text becomes a normalised TF-IDF vector of its two- and three-byte n-grams,
folded into a fixed number of hashed dimensions. The IDF weights count every
labelled text. Each language has several centroids, clustered from a sample of
them, so that its registers need not share one mean. The centroid with the highest cosine names the language; a text that
lies farther from it than nearly all texts it was learned from is marked as rejected.

A text that is missing, empty or without letters is ``und`` with score 0, as is
every text when nothing was labelled. Ties go to the alphabetically first language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.llm.sampling import sample_rows
from tapekit.llm.textbatch import LOWER, WORD_BYTES, Texts, map_texts, slices
from tapekit.sources.dataset import read_table

DIMENSIONS = 4096
CENTROIDS = 4
# Labelled texts that the centroids are learned from, shared among the languages.
SAMPLE_ROWS = 4_000
# Share of a centroid's own texts that its distance limit leaves outside.
REJECTED_SHARE = 0.001

_DIGITS = np.arange(48, 58)
# Letters in lower case; digits, punctuation and white space all become a space.
_FOLD = np.where(WORD_BYTES & ~np.isin(np.arange(256), _DIGITS), LOWER, 32).astype(np.uint32)


@dataclass
class LanguageModel:
    """Languages of the centroids, their unit vectors and distance limits, and the IDF weights."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def gram_counts(texts: Texts, dimensions: int = DIMENSIONS) -> np.ndarray:
    """log(1 + count) of each hashed n-gram, one row per text."""
    letters = _FOLD[texts.data]
    row = np.repeat(np.arange(len(texts)), np.diff(texts.starts)) * dimensions
    counts = np.zeros(len(texts) * dimensions)
    for size in (2, 3):
        n = len(letters) - size + 1
        if n < 1:
            continue
        code = np.full(n, size, np.uint32)
        for i in range(size):
            code = (code << np.uint32(8)) | letters[i:i + n]
        inside = (row[:n] == row[size - 1:]) & ((letters[:n] != 32) | (letters[1:n + 1] != 32))
        place = (code * np.uint32(2654435761)) >> np.uint32(32 - (dimensions.bit_length() - 1))
        counts += np.bincount((row[:n] + place)[inside], minlength=len(counts))
    return np.log1p(counts).reshape(len(texts), dimensions).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, n: int) -> np.ndarray:
    """Spherical k-means from the mean and the vectors farthest from those chosen."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(n, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.vstack([_unit(vectors[nearest == i].mean(axis=0)) if (nearest == i).any() else c
                             for i, c in enumerate(centres)])
    return centres


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            rows = [v.astype(np.float16).tobytes() for v in gram_counts(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(rows)],
                                             ["lang", "vector"])


def _gram_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each n-gram occurs; the number past the last n-gram counts the texts."""
    found = np.zeros(DIMENSIONS + 1, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0)):
            found[:-1] += (gram_counts(texts) > 0).sum(axis=0)
            found[-1] += len(texts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(found)], ["gram", "texts"])


def gram_weights(texts: DataFrame) -> np.ndarray:
    """The IDF weight of each hashed n-gram over all rows of ``texts`` (one column, ``text``)."""
    found = np.zeros(DIMENSIONS + 1)
    sums = map_texts(texts, _gram_texts, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    for row in sums.collect():  # one row per dimension
        found[row["gram"]] = row["texts"]
    return np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + np.float32(0.1)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled`` (with ``doc_id``); only the centroids use a bounded sample."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    table = map_texts(sample_rows(known, "doc_id", sample, "lang").select("lang", "text"), _sample_vectors, "lang string, vector binary").toArrow().sort_by("lang")
    names = np.array(table["lang"].to_pylist(), object)
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float16).reshape(-1, DIMENSIONS).astype(np.float32)
    if not len(names):
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(0), np.ones(DIMENSIONS, np.float32))
    idf = gram_weights(known.select("text"))
    vectors = _unit(vectors * idf)
    languages, centres, limits = [], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        found = _cluster(own, centroids)
        cosines = own @ found.T
        nearest = np.argmax(cosines, axis=1)
        for i, centre in enumerate(found):
            languages.append(name)
            centres.append(centre)
            limits.append(np.quantile(cosines[nearest == i, i], REJECTED_SHARE) if (nearest == i).any() else 1.0)
    return LanguageModel(languages, np.array(centres, np.float32), np.array(limits), idf)


def _has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    latin = np.logical_or.reduceat((_FOLD[texts.data] != 32) & (texts.data < 128), texts.starts[:-1])
    for i in np.flatnonzero(~latin):
        latin[i] = any(map(str.isalpha, texts.data[texts.starts[i]:texts.starts[i + 1]].tobytes().decode()))
    return latin


def _identify(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                known = _has_letter(texts) & bool(model.languages)
                names, scores, rejected = ["und"] * len(texts), np.zeros(len(texts)), ~known
                if known.any():
                    cosines = _unit(gram_counts(texts) * model.idf) @ model.centroids.T
                    best = np.argmax(cosines, axis=1)
                    scores = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)
                    names = [model.languages[b] if k else "und" for b, k in zip(best, known)]
                    rejected = ~known | (scores < model.limits[best])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(names, pa.string()),
                     pa.array(scores, pa.float64()), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected``: the nearest language and its cosine."""
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _identify(model), "doc_id long, lang_pred string, score double, rejected boolean")


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
