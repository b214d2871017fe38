"""Whole texts of an Arrow batch as NumPy byte arrays, one bounded slice at a time.

The operations that look at every word of every document work on these slices:
a few array passes replace a Python loop over the words, and the temporary
arrays stay as small as one slice (or one document, if that is longer).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Documents that travel between Spark and Python at once.
BATCH_ROWS = 500
# A slice ends before it passes either bound, but holds one text at least.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
# Letters, digits and every byte of a non-ASCII character belong to words.
WORD_BYTES = _LETTER | ((_CODES >= 48) & (_CODES <= 57)) | (_CODES >= 128)
# Everything but a space and the control characters from tab to carriage return.
SPACE_SEPARATED = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))
# A-Z to a-z, all other bytes as they are.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)

# Values that are hashed in one go, unless a single word is longer.
_HASHED = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@dataclass
class Texts:
    """Consecutive texts of a batch, each followed by one newline.

    ``first`` is the batch row of the first text; text ``i`` occupies
    ``data[starts[i]:starts[i + 1]]``. A missing text is an empty one.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def words(self, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every longest run of ``word_bytes``."""
        edges = np.flatnonzero(np.diff(word_bytes[self.data], prepend=False))
        begin, end = edges[0::2], edges[1::2]
        return begin, end, np.searchsorted(self.starts, begin, "right") - 1


def map_texts(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInArrow`` in batches that suit whole documents.

    Spark sizes its Arrow batches for narrow rows. The session's setting is
    lowered, because it is read when the result is computed, not here.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a string column one by one, in UTF-8; a missing one is empty."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[Texts]:
    """Cut a string column into :class:`Texts`, in order, leaving no text out."""
    if not len(column):
        return
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        cuts = offsets[row + 1:end + 1] - offsets[row]
        starts = np.concatenate([[0], cuts + np.arange(1, len(cuts) + 1)])
        yield Texts(row, np.insert(data[offsets[row]:offsets[end]], cuts, 10), starts)
        row = end


def _geometric(factor: int, n: int) -> np.ndarray:
    """1, factor, factor**2, ... modulo 2**64."""
    factors = np.full(n + 1, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _hash_part(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    global _powers, _inverses
    if len(_powers) <= len(data):
        _powers, _inverses = (_geometric(f, 2 * len(data)) for f in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers[:len(data)], out=sums[1:])
    return (sums[end] - sums[begin]) * _inverses[begin]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[begin:end]``, equal for equal values anywhere.

    The spans are in order and do not overlap. The hash is a polynomial in an
    odd base modulo 2**64, read off prefix sums over some spans at a time;
    callers that need certainty compare what the hash found.
    """
    hashes, first = np.empty(len(begin), np.uint64), 0
    while first < len(begin):
        last = max(int(np.searchsorted(end, begin[first] + _HASHED, "right")), first + 1)
        low = begin[first]
        hashes[first:last] = _hash_part(data[low:end[last - 1]], begin[first:last] - low, end[first:last] - low)
        first = last
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def masked_hashes(words: np.ndarray, texts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes under ``mask`` and their first words, within one text each."""
    n = len(words) - len(mask) + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    seed = np.full(n, int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            seed = (seed ^ words[i:i + n]) * np.uint64(0x9FB21C651E98DF25)
            seed ^= seed >> np.uint64(29)
    inside = np.flatnonzero(texts[:n] == texts[len(mask) - 1:])
    return seed[inside], inside
