"""Token ids of whole texts, with each distinct word encoded once per task.

A byte-pair tokenizer that drops white space encodes a text word by word, so
the ids of a word can be kept. :class:`Encoder` reads from the tokenizer file
whether that holds; any other tokenizer encodes every text in full.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tapekit.llm.textbatch import Texts, span_hashes

# Distinct words that a task keeps; the store starts anew when full.
KEPT_WORDS = 500_000
# Parts of new words that a task keeps.
_KEPT_PARTS = 50_000
_CODES = np.arange(256)
_WORD_BYTES = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))
# Other values for the bytes, so that a second hash is independent of the first.
_OTHER_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)
# Characters up to Latin Extended-B that fold alike here and in the tokenizer, newlines, and all others as one.
_PLAIN = np.array([chr(c).isprintable() or c == 10 for c in range(0x250)] + [False])
# Stands for the end of a word among ids.
_END = (1 << 32) - 1


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte of UTF-8 in a byte-level vocabulary, but for newlines."""
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    # All leading and following bytes occur in these characters; U+D800 to U+DFFF are none.
    codes = [c for c in (*range(0x800), *range(0x800, 0x110000, 0x400)) if not 0xD800 <= c < 0xE000]
    letters = {byte: letter for c in map(chr, codes)
               for byte, letter in zip(c.encode(), level.pre_tokenize_str(c)[0][0])}
    return {**letters, 10: "\n"}


def _look_up(ids: np.ndarray, bounds: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of numbered words or parts one after the other, and how many each has."""
    counts = bounds[numbers + 1] - bounds[numbers]
    return ids[np.repeat(bounds[numbers + 1] - np.cumsum(counts), counts) + np.arange(counts.sum())], counts


class Encoder:
    """Encodes texts to ``uint32`` ids without adding special tokens.

    ``spec`` is the content of a tokenizer file, as :func:`load_spec` reads it.
    Known words lie in a few arrays, found by a 64-bit hash and confirmed by a
    second one, which takes a fraction of the memory of as many Python objects.
    """

    def __init__(self, spec: str, kept_words: int = KEPT_WORDS):
        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        self._kept = kept_words
        self._letters = _byte_letters()
        self._pattern = self._word_pattern()
        self._forget()
        self._forget_parts()

    def _forget(self) -> None:
        """Empty the store, but for one entry without ids under the largest hash."""
        self._keys = np.full(1, (1 << 64) - 1, np.uint64)     # ascending, with the number of each word
        self._numbers = np.zeros(1, np.int32)
        self._checks = np.zeros(1, np.uint64)                 # by number, as are the bounds of its ids
        self._bounds = np.zeros(2, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _word_pattern(self) -> regex.Pattern | None:
        """The parts of lines of one word each, if white space separates words and leaves no token."""
        spec = json.loads(self._tokenizer.to_str())
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        plain = ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
                 and steps[1]["pattern"] == {"Regex": r"\s+"} and steps[1]["content"] == " "
                 and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                 and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
                 and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]
                 and "Regex" in splits[0]["pattern"])
        return regex.compile(splits[0]["pattern"]["Regex"] + r"|\n") if plain else None

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_parts(self) -> None:
        """Keep the end of a word as the only part."""
        self._parts = {"\n": 0}                               # the number of each part
        self._part_bounds = np.array([0, 1])
        self._part_ids = np.array([_END], np.uint32)

    def _learn_parts(self, parts: set[str]) -> None:
        """Keep the ids of some parts, in place of all others if they are too many."""
        if len(self._parts) + len(parts) > _KEPT_PARTS:
            self._forget_parts()
        new, ids, ends = list(parts.difference(self._parts)), [], []
        if new:
            for piece in "\n".join(new).encode().decode("latin-1").translate(self._letters).split("\n"):
                ids += [t.id for t in self._model.tokenize(piece)]
                ends.append(len(ids))
            self._parts.update(zip(new, range(len(self._parts), len(self._parts) + len(new))))
            self._part_bounds = np.concatenate([self._part_bounds, self._part_bounds[-1] + np.array(ends)])
            self._part_ids = np.concatenate([self._part_ids, np.array(ids, np.uint32)])

    def _tokenize(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[begin:end]``, and how many each has."""
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        stops = np.cumsum(end - begin + 1)
        lines = data[np.repeat(end + 1 - stops, end - begin + 1) + np.arange(stops[-1])]
        lines[stops - 1] = 10
        text = lines.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        strange = ~_PLAIN[codes.clip(max=len(_PLAIN) - 1)]      # "<|" may begin a special token
        strange[:-1] |= (codes[:-1] == ord("<")) & (codes[1:] == ord("|"))
        odd = np.unique(np.searchsorted(np.flatnonzero(codes == 10), np.flatnonzero(strange)))
        if len(odd):
            words = text.split("\n")
            in_full = [np.array(self._in_full(words[i]), np.uint32) for i in odd]
            for i in odd:
                words[i] = ""
            text = "\n".join(words)
        parts = self._pattern.findall(unicodedata.normalize("NFC", text).lower())
        self._learn_parts(set(parts))
        numbers = np.fromiter(map(self._parts.__getitem__, parts), np.int64, len(parts))
        ids, _ = _look_up(self._part_ids, self._part_bounds, numbers)
        ends = np.flatnonzero(ids == _END)
        if len(odd):
            sizes = [len(i) for i in in_full]
            ids = np.insert(ids, np.repeat(ends[odd], sizes), np.concatenate(in_full))
            ends = np.flatnonzero(ids == _END)
        return ids[ids != _END], np.diff(ends, prepend=-1) - 1

    def _learn(self, ids: np.ndarray, counts: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> None:
        """Add words whose ascending ``keys`` are not in the store."""
        at = np.searchsorted(self._keys, keys)
        self._numbers = np.insert(self._numbers, at, len(self._checks) + np.arange(len(keys)))
        self._keys = np.insert(self._keys, at, keys)
        self._checks = np.concatenate([self._checks, checks])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(counts)])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each whole text."""
        if self._pattern is None:
            return [np.array(self._in_full(texts.data[a:b - 1].tobytes().decode()), np.uint32)
                    for a, b in pairwise(texts.starts.tolist())]
        begin, end, row = texts.words(_WORD_BYTES)
        checks = span_hashes(_OTHER_BYTES[texts.data], begin, end)
        keys, first, which = np.unique(span_hashes(texts.data, begin, end), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._kept:
            self._forget()
        new = self._keys[np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)] != keys
        learnt = self._tokenize(texts.data, begin[first[new]], end[first[new]])
        self._learn(*learnt, keys[new], checks[first[new]])
        number = self._numbers[np.searchsorted(self._keys, keys)][which]
        if (self._checks[number] != checks).any():      # two words share a hash
            ids, counts = self._tokenize(texts.data, begin, end)
        else:
            ids, counts = _look_up(self._ids, self._bounds, number)
        return np.split(ids, np.cumsum(np.bincount(row, counts, len(texts)).astype(np.int64))[:-1])


def load_spec(path: str | None = None) -> str:
    """Read a tokenizer file where the job starts; tasks get its content.

    Without a path it is ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The encoder of a tokenizer, shared by the tasks of a worker process."""
    return Encoder(spec)
