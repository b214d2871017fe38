"""Licence notices, found through a positional index of their rare words.

Each notice is a short template of words with a mandatory key phrase. Document
frequencies over the whole corpus tell which words of a template are rarest. A
text's own positions of those words are looked up, and every position proposes
where the template would begin; beginnings that all rare words of a template
agree on are verified by the key phrase standing at its place. A notice scores
the share of its template's words that stand where they should.

All of it is column expressions over one row at a time: nothing is exploded or
shuffled but the document frequencies of the few template words.

Words are letters, digits and non-ASCII characters, in lower case. A missing or
empty text has no words and no notices. Every row gives one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.sources.dataset import read_table


@dataclass(frozen=True)
class Notice:
    """A label, the words of a notice and the phrase in it that must occur."""

    label: str
    words: str
    key_phrase: str


def phrase(label: str, words: str) -> Notice:
    """A notice that consists of its key phrase."""
    return Notice(label, words, words)


# Phrases whose every occurrence is counted.
BASE_PHRASES = (phrase("gpl", "gnu general public license"), phrase("apache", "apache license"),
                phrase("cc-by", "cc by"), phrase("mit", "mit license"))
# Notices that tell versions and licences without a base phrase apart: usual headers, titles and SPDX identifiers.
_FSF = "as published by the free software foundation either version"
NOTICES = (
    phrase("agpl", "affero general public license"),
    phrase("agpl-3.0", f"gnu affero general public license {_FSF} 3"),
    phrase("agpl-3.0", "gnu affero general public license version 3"),
    phrase("agpl-3.0", "spdx license identifier agpl 3 0"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    phrase("apache-2.0", "spdx license identifier apache 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "use in source and binary forms"),
    phrase("bsd-2-clause", "spdx license identifier bsd 2 clause"),
    phrase("bsd-3-clause", "be used to endorse or promote products derived from this software"),
    phrase("bsd-3-clause", "spdx license identifier bsd 3 clause"),
    phrase("bsl-1.0", "boost software license version 1 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    phrase("cc-by-4.0", "creative commons attribution 4 0 international"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    phrase("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international"),
    phrase("cc0-1.0", "cc0 1 0 universal"),
    phrase("epl-2.0", "eclipse public license 2 0"),
    phrase("gpl-2.0", f"gnu general public license {_FSF} 2"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    phrase("gpl-2.0", "spdx license identifier gpl 2 0"),
    phrase("gpl-3.0", f"gnu general public license {_FSF} 3"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    phrase("gpl-3.0", "spdx license identifier gpl 3 0"),
    phrase("isc", "distribute this software for any purpose with or without fee is hereby granted"),
    phrase("lgpl", "lesser general public license"),
    phrase("lgpl-2.1", f"gnu lesser general public license {_FSF} 2 1"),
    phrase("lgpl-2.1", "gnu lesser general public license version 2 1"),
    phrase("lgpl-3.0", f"gnu lesser general public license {_FSF} 3"),
    phrase("lgpl-3.0", "gnu lesser general public license version 3"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    phrase("mit", "spdx license identifier mit"),
    phrase("mpl-2.0", "mozilla public license v 2 0"),
    phrase("mpl-2.0", "mozilla public license version 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    phrase("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
)
# Rarest words of a template that must agree on where it begins.
RARE_WORDS = 2

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text; gaps at its ends leave empty parts, which go."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAPS), "")


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``docs`` each word of ``vocabulary`` occurs."""
    found = docs.select(F.explode(F.array_intersect(_words(F.col("text")), F.lit(vocabulary))).alias("word"))
    return {row["word"]: row["n"] for row in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def _beginnings(index: Column, word: str, places: list[int]) -> Column:
    """Where a template would begin for ``word`` to stand at one of its ``places``."""
    own = F.filter(index, lambda e: e["word"] == word)
    return F.flatten(F.transform(own, lambda e: F.array(*[e["at"] - at for at in places])))


def _places(notice: Notice, rare: list[str], words: Column, index: Column) -> Column:
    """Where ``notice`` begins in ``words``, with its label and score."""
    template, key = notice.words.split(), notice.key_phrase.split()
    key_at = next(i for i in range(len(template)) if template[i:i + len(key)] == key)
    begins = None
    for word in rare:
        proposed = _beginnings(index, word, [at for at, w in enumerate(template) if w == word])
        begins = F.array_distinct(proposed) if begins is None else F.array_intersect(begins, proposed)
    stands = F.filter(begins, lambda b: (b + key_at >= 0) & (F.slice(
        words, F.greatest(b + key_at + 1, F.lit(1)), len(key)) == F.lit(key)))

    def agree(b: Column) -> Column:
        same = F.transform(F.lit(template), lambda w, i: F.get(words, b + i).eqNullSafe(w).cast("int"))
        return F.aggregate(same, F.lit(0), lambda x, y: x + y)

    return F.transform(stands, lambda b: F.struct(F.lit(notice.label).alias("label"), b.alias("first_word"),
                                                  (agree(b) / len(template)).alias("score")))


def find_notices(docs: DataFrame, groups: dict[str, tuple[Notice, ...]]) -> DataFrame:
    """``doc_id, n_words`` and, for each group of notices, an array of ``label, first_word, score``."""
    notices = [n for group in groups.values() for n in group]
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    seen = document_frequencies(docs, vocabulary)
    rarest = {n: sorted(set(n.key_phrase.split()), key=lambda w: (seen.get(w, 0), w))[:RARE_WORDS] for n in notices}
    lookup = sorted({w for words in rarest.values() for w in words})
    leading = sorted({words[0] for words in rarest.values()})
    # Only a text with the rarest word of some template needs an index.
    read = docs.select("doc_id", _words(F.col("text")).alias("words"))
    indexed = read.withColumn("index", F.when(F.arrays_overlap("words", F.lit(leading)), F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda e: e["word"].isin(lookup))))
    nothing = F.array().cast("array<struct<label:string,first_word:int,score:double>>")
    found = [F.when(F.col("index").isNotNull(), F.concat(*[
        _places(n, rarest[n], F.col("words"), F.col("index")) for n in group])).otherwise(nothing).alias(name)
        for name, group in groups.items()]
    return indexed.select("doc_id", F.size("words").cast("long").alias("n_words"), *found)


def license_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_notices(read_table(spark, root, "documents"), {"base": BASE_PHRASES, "own": NOTICES})

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"), joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("base.label", "own.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("base.score", "own.score")), F.lit(0.0)).alias("score"))
