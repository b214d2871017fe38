"""From raw documents to packed training sequences.

Low-quality documents go first, so that later stages work on less; then exact
copies, near copies and documents with benchmark passages. What is left is
packed. Each stage reads what the one before it wrote. The first one numbers
the rows, and all of them drop rows by that number, so documents without an id
or with a repeated one are judged like any other. Run from Python:

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapekit.functions.joins import materialize
from tapekit.llm.decontaminate import drop_contaminated
from tapekit.llm.exact_dedup import drop_copies, numbered
from tapekit.llm.packing import pack_documents
from tapekit.llm.quality import drop_low_quality
from tapekit.llm.simhash import drop_near_duplicates
from tapekit.llm.tokens import load_spec
from tapekit.sources.dataset import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject."""
    return drop_low_quality(numbered(docs), read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of close fingerprints."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs, load_spec())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
