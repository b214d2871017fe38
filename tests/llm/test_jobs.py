"""The jobs over a folder of tables, column by column, against plain Python."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapekit.llm import (bitplanes, decontaminate, exact_dedup, hyperminhash, language, licenses, packing, quality,
                         simhash, urlfilter, vector_codes, warc, whitening)

# Made-up words of two made-up languages.
WORDS = {"aa": "bala dara fana gala hana jara kala lama".split(), "ee": "bele dere fene gele hene jere kele leme".split()}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def prose(seed: int, n: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def write(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_languages_are_learned_without_held_out_documents(spark, scratch):
    """Wrong languages on the held-out documents change nothing."""
    truth = {i: ("aa", "ee")[i % 2] for i in range(300)}
    wrong = {i: "zz" if held_out(i, 3, 1) else lang for i, lang in truth.items()}
    results = []
    for folder, langs in ((f"{scratch}/true", truth), (f"{scratch}/wrong", wrong)):
        write(spark, folder, "documents", [(i, prose(i, 20, truth[i]), lang) for i, lang in langs.items()]
              + [(900, None, "aa"), (901, "12 ?", None)], "doc_id long, text string, lang string")
        results.append({r.doc_id: r for r in language.language_job(spark, folder).collect()})
    first, second = results
    assert {i: r.held_out for i, r in first.items()} == {i: held_out(i, 3, 1) for i in [*truth, 900, 901]}
    assert {i: r.lang_pred for i, r in first.items()} == truth | {900: "und", 901: "und"}
    assert {i: r.lang_pred for i, r in second.items()} == truth | {900: "und", 901: "und"}
    assert {i: r.score for i, r in second.items()} == pytest.approx({i: r.score for i, r in first.items()}, abs=1e-4)


def test_quality_is_learned_without_held_out_documents(spark, scratch):
    """Opposite labels on the held-out documents change nothing."""
    good = {i: int(i % 3 > 0) for i in range(400)}
    flipped = {i: 1 - q if held_out(i, 4, 2) else q for i, q in good.items()}
    results = []
    for folder, labels in ((f"{scratch}/true", good), (f"{scratch}/flipped", flipped)):
        write(spark, folder, "documents", [(i, prose(i, 30, "aa" if q else "ee"), 100) for i, q in good.items()]
              + [(900, None, None)], "doc_id long, text string, n_chars long")
        write(spark, folder, "labels", list(labels.items()), "doc_id long, quality int")
        results.append({r.doc_id: r for r in quality.quality_job(spark, folder).collect()})
    first, second = results
    assert {i: r.held_out for i, r in first.items()} == {i: held_out(i, 4, 2) for i in [*good, 900]}
    assert all(r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in first.values())
    assert sum(first[i].predicted == q for i, q in good.items()) > 390
    assert {i: r.score for i, r in second.items()} == pytest.approx({i: r.score for i, r in first.items()}, abs=1e-4)


def test_copies_and_licences_match_plain_python(spark, scratch):
    """Made-up texts with licence phrases across punctuation, line ends and repeated places, and copies in other case."""
    texts = {i: " ".join(random.Random(i).choices(["the", "MIT", "License", "mit license", "Apache\nLicense,", "CC", "BY-SA",
                                                   "cc-by", "GNU General Public License", "é", "cc by by"], k=i % 12))
             for i in range(150)}
    texts |= {200: None, 201: "", 202: "GNU GENERAL PUBLIC", 203: "MIT Licenses", 204: "É", 205: "é"}
    texts |= {300 + i: texts[i].upper().replace("É", "é") for i in range(0, 100, 3)}
    write(spark, scratch, "documents", list(texts.items()), "doc_id long, text string")
    lowered = {i: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for i, t in texts.items()}

    groups = {}
    for i, text in lowered.items():
        groups.setdefault(text, []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in
           exact_dedup.exact_dedup_job(spark, scratch).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                   for i, t in lowered.items()}

    rows = {r.doc_id: r for r in licenses.license_job(spark, scratch).collect()}
    assert set(rows) == set(texts)
    for i, text in lowered.items():
        words, places = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text), []
        for phrase, label in PHRASES.items():
            size = len(phrase.split())
            places += [(at, label) for at in range(len(words)) if words[at:at + size] == phrase.split()]
        r, labels = rows[i], ",".join(sorted({label for _, label in places}))
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), labels)
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        own = r.labels.split(",") if r.labels else []
        assert own == sorted(set(own)) and {label for _, label in places} <= set(own)


# Names that the operations give to columns of their own.
CLASHING = ("_key _label _chosen _of _n _place _row _group _rank _first _in_group _labelled _quality words index word at "
            "base own label score suffix host path rule verdict features weight probability blocked_share length piece "
            "start ids gram texts lang_pred held_out predicted keep_id kept group_size fingerprint component_id n "
            "payload_digest record_type refers_to chunk item_id seed hash vector code component cluster").split()


@pytest.mark.parametrize("job,table", [
    (bitplanes.token_files_job, "documents"), (decontaminate.decontamination_job, "documents"),
    (exact_dedup.exact_dedup_job, "documents"), (hyperminhash.overlap_job, "documents"),
    (language.language_job, "documents"), (licenses.license_job, "documents"), (packing.packing_job, "documents"),
    (quality.quality_job, "documents"), (simhash.simhash_job, "documents"), (urlfilter.url_filter_job, "pages"),
    (vector_codes.vector_code_job, "embeddings"), (warc.warc_job, "pages"), (whitening.whitening_job, "embeddings"),
], ids=lambda v: getattr(v, "__name__", v))
def test_other_columns_do_not_matter(spark, odd, scratch, job, table):
    """A table with columns named like an operation's own gives the rows it gives without them."""
    for name in {table, "labels", "benchmark"}:
        rows = spark.read.parquet(f"{odd}/{name}.parquet").coalesce(1)
        rows.write.parquet(f"{scratch}/plain/{name}.parquet")
        extra = [F.lit(f"other {c}").alias(c) for c in CLASHING if c not in rows.columns]
        rows.select("*", *extra).write.parquet(f"{scratch}/more/{name}.parquet")
    plain, more = (job(spark, f"{scratch}/{kind}") for kind in ("plain", "more"))
    assert plain.columns == more.columns
    # Sequence numbers may differ where rows repeat an id.
    compared = [c for c, kind in plain.dtypes if kind not in ("double", "float") and c not in ("sequence_id", "offset")]
    assert Counter(map(str, plain.select(compared).collect())) == Counter(map(str, more.select(compared).collect()))


def test_filters_carry_other_columns_along(spark, odd):
    """Dropping rows looks at the text alone and returns all columns as they were."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    labels, benchmark = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("labels", "benchmark"))
    more = docs.select("*", *[F.lit(f"other {c}").alias(c) for c in CLASHING if c not in docs.columns])
    for drop in (exact_dedup.drop_copies, simhash.drop_near_duplicates, lambda d: quality.drop_low_quality(d, labels),
                 lambda d: decontaminate.drop_contaminated(d, benchmark)):
        kept = drop(more)
        assert kept.columns == more.columns
        assert Counter(r.text for r in kept.select("text").collect()) == Counter(r.text for r in drop(docs).select("text").collect())
