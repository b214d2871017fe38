"""Corpus operations on small tables that the tests build, with odd rows among them."""

import base64
import gc
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tapekit.llm import (bitplanes, decontaminate, exact_dedup, language, licenses, packing, quality, simhash,
                         tokens, urlfilter, warc)
from tapekit.llm.textbatch import slices, span_hashes
from tapekit.llm.tokens import load_spec

WORDS = {  # made-up words of two made-up languages
    "aa": "bala dara fana gala hana jara kala lama mana nara pala rasa sala tana vara".split(),
    "ee": "bele dere fene gele hene jere kele leme mene nere pele rese sele tene vere".split()}


def prose(seed: int, n: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 30_000)
    rows = {0: None, 1: "", 2: "  \n", 3: "Ä Straße 中文 😀 don't <|endoftext|> x\x1cy", 4: long, 5: long.upper(), 6: "!!!"}
    rows |= {i: prose(i, 5 + 7 * (i % 40)) for i in range(10, 60)}
    rows |= {i: rows[20] for i in range(60, 80)}
    rows |= {i: rows[59] + f" {WORDS['ee'][i % 15]}" for i in range(80, 95)}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names an operation might use itself."""
    rows = [(i, t, "aa", "s", None if t is None else len(t), "a", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "keep_id string, n int").repartition(3)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("table_bytes", [128 << 20, 3_000])
def test_copies_match_brute_force(docs, texts, table_bytes):
    """A small table makes buckets overflow and be partitioned again."""
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lowered(t)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.mark_copies(docs, table_bytes=table_bytes).collect()} == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def slow_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    names = {i: i for i in prints}
    while True:
        now = {i: min(names[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        if now == names:
            return names
        names = now


def test_near_copies_match_brute_force(docs, texts):
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    names = slow_components(prints, 2)
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == {
        (i, f"{prints[i]:016x}", names[i]) for i in texts}


@pytest.mark.parametrize("distance,crowded", [(1, 1), (1, 50), (2, 1), (2, 50)])
def test_links_connect_all_close_fingerprints(spark, distance, crowded):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for base in list(prints)[:6]:
        for _ in range(25):
            base ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(base)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    df = spark.createDataFrame([(s,) for s in signed], "fp long")
    links = [(signed[r.a], signed[r.b]) for r in simhash.close_links(df, distance, crowded).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    near = slow_components({p: p for p in prints}, distance)
    names = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
    assert names == near


def encoded(texts, end_id):
    tokenizer = Tokenizer.from_str(load_spec())
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id], np.uint32)
            for i, t in texts.items()}


@pytest.mark.parametrize("bits,block_ids,row_ids", [(False, 65_536, 1 << 20), (True, 100, 1_000)])
def test_token_files_round_trip(spark, docs, texts, scratch, bits, block_ids, row_ids):
    bitplanes.write_tokens(docs, f"{scratch}/tokens", load_spec(), 2, bits, block_ids, row_ids)
    start, want = 0, set()
    for i, ids in sorted(encoded(texts, 2).items()):
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = bitplanes.read_tokens(spark, f"{scratch}/tokens").collect()
    assert {(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got} == want


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best-fit decreasing opens, one piece at a time."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    return len(gaps)


def test_packing_places_every_token_once(docs, texts):
    pieces = packing.cut_documents(docs, load_spec(), 0, 256)
    packed = packing.pack(pieces, 256, ranked_rows=20)
    rows = packed.collect()
    ids = encoded(texts, 0)
    joined = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        joined[r.doc_id] += r.ids
    assert joined == {i: a.tobytes() for i, a in ids.items()}
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(places) == best_fit([r.length for r in rows], 256)
    assert {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()} == {
        s: sum(n for _, n in own) for s, own in places.items()}


def test_languages_on_held_out_texts(spark):
    rows = [(i, prose(i, 4 + i % 50, lang), lang) for i in range(400) for lang in ["aa", "ee"][i % 2:i % 2 + 1]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", None), (902, "12 !", "ee"), (903, "中", None)],
                                  "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 200 OR doc_id > 899"))
    got = {r.doc_id: r for r in language.identify_languages(table, model).collect()}
    assert len(got) == 404 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 200]) > 0.98
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in ("aa", "ee")


def test_gram_weights_count_every_text(spark):
    texts = [prose(i, i % 30, "aa") for i in range(300)] + [None, "", "12 !"]
    counted = language.gram_counts(next(language.slices(pa.array(texts), max_rows=1000))) > 0
    want = np.log((1 + len(texts)) / (1 + counted.sum(axis=0))) + 0.1
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    assert np.allclose(language.gram_weights(rows), want, atol=1e-5)


def test_quality_on_held_out_texts(spark):
    rows = [(i, prose(i, 20 + i % 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 30).split()),
             int(i % 3 > 0), None if i % 5 == 0 else 100) for i in range(600)]
    table = spark.createDataFrame([*rows, (900, None, 1, None), (901, "", None, 3)],
                                  "doc_id long, text string, quality int, n_chars long")
    model = quality.fit_quality(table.where("doc_id < 400"), ("n_chars",))
    got = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.7) == q for i, _, q, _ in rows[400:]]) > 0.97


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    weights, vectors, found, values = rng.normal(size=9), rng.normal(size=(9, 4)), np.array([1, 4, 7]), rng.normal(size=3)
    want = 0.3 + weights[found] @ values + sum(
        vectors[found[i]] @ vectors[found[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    assert quality.margins(0.3, weights, vectors, np.array([0]), found, values)[0][0] == pytest.approx(want)


def test_passages_survive_substitutions(spark, docs):
    item, other = prose(1000, 40, "ee"), prose(1001, 40, "ee")
    changed = item.split()
    for i in range(3, 40, 7):
        changed[i] = "other"
    added = {500: f"{prose(7, 50)}\n{item.upper()} {prose(8, 9)}", 501: f"{prose(9, 60)} {' '.join(changed)}",
             502: " ".join(other.split()[:8]), 503: item, 504: None}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(added.items()), "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "not there")],
                                      "item_id long, text string")
    for broadcast_seeds in (4_000_000, 10):
        found = decontaminate.benchmark_passages(rows, benchmark, broadcast_seeds).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(500, 1), (501, 1), (503, 1)]


def test_passage_from_a_later_place_of_a_repeated_phrase(spark):
    """A made-up item opens two questions alike; the quote of the second has two words changed."""
    opening = "which one of the following words names the".split()
    item = [*opening, *"river that crosses seven old towns".split(), *opening, *"mountain above three quiet green lakes".split()]
    quote = [*opening, "hill", "beside", *item[-4:-1]]
    text = " ".join([*prose(1, 20).split(), *quote, *prose(2, 20).split()])
    found = decontaminate.benchmark_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                             spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.first_word) for r in found.collect()] == [(1, 7, 20)]


def slow_passages(text: str, item: str) -> tuple[int, int] | None:
    """First word and length of the longest agreeing stretch over all alignments that share a run of words."""
    text, item = (re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in (text, item))
    span, best = min(decontaminate.PASSAGE_WORDS, len(item)), None
    run = min(5, len(item))
    for shift in range(-len(item), len(text)) if item else ():
        low, high = max(0, -shift), min(len(item), len(text) - shift)
        same = [text[shift + i] == item[i] for i in range(low, high)]
        if not any(all(same[i:i + run]) for i in range(len(same) - run + 1)):
            continue
        good = [i for i in range(len(same) - span + 1)
                if sum(same[i:i + span]) >= (span if len(item) < 5 else 0.8 * span)]
        if good:
            found = (good[-1] + span - good[0], -(shift + low + good[0]))
            best = max(best or found, found)
    return best and (-best[1], best[0])


@pytest.mark.parametrize("broadcast_seeds", [4_000_000, 0])
def test_passages_match_brute_force(spark, broadcast_seeds):
    """Made-up items of 1 to 40 words, with repeated phrases; quotes whole, in part, twice and with changed words."""
    rng = random.Random(11)
    unique = [f"w{i}" for i in range(3000)]
    items = {i: " ".join(rng.choice(unique) for _ in range(n)) for i, n in enumerate([1, 2, 3, 4, 4, 5, 7, 12, 13, 14, 20, 40])}
    items |= {50: " ".join(["same words here again"] * 6), 51: "", 52: None, 53: items[3]}
    texts = {}
    for i, item in items.items():
        words, around = (item or "none").split(), [" ".join(rng.choice(unique[:500]) for _ in range(30)) for _ in range(3)]
        quotes = [words, words[:-1], words[len(words) // 3:], [w if k % 9 != 8 else "changed" for k, w in enumerate(words)]]
        for k, quote in enumerate(quotes):
            texts[10 * i + k] = f"{around[0]}\n{' '.join(quote).upper()}. {around[1]} {' '.join(quote[:6])} {around[2]}"
    texts |= {9000: None, 9001: "", 9002: items[11]}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, item int, seed int")
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id long, text string, words int")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words)
           for r in decontaminate.benchmark_passages(docs.repartition(3), benchmark, broadcast_seeds).collect()}
    want = {(d, i): p for d, t in texts.items() for i, item in items.items() if (p := slow_passages(t, item))}
    assert got == want and {i for _, i in want} == {*items} - {51, 52}


def test_licence_places_match_brute_force(spark, texts):
    rows = texts | {200: "MIT License mit license. The GNU General\nPublic License, version 3", 201: "cc, by: CC-BY-NC 4.0",
                    202: "admit license", 203: "Licensed under the Apache License, Version 2.0.", 204: "license mit license",
                    205: "Redistribution and use in source and binary forms, with or without changes"}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = licenses.find_notices(table, {"base": licenses.BASE_PHRASES, "own": licenses.NOTICES}).collect()
    for r in got:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(rows[r.doc_id]))
        want = {(n.label, i) for n in licenses.BASE_PHRASES for i in range(len(words))
                if words[i:i + len(n.words.split())] == n.words.encode().split()}
        assert r.n_words == len(words) and {(p.label, p.first_word) for p in r.base} == want and len(r.base) == len(want)
    assert {p.label for r in got if r.doc_id == 205 for p in r.own} == {"bsd"}


def test_urls_follow_the_longest_rule(spark):
    rows = [(i, f"http://{h}.{d}/{p}/{i}?a=1") for i, (h, d, p) in enumerate(
        (h, d, p) for h in ("a", "ads-9") for d in ("example.org", "b.com", "c.net") for p in ("en", "es", "fr", "de"))]
    odd = [(100, None), (101, "no scheme"), (102, "https://EXAMPLE.org/en/1#x"), (103, "x://org"), (104, "x://myorg/y")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string")
    got = {r.page_id: r for r in urlfilter.judge_urls(pages, urlfilter.RULES).collect()}
    assert len(got) == len(rows) + len(odd) and {r.verdict for r in got.values()} == {"allow", "block"}
    assert (got[102].host, got[102].path, got[102].rule, got[102].verdict) == (
        "example.org", "/en/1", "example.org/en/1", "block")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (100, 101, 103, 104)] == [
        ("", "", None), ("", "", None), ("org", "", None), ("myorg", "/y", None)]
    assert urlfilter.judge_urls(pages.where("page_id = 104"), urlfilter.RULES).first().verdict == "allow"


def test_rare_blocked_urls_are_learned_from(spark):
    """One labelled URL in 500 is blocked, all of them long and full of digits; the sample holds 40 of 4,000."""
    rows = [(i, f"http://a.good/{i % 7}") if i % 500 else (i, f"http://a.bad/{i:09d}{i:09d}/{i:09d}?x={i}&y={i}")
            for i in range(4_000)] + [(9_000, "http://b.other/3"), (9_001, f"http://b.other/{'0123456789' * 2}/90210?x=1&y=2")]
    pages = spark.createDataFrame(rows + [(None, "http://a.bad/1")], "page_id long, url string")
    got = urlfilter.judge_urls(pages, {"good/": "allow", "bad/": "block"}, sample=40).where("page_id >= 9000 OR page_id IS NULL")
    assert {r.page_id: r.verdict for r in got.collect()} == {9_000: "allow", 9_001: "block", None: "block"}


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 7])
def test_archives_round_trip(spark, scratch, chunk_bytes):
    html = {1: None, 2: "", 3: "<p>ä中😀</p>\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n", 4: "WARC/1.1\r\n", 5: "same\r\n\r\n",
            6: "same\r\n\r\n", 7: "x" * 200_000 if chunk_bytes > 7 else "x" * 40}
    rows = [(i, None if i == 1 else f"http://a.b/\r\n{i}", h) for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", chunk_bytes=chunk_bytes)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = {tuple(r) for r in warc.payload_index(warc.read_archives(spark, f"{scratch}/warc")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {}
    want = set()
    for i, h in html.items():
        body = (h or "").encode()
        origin = first.setdefault(body, i)
        want.add((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                  "response" if origin == i else "revisit", None if origin == i else origin))
    assert got == want


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 7])
def test_archives_keep_every_payload_of_a_repeated_page(spark, scratch, chunk_bytes):
    """Made-up pages: page 9 is a copy of page 1, a copy of page 2 and two rows of its own; page ids may be missing."""
    rows = [(1, "first payload"), (2, "second payload"), (9, "first payload"), (9, "second payload"), (9, "its own payload"),
            (9, "its own payload"), (9, "another of its own"), (None, "first payload"), (None, "without an id")]
    pages = spark.createDataFrame([(i, "http://a.b", h, 1, "x") for i, h in rows], "page_id long, url string, html string, size int, record string")
    warc.write_archives(pages, f"{scratch}/repeated", chunk_bytes=chunk_bytes)
    got = warc.payload_index(warc.read_archives(spark, f"{scratch}/repeated")).collect()
    refers = {(9, "first payload"): 1, (9, "second payload"): 2}
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == Counter(
        (i, len(h), base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(), refers.get((i, h))) for i, h in rows)


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, scratch):
    """Stages on made-up documents: junk, exact copies, a benchmark passage; and on empty tables."""
    item = prose(2000, 40, "ee")
    rows = [(i, prose(i, 80), 1) for i in range(200)]
    rows += [(200 + i, " ".join(w.upper() + "!!" for w in prose(i, 30).split()), 0) for i in range(100)]
    rows += [(400, rows[5][1], None), (401, f"{prose(401, 50)} {item}", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.select("doc_id", "text", F.lit("aa").alias("lang"), F.lit("s").alias("source"),
                 F.length("text").cast("long").alias("n_chars")).write.parquet(f"{scratch}/documents.parquet")
    table.where("quality IS NOT NULL").select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert kept == {*range(200), 400} - {5}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_dropping_tells_rows_with_missing_and_repeated_ids_apart(spark):
    """Made-up documents: a table loaded twice, and copies, junk and a passage without an id."""
    item, near = prose(3000, 40, "ee"), prose(3001, 3000)
    rows = [(i, prose(i, 80)) for i in range(5)] * 2 + [(None, prose(3, 80)), (None, prose(50, 80)), (None, prose(50, 80))]
    want = Counter([*((i, prose(i, 80)) for i in range(5)), (None, prose(50, 80))])

    def kept(drop, rows, *more):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        return Counter(tuple(r) for r in drop(table, *more).collect())

    assert kept(exact_dedup.drop_copies, rows) == want
    assert kept(simhash.drop_near_duplicates, rows) == want
    assert kept(simhash.drop_near_duplicates, [(None, near), (9, near), (9, near), (8, near.upper())]) == Counter([(8, near.upper())])
    clean = [(None, prose(60, 80)), (7, prose(61, 80))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert kept(decontaminate.drop_contaminated, [*clean, (None, item), (7, item)], benchmark) == Counter(clean)


def test_a_column_named_like_the_row_number_is_kept(spark):
    """Made-up documents whose own column has the same value in every row."""
    item = prose(3000, 40, "ee")
    texts = [prose(1, 80), prose(1, 80), prose(2, 80), prose(3, 80), item]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _row string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for kept, ids in ((exact_dedup.drop_copies(table), [1, 2, 3, 4]), (simhash.drop_near_duplicates(table), [0, 2, 3, 4]),
                      (decontaminate.drop_contaminated(table, benchmark), [0, 1, 2, 3])):
        assert kept.columns == table.columns
        assert sorted(tuple(r) for r in kept.collect()) == [(i, texts[i], "x") for i in ids]


def test_licence_headers(spark):
    """Each template as it stands, the same with one key word changed, and headers that differ in one word."""
    key = [n.key_phrase.split() for n in licenses.NOTICES]
    rows = {i: f"x {n.words} y" for i, n in enumerate(licenses.NOTICES)}
    rows |= {100 + i: " ".join([*k[:-2], "other", k[-1]]) for i, k in enumerate(key)}
    fsf = "General Public License as published by the Free Software Foundation, either version"
    rows |= {200: f"the GNU {fsf} 3 of the License", 201: f"the GNU Affero {fsf} 3 of the License", 202: f"GNU Lesser {fsf} 2.1 of",
             203: "GNU Affero General Public License version 3", 204: "GNU Lesser General Public License version 2.1"}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: {p.label for p in r.own} for r in licenses.find_notices(table, {"own": licenses.NOTICES}).collect()}
    for i, n in enumerate(licenses.NOTICES):
        assert n.label in got[i] and n.label not in got[100 + i], n
    assert [got[i] for i in range(200, 205)] == [{"gpl-3.0"}, {"agpl", "agpl-3.0"}, {"lgpl", "lgpl-2.1"}, {"agpl", "agpl-3.0"},
                                                 {"lgpl", "lgpl-2.1"}]


def test_low_quality_rows_without_an_id_go(spark):
    """Made-up prose and junk; the last rows have no id."""
    def junk(i):
        return " ".join(w.upper() + "!!" for w in prose(i, 30).split())

    rows = [(i, prose(i, 80) if i % 3 else junk(i), 9) for i in range(300)] + [(None, junk(900), 9), (None, prose(901, 80), 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    got = quality.drop_low_quality(table, labels)
    assert [r.text for r in got.where("doc_id IS NULL").collect()] == [prose(901, 80)]


def test_every_operation_takes_empty_and_odd_tables(spark, odd, scratch):
    jobs = [exact_dedup.exact_dedup_job, simhash.simhash_job, bitplanes.token_files_job, licenses.license_job,
            language.language_job, quality.quality_job]
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    for name in ("documents", "labels", "pages", "benchmark"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in jobs:
        assert job(spark, odd).count() == n
        assert job(spark, scratch).count() == 0
    for job in (urlfilter.url_filter_job, warc.warc_job, packing.packing_job, decontaminate.decontamination_job):
        assert job(spark, scratch).count() == 0 and job(spark, odd).count() > 0


def test_encoder_confirms_words_that_share_a_hash(monkeypatch, texts):
    def few_hashes(data, begin, end):
        return span_hashes(data, begin, end) % np.uint64(7 if data.dtype == np.uint8 else 1 << 63)

    monkeypatch.setattr(tokens, "span_hashes", few_hashes)
    own = tokens.Encoder(load_spec())
    column = pa.array([t or "" for t in texts.values()])
    got = [ids for part in slices(column) for ids in own.encode(part)]
    assert [g.tolist() for g in got] == [ids[:-1].tolist() for ids in encoded(texts, 0).values()]


def encode_all(encoder, texts):
    return [ids.tolist() for part in slices(pa.array(texts)) for ids in encoder.encode(part)]


def test_encoder_keeps_no_object_per_word():
    # Each object that stays slows every later run of the garbage collector. The words are made up.
    own, words = tokens.Encoder(load_spec()), [f"w{''.join(chr(97 + int(d)) for d in str(i))}" for i in range(20_000)]
    encode_all(own, ["warm up"])
    gc.collect()
    before = len(gc.get_objects())
    encode_all(own, [" ".join(words)])
    gc.collect()
    assert len(gc.get_objects()) - before < 1000


def test_encoder_takes_words_of_any_characters():
    # Made-up words: letters that fold to other scripts, joined marks, control characters and special tokens.
    words = ["\u023ab", "\u0130stanbul", "\u0181a'll", "e\u0301t", "e\u0301\u00a0x", "na\u00efve,", "x\u0000y", "\u6f22\u5b57",
             "<|endoftext|>a", "<|", "\u00ad", "\U0001f642a", "Stra\u00dfe's", "12ab!", "\ud7ff", "\u2028", "\u0085z", "don't",
             "\u0149", "\u01c5"]
    texts = [" ".join(words), "", " ", *words, " \n".join(reversed(words)), "plain words"]
    whole = Tokenizer.from_str(load_spec())
    assert encode_all(tokens.Encoder(load_spec()), texts) == [whole.encode(t, add_special_tokens=False).ids for t in texts]
