"""Near duplicates by shingle overlap, against all pairs of small made-up texts."""

import random
import re

import numpy as np
import pytest

from tapekit.llm import hyperminhash

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ala", "ene", "iri", "omo", "uku")]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


def changed(words: list[str], seed: int, times: int = 1) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"other{rng.randrange(10 ** 6)}"
    return " ".join(words)


def made_up_texts() -> dict[int, str | None]:
    rows = {5: None, 6: "", 7: " \n\t", 8: "one two", 9: "ONE\ttwo", 10: "two one", 11: "x" * 200_000, 12: "ä中 😀 ß ü"}
    rows |= {100 + i: " ".join(prose(i, 3 + 2 * i)) for i in range(60)}
    # Copies of one text with one change each: linked with it, but not with each other.
    rows |= {200 + i: changed(prose(1, 45), i) for i in range(60)} | {199: " ".join(prose(1, 45))}
    # The same, with the text itself missing and larger changes: most are linked with nothing.
    rows |= {300 + i: changed(prose(2, 90), i, 1 + i % 4) for i in range(60)}
    rows |= {400 + i: " ".join(prose(3, 4_000)).upper() for i in range(30)}
    # A shared passage that is too short to link.
    rows |= {500 + i: " ".join(prose(4, 60) + prose(1000 + i, 25)) for i in range(40)}
    return rows


def brute_force(texts: dict, words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    names = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        before = dict(names)
        for i, j in links:
            names[i] = names[j] = min(names[i], names[j])
        if names == before:
            return {i: (len(s), names[i]) for i, s in sets.items()}
    return {i: (len(s), names[i]) for i, s in sets.items()}


@pytest.mark.parametrize("words,crowded,block", [(4, 16, 1000), (4, 2, 10), (5, 100, 1000)])
def test_groups_match_all_pairs(spark, words, crowded, block):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, 1, b"k") for i, t in texts.items()], "doc_id long, text string, node int, set_key binary")
    got = hyperminhash.overlap_groups(table.repartition(3), words, 80, crowded, block).collect()
    want = brute_force(texts, words, 80)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, n, c, i == c) for i, (n, c) in want.items()}
    assert len(got) == len(texts)


def test_rows_without_or_with_repeated_ids(spark):
    text, near = " ".join(prose(9, 80)), changed(prose(9, 80), 1)
    rows = [(None, text), (4, near), (4, near), (4, "something else that nobody has"), (9, text), (None, None), (None, "alone here")]
    got = hyperminhash.overlap_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, False), (0, 0, False), (0, 4, False), (4, 4, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_empty_table(spark):
    assert hyperminhash.overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_estimate_the_overlap():
    """Also of sets that leave most buckets empty."""
    rng = np.random.default_rng(1)
    for n in (5, 40, 300, 20_000):
        agree = []
        for _ in range(60):
            values = rng.integers(0, 1 << 64, 6 * n // 5, dtype=np.uint64)
            a, b = np.sort(values[:n]), np.sort(values[n // 5:])
            agree.append((hyperminhash.sketch(a) == hyperminhash.sketch(b)).mean())
        assert np.mean(agree) == pytest.approx(2 / 3, abs=0.03)
    assert 0 < hyperminhash.chance_agreement(40) < 0.002
