"""Whitening and compression of small made-up embeddings, against plain NumPy."""

import hashlib

import numpy as np
import pytest

from tapekit.llm import bidiagonal, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, _of int, code string, n long"


def made_up_vectors(seed: int, n: int, length: int = 16) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, length))
    rows = [(i, (centres[i % 5] + 0.2 * rng.normal(size=length)).astype(np.float32).tolist(), i % 5 or None) for i in range(n)]
    return rows + [(n + i, rows[3][1], 9) for i in range(n // 3)]


def unusable(length: int = 16) -> list[tuple]:
    good = [0.5] * length
    return [(-1, None, 1), (-2, [*good[1:], None], 1), (-3, [*good[1:], float("nan")], 1), (-4, [*good[1:], float("-inf")], None),
            (-5, [], 1), (-6, good[1:], 1), (-7, [*good[1:], 3e38], 1)]


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, 1, "c", 2) for r in rows], SCHEMA).repartition(3)


def test_whitened_components_match_numpy(spark):
    rows = made_up_vectors(1, 300)
    got = whitening.whiten(table(spark, [*rows, *unusable()])).toPandas()
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    white = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in rows]].to_numpy()
    assert len(got) == 4 * len(rows) and set(got["n"]) == {n}
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    deviation = got[got.component == 1].set_index("vec_id").deviation
    assert [deviation[r[0]] for r in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.groupby("component").explained.first(), values[:-5:-1] / values.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 7), 2.0 * (i % 7), 1.0], None) for i in range(20)]
    assert {r.component for r in whitening.whiten(table(spark, rows)).collect()} == {1}
    assert whitening.whiten(table(spark, rows[:1] * 5)).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0


def test_deviations_beyond_a_long():
    x = np.array([[1 << 27, 0], [0, 1]])
    assert whitening._exact_deviations(x, 1 << 20, [0, 0]) == [None, 1 << 40]


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(30, 30)),
    np.random.default_rng(2).normal(size=(30, 30)) * 10.0 ** -np.arange(30)[:, None],
    np.diag([3.0, 3, 3, 2, 2, 1]), np.vstack([np.random.default_rng(3).normal(size=(3, 9)), np.zeros((6, 9))]),
    np.linalg.qr(np.random.default_rng(4).normal(size=(12, 12)))[0], np.array([[2.0]])])
def test_singular_values_and_vectors(matrix):
    diagonal, upper, basis = bidiagonal.bidiagonalise(matrix)
    values = bidiagonal.singular_values(diagonal, upper)
    want = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(values, want, rtol=1e-12, atol=1e-14 * want[0])
    vectors = basis @ bidiagonal.right_vectors(diagonal, upper, values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values ** 2, atol=1e-12 * want[0] ** 2)


def lloyd(x: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    codes, error, flat = [], 0, []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            squared = ((part[:, None] - book) ** 2).sum(axis=2)
            own = squared.argmin(axis=1)
            for k in set(own.tolist()) if step < rounds else ():
                book[k] = part[own == k].sum(axis=0) // (own == k).sum()
        codes.append(own)
        error = error + squared.min(axis=1)
        flat += book.ravel().tolist()
    return np.stack(codes, axis=1), error, flat


@pytest.mark.parametrize("n,chunk", [(400, 100), (400, 8192), (7, 3)])
def test_codes_match_plain_lloyd(spark, n, chunk):
    rows = made_up_vectors(2, n)
    got = {r.vec_id: r for r in vector_codes.vector_code_report(table(spark, [*rows, *unusable()]), parts=4, chunk=chunk).collect()}
    codes, error, flat = lloyd(np.floor(4096 * np.array([r[1] for r in rows])).astype(int), 4, 16, 6)
    digest = hashlib.sha256(",".join(map(str, flat)).encode()).hexdigest()
    labels = {}
    for r, e in zip(rows, error.tolist()):
        labels[r[2]] = labels.get(r[2], 0) + e
    assert {i: (r.code, r.error, r.label_error, r.codebooks_sha256) for i, r in got.items()} == {
        r[0]: (bytes(c.tolist()).hex(), e, labels[r[2]], digest) for r, c, e in zip(rows, codes, error.tolist())}


def test_tree_covers_its_points():
    points = np.random.default_rng(5).integers(-100, 100, (500, 3))
    points[100:200] = points[0]
    tree = vector_codes.build_tree(points)
    assert sorted(tree.order.tolist()) == list(range(500)) and (tree.points == points[tree.order]).all()
    for i, (low, high) in enumerate(zip(tree.low, tree.high)):
        own = tree.points[low:high]
        assert (tree.sums[i] == own.sum(axis=0)).all()
        assert ((own - own[0]) ** 2).sum(axis=1).max() == pytest.approx(tree.radius[i] ** 2)


def test_no_usable_vector(spark):
    assert vector_codes.vector_code_report(table(spark, unusable()[:5])).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table(spark, made_up_vectors(3, 5)), parts=5)
