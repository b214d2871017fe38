"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal. The dqds iteration (the
differential quotient-difference algorithm with shifts) finds its singular
values without ever forming a product, so small ones are as accurate as large
ones. A twisted factorisation at each value gives the vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector of the reflection that maps ``x`` on its first axis."""
    w = x.copy()
    w[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(w)
    return w / size if size else w


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of ``matrix = U B V'`` with B bidiagonal."""
    a, n = matrix.astype(float), len(matrix)
    v = np.eye(n)
    for k in range(n):
        w = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list, list, float] | None:
    """One dqds transform and its smallest ``d``; None if the shift was too large."""
    d = least = q[0] - shift
    new_q, new_e = [], []
    for i, between in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + between)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(between * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The singular values of a bidiagonal matrix, largest first."""
    blocks = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0, 0.0)]
    squares = []
    while blocks:
        q, e, moved, least = blocks.pop()
        if len(q) == 1:
            squares.append(q[0] + moved)
            continue
        cut = next((i for i in reversed(range(len(e))) if e[i] <= (10 * _EPS) ** 2 * (moved + q[i + 1])
                    or e[i] <= _EPS ** 2 * (moved + q[i])), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], moved, 0.0), (q[cut + 1:], e[cut + 1:], moved, least)]
            continue
        if 1.5 * q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        shift = next(s for s in (0.98 * least, 0.5 * least, 0.1 * least, 0.0) if s == 0 or _sweep(q, e, s))
        new_q, new_e, least = _sweep(q, e, shift)
        blocks.append((new_q, new_e, moved + shift, least))
    return np.sqrt(np.sort(squares)[::-1])


def _twisted(centre: np.ndarray, off: np.ndarray, value: float, tiny: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivots from the top and from the bottom of ``T - value``, and the twist at each row."""
    n = len(centre)
    down, up = centre - value, centre - value
    for i in range(1, n):
        down[i] -= off[i - 1] ** 2 / (down[i - 1] or tiny)
        j = n - 1 - i
        up[j] -= off[j] ** 2 / (up[j + 1] or tiny)
    return down, up, down + up - (centre - value)


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for ``values``, as columns.

    Equal or nearly equal values get orthogonal vectors: a vector that the
    ones before it already span is replaced by that of the next best twist.
    """
    centre = diagonal ** 2
    centre[1:] += upper ** 2
    off = diagonal[:-1] * upper
    tiny = _EPS ** 2 * max(centre.max(), np.finfo(float).tiny)
    found = np.zeros((len(diagonal), 0))
    for value in values ** 2:
        down, up, twist = _twisted(centre, off, value, tiny)
        best, most = np.zeros(len(diagonal)), 0.0
        for k in np.argsort(np.abs(twist), kind="stable"):
            z = np.zeros(len(diagonal))
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -off[i] * z[i + 1] / (down[i] or tiny)
            for i in range(k + 1, len(z)):
                z[i] = -off[i - 1] * z[i - 1] / (up[i] or tiny)
            z /= np.linalg.norm(z)
            rest = z - found @ (found.T @ z)
            rest -= found @ (found.T @ rest)
            size = np.linalg.norm(rest)
            if size > most:
                best, most = rest / size, size
            if most > 0.5:
                break
        found = np.column_stack([found, best])
    return found
