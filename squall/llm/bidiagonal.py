"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections make it bidiagonal. The differential quotient-difference
algorithm with shifts finds its singular values to high relative accuracy, also the
smallest, and twisted factorisations give the direction of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of the bidiagonal form of a square matrix, and the reflections applied from the right."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential step: squares of the next bidiagonal matrix, and the values between."""
    n = len(q)
    next_q, next_e, between = np.empty(n), np.empty(n - 1), np.empty(n)
    d = q[0] - shift
    for i in range(n - 1):
        between[i] = d
        next_q[i] = d + e[i]
        ratio = q[i + 1] / next_q[i]
        next_e[i] = e[i] * ratio
        d = d * ratio - shift
    between[-1] = next_q[-1] = d
    return next_q, next_e, between


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    # A zero would divide by zero; what replaces it is far below the rounding of the matrix.
    q, e = np.maximum((diagonal / scale) ** 2, EPS**4), (above / scale) ** 2
    out, open_ = [], [(q, e, 0.0)]
    while open_:
        q, e, shifted = open_.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS**2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(small):
                cut = small[-1] + 1
                open_.append((q[:cut], e[:cut - 1], shifted))
                q, e = q[cut:], e[cut:]
                continue
            # The values between add up to the trace of the inverse, which bounds the least value from below.
            between = qd_step(q, e, 0.0)[2]
            shift = (1 - 8 * len(q) * EPS) / np.sum(1 / between)
            next_q, next_e, between = qd_step(q, e, shift)
            if not (between > 0).all():
                shift = 0.0
                next_q, next_e, _ = qd_step(q, e, shift)
            # Turning the matrix around brings the least value to the end, where it splits off.
            q, e, shifted = next_q, next_e, shifted + shift
            if q[0] < q[-1]:
                q, e = reversed_squares(q, e)
        out.append(q[0] + shifted)
    return np.sort(np.array(out))[::-1] * scale**2


def reversed_squares(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same singular values with rows and columns in reverse order."""
    return q[::-1].copy(), e[::-1].copy()


def direction(diagonal: np.ndarray, above: np.ndarray, square: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for the singular value with this square.

    The transpose times the matrix, less the square, is factorised from the top and from
    the bottom; the vector is solved from where the two meet with the least pivot. Where
    values are close, one at a right angle to ``others`` is taken.
    """
    n, tiny = len(diagonal), EPS**2 * max(square, np.finfo(float).tiny / EPS**3)
    d, b = diagonal**2, np.append(diagonal[:-1] * above, 0)
    squares = np.append(0, above**2)
    t = d + squares  # the diagonal of B'B
    down, up = np.empty(n), np.empty(n)
    for i in range(n):
        down[i] = t[i] - square - (b[i - 1] ** 2 / down[i - 1] if i else 0)
        down[i] = down[i] if abs(down[i]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        up[i] = t[i] - square - (b[i] ** 2 / up[i + 1] if i + 1 < n else 0)
        up[i] = up[i] if abs(up[i]) > tiny else tiny
    pivots = down + up - (t - square)
    best = None
    for k in np.argsort(np.abs(pivots), kind="stable"):
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -b[i] / down[i] * z[i + 1]
        for i in range(k + 1, n):
            z[i] = -b[i - 1] / up[i] * z[i - 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z = z - (other @ z) * other
        rest = np.linalg.norm(z)
        if best is None or rest > best[0]:
            best = (rest, z / rest if rest else z)
        if rest > 0.5:
            break
    return best[1]


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and their right singular vectors, as columns."""
    diagonal, above, right = bidiagonalised(matrix)
    squares = squared_singular_values(diagonal, above)[:count]
    found: list[np.ndarray] = []
    for square in squares:
        found.append(direction(diagonal, above, square, found))
    return squares, right @ np.array(found).reshape(len(found), len(matrix)).T
