"""The largest eigenpairs of a symmetric matrix that is known by its products only."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TINY = np.finfo(float).tiny


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner: int = 8,
                       most_vectors: int | None = None, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors in columns) by block Jacobi-Davidson, largest value first.

    ``product`` multiplies a ``size`` x k matrix, which may be costly: all
    open pairs share each call.  A search space gives approximate pairs
    (Rayleigh-Ritz).  Pairs whose residual has reached the precision of
    doubles are locked.  For each other one, a few MINRES steps solve the correction
    equation beside all pairs known so far, and the space grows by these
    corrections.  A space of ``most_vectors`` is cut back to its best part.
    """
    count = min(count, size)
    most_vectors = max(most_vectors or 4 * count, 2 * count + 8)
    space = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, count + 8))))[0]
    images = product(space)
    values, locked = np.zeros(0), np.zeros((size, 0))
    least, stalled = np.inf, 0
    for _ in range(rounds):
        small = space.T @ images
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = count - len(values)
        residual = images[:, :wanted] - space[:, :wanted] * found[:wanted]
        residual -= locked @ (locked.T @ residual)
        error = np.linalg.norm(residual, axis=0)
        scale = max(np.abs(values).max(initial=0), np.abs(found).max(initial=0))
        done = error <= 32 * np.finfo(float).eps * np.sqrt(size) * scale
        full = space.shape[1] + len(values) == size
        stalled = 0 if error.max(initial=0) < least / 2 else stalled + 1
        least = min(least, error.max(initial=0))
        if full and stalled > 1:  # the rounding of the products allows no more
            done[:] = True
        new = int(np.argmin(done)) if not done.all() else len(done)
        values, locked = np.r_[values, found[:new]], np.column_stack([locked, space[:, :new]])
        found, space, images, residual = found[new:], space[:, new:], images[:, new:], residual[:, new:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if space.shape[1] > most_vectors:
            space, images = space[:, :2 * count], images[:, :2 * count]
        wanted = count - len(values)
        known = np.column_stack([locked, space[:, :wanted]])
        if full:
            more = np.zeros((size, 0))
            space = np.linalg.qr(space - locked @ (locked.T @ space))[0]
            images = product(space)
        else:
            more = corrections(product, known, found[:wanted], residual, inner)
            more = independent(more, np.column_stack([locked, space]))
            if not more.shape[1]:
                more = independent(np.random.default_rng(len(values)).normal(size=(size, wanted)), np.column_stack([locked, space]))
        if more.shape[1]:
            space, images = np.column_stack([space, more]), np.column_stack([images, product(more)])
    raise ArithmeticError(f"{count - len(values)} of {count} eigenpairs did not settle in {rounds} rounds")


def corrections(product: Callable, known: np.ndarray, shifts: np.ndarray, residual: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for P (A - shift) P t = -residual, all columns at once; P projects ``known`` out."""
    def beside(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    ahead = beside(-residual)
    beta = np.linalg.norm(ahead, axis=0)
    left = beta.copy()
    x, v, w, w_old = (np.zeros_like(residual) for _ in range(4))
    cos, cos_old, sin, sin_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        v_old, v = v, ahead / np.maximum(beta, TINY)
        ahead = beside(product(v) - v * shifts)
        alpha = np.einsum("ij,ij->j", v, ahead)
        ahead = ahead - alpha * v - beta * v_old
        beta_new = np.linalg.norm(ahead, axis=0)
        turned = cos * alpha - cos_old * sin * beta
        length = np.maximum(np.hypot(turned, beta_new), TINY)
        w_old, w = w, (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / length
        cos_old, sin_old, cos, sin = cos, sin, turned / length, beta_new / length
        x += cos * left * w
        left, beta = -sin * left, beta_new
    return x


def independent(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns ``others``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), TINY)
    for _ in range(2):
        vectors = vectors - others @ (others.T @ vectors)
        basis, weight, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = basis[:, weight > 1e-10][:, :others.shape[0] - others.shape[1]]
    return vectors
