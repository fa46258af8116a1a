"""Local quadratic regression (LOESS) of a short series (Cleveland and Devlin, JASA 83, 1988)."""

from __future__ import annotations

import math

import numpy as np

_N_TERMS = 3
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)


def smoother_matrix(x: np.ndarray, x_eval: np.ndarray, span: float) -> np.ndarray:
    """Build the matrix whose row ``i`` maps the responses at ``x`` to the fit at ``x_eval[i]``.

    Points get tricube weights within the radius covering the nearest ``span`` fraction of them. A
    row is NaN if fewer than three distinct ``x`` have weight, as the quadratic is underdetermined.
    """
    matrix = np.full((len(x_eval), len(x)), np.nan)
    n_neighbors = math.floor(span * len(x))
    if n_neighbors == 0:
        return matrix
    offset = x - x_eval[:, None]
    radius = np.sort(np.abs(offset), axis=1)[:, [n_neighbors - 1]]
    solvable = (np.abs(np.unique(x) - x_eval[:, None]) < radius).sum(axis=1) >= _N_TERMS
    if solvable.any():
        scaled = np.clip(offset[solvable] / radius[solvable], -1, 1)
        sqrt_weight = (1 - np.abs(scaled) ** 3) ** 1.5
        q, r = np.linalg.qr(
            sqrt_weight[..., None] * scaled[..., None] ** np.arange(_N_TERMS)
        )
        matrix[solvable] = (np.linalg.pinv(r, rcond=0) @ q.swapaxes(1, 2))[
            :, 0
        ] * sqrt_weight
    return matrix


def band_scale(x: np.ndarray, y: np.ndarray, span: float, confidence: float) -> float:
    """Return the factor that converts a smoother row's norm to its confidence band half-width."""
    residual_matrix = np.eye(len(x)) - smoother_matrix(x, x, span)
    gram_matrix = residual_matrix.T @ residual_matrix
    trace = np.trace(gram_matrix)
    if not trace > 0:
        return math.nan
    sigma = math.sqrt(np.sum((residual_matrix @ y) ** 2) / trace)
    return sigma * student_quantile(
        (1 + confidence) / 2, trace**2 / np.sum(gram_matrix**2)
    )


def student_quantile(p: float, df: float) -> float:
    """Return the quantile ``p >= 0.5`` of Student's t-distribution for any real ``df >= 1``.

    With ``t = sqrt(df) * tan(angle)`` the density is proportional to ``cos(angle) ** (df - 1)``.
    Its integral is concave, so Newton's method converges monotonically from below.
    """
    peak = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(
        math.pi
    )
    angle, step = 0.0, math.inf
    while step > 1e-14:
        integral = (
            peak * angle / 2 * (_WEIGHTS @ np.cos(angle / 2 * (_NODES + 1)) ** (df - 1))
        )
        step = (p - 0.5 - integral) / (peak * math.cos(angle) ** (df - 1))
        angle += step
    return math.sqrt(df) * math.tan(angle)
