"""Distribution functions that Spark lacks, for numpy arrays inside tasks."""

from __future__ import annotations

import math

import numpy as np


def gamma_cdf(shape, x) -> np.ndarray:
    """P(X <= x) for gamma variables of the given shapes and scale 1, to about 1e-13: a
    power series below the mean, a continued fraction above it."""
    shape, x = np.broadcast_arrays(np.atleast_1d(np.asarray(shape, float)), np.asarray(x, float))
    out = np.zeros(x.shape)
    low, high = (x > 0) & (x < shape + 1), x >= shape + 1
    safe = np.where(x > 0, x, 1.0)
    with np.errstate(under="ignore"):
        front = np.exp(shape * np.log(safe) - safe - np.array([math.lgamma(a) for a in shape.ravel()]).reshape(shape.shape))
    if low.any():
        at, a = x[low], shape[low]
        term, n = 1 / a, a
        total = term.copy()
        while np.max(term / total) > 1e-16:
            n = n + 1
            term = term * at / n
            total += term
        out[low] = front[low] * total
    if high.any():
        # The fraction 1/(x+1-a- 1(1-a)/(x+3-a- 2(2-a)/(x+5-a- ...))), from the inside out.
        at, a = x[high], shape[high]
        tail = np.zeros_like(at)
        for i in range(200 + int(4 * math.sqrt(a.max())), 0, -1):
            tail = i * (i - a) / (at + 2 * i + 1 - a - tail)
        out[high] = 1 - front[high] / (at + 1 - a - tail)
    return out


def _log_minus_digamma(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log(a) - digamma(a), and its derivative."""
    value, slope, b = np.log(a), 1 / a, a.copy()
    for _ in range(10):
        value, slope, b = value + 1 / b, slope - 1 / b**2, b + 1
    r = 1 / b**2
    value += 1 / (2 * b) + r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240))) - np.log(b)
    slope -= 1 / b + r / 2 + r / b * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30)))
    return value, slope


def gamma_shape(spread) -> np.ndarray:
    """Maximum-likelihood shape of gamma distributions from ``spread``, the logarithm of the
    mean minus the mean logarithm of each sample; above 0."""
    s = np.asarray(spread, float)
    a = (3 - s + np.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
    for _ in range(12):
        value, slope = _log_minus_digamma(a)
        a = np.maximum(a - (value - s) / slope, a / 10)
    return a


def chi_square_tail(degrees: int, x) -> np.ndarray:
    """P(X > x) for a chi-square variable."""
    return 1 - gamma_cdf(degrees / 2, np.asarray(x, float) / 2)


def chi_square_median(degrees: int) -> float:
    low, high = 0.0, 2.0 * degrees + 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(degrees, middle)[0] > 0.5 else (low, middle)
    return low
