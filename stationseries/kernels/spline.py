"""Cubic spline interpolation with not-a-knot ends (NumPy).

The slopes at the knots solve a tridiagonal system; each interval is then a
cubic Hermite piece. The solve is the Thomas algorithm, linear in the number
of knots.
"""

from __future__ import annotations

import numpy as np


def _solve_tridiagonal(lower: np.ndarray, diag: np.ndarray, upper: np.ndarray,
                       rhs: np.ndarray) -> np.ndarray:
    n = len(diag)
    c = np.zeros(n)
    d = np.zeros(n)
    c[0] = upper[0] / diag[0]
    d[0] = rhs[0] / diag[0]
    for i in range(1, n):
        m = diag[i] - lower[i] * c[i - 1]
        c[i] = upper[i] / m if i < n - 1 else 0.0
        d[i] = (rhs[i] - lower[i] * d[i - 1]) / m
    out = np.empty(n)
    out[-1] = d[-1]
    for i in range(n - 2, -1, -1):
        out[i] = d[i] - c[i] * out[i + 1]
    return out


def not_a_knot_slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """First derivatives at the knots of the not-a-knot cubic spline (n >= 4)."""
    n = len(x)
    dx = np.diff(x)
    slope = np.diff(y) / dx
    lower = np.zeros(n)
    diag = np.zeros(n)
    upper = np.zeros(n)
    rhs = np.zeros(n)
    lower[1:-1] = dx[1:]
    diag[1:-1] = 2.0 * (dx[:-1] + dx[1:])
    upper[1:-1] = dx[:-1]
    rhs[1:-1] = 3.0 * (dx[1:] * slope[:-1] + dx[:-1] * slope[1:])
    d0 = x[2] - x[0]
    diag[0] = dx[1]
    upper[0] = d0
    rhs[0] = ((dx[0] + 2.0 * d0) * dx[1] * slope[0] + dx[0] ** 2 * slope[1]) / d0
    d1 = x[-1] - x[-3]
    diag[-1] = dx[-2]
    lower[-1] = d1
    rhs[-1] = (dx[-1] ** 2 * slope[-2] + (2.0 * d1 + dx[-1]) * dx[-2] * slope[-1]) / d1
    return _solve_tridiagonal(lower, diag, upper, rhs)


def evaluate(x: np.ndarray, y: np.ndarray, s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Spline values at ``t`` (inside [x[0], x[-1]])."""
    i = np.clip(np.searchsorted(x, t, side="right") - 1, 0, len(x) - 2)
    h = x[i + 1] - x[i]
    slope = (y[i + 1] - y[i]) / h
    u = t - x[i]
    c2 = (3.0 * slope - 2.0 * s[i] - s[i + 1]) / h
    c3 = (s[i] + s[i + 1] - 2.0 * slope) / (h * h)
    return y[i] + u * (s[i] + u * (c2 + u * c3))


def fill_gaps(t: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fill nulls strictly between the first and last known points with the
    spline through all known points; needs 4 known points, else unchanged."""
    values = np.asarray(values, dtype=float)
    known = np.isfinite(values)
    if known.sum() < 4:
        return values
    x, y = t[known].astype(float), values[known]
    s = not_a_knot_slopes(x, y)
    out = values.copy()
    gap = ~known & (t > x[0]) & (t < x[-1])
    if gap.any():
        out[gap] = evaluate(x, y, s, t[gap].astype(float))
    return out
