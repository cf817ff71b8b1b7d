"""Autocorrelation and partial autocorrelation of one series (NumPy)."""

from __future__ import annotations

import numpy as np

# Largest error of an equation, relative to its terms, that counts as rounding.
ROUNDING = 1e-14


def autocovariance_sums(x: np.ndarray, nlags: int) -> np.ndarray:
    """s(k) = sum over t of (x_t - m)(x_{t+k} - m) for k = 0..nlags, by FFT."""
    n = len(x)
    d = x - x.mean()
    size = 1 << int(np.ceil(np.log2(max(2 * n - 1, 1))))
    spec = np.fft.rfft(d, size)
    full = np.fft.irfft(spec * np.conj(spec), size)[: n]
    out = np.zeros(nlags + 1)
    k = min(nlags, n - 1)
    out[: k + 1] = full[: k + 1]
    return out


def acf(x: np.ndarray, nlags: int) -> np.ndarray | None:
    """r(k) for k = 0..nlags, or None for a constant series."""
    s = autocovariance_sums(np.asarray(x, dtype=float), nlags)
    if len(x) == 0 or not np.ptp(x) > 0:
        return None
    r = s / s[0]
    r[0] = 1.0
    return r


def pacf_yule_walker(x: np.ndarray, nlags: int) -> np.ndarray | None:
    """Partial autocorrelations 0..nlags: for each order k, the last
    coefficient of the AR(k) solving the Yule-Walker equations on the
    autocovariances c(0)..c(k) with n - j denominators.

    Each order follows from the one before (Levinson-Durbin). Those
    autocovariances need not be positive definite, and then the recursion can
    lose digits: an order that does not satisfy its equations to rounding is
    solved directly, and the recursion goes on from there."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    s = autocovariance_sums(x, nlags)
    if n == 0 or not np.ptp(x) > 0:
        return None
    c = s / (n - np.arange(nlags + 1))
    c = c / c[0]
    system = c[np.abs(np.arange(nlags)[:, None] - np.arange(nlags)[None, :])]
    out = np.empty(nlags + 1)
    out[0] = 1.0
    phi = np.empty(0)
    for k in range(1, nlags + 1):
        with np.errstate(all="ignore"):
            last = (c[k] - phi @ c[k - 1:0:-1]) / (1 - phi @ c[1:k])
            phi = np.append(phi - last * phi[::-1], last)
            error = np.abs(system[:k, :k] @ phi - c[1:k + 1]).max()
        if not error <= ROUNDING * (1 + np.abs(phi).sum()):
            try:
                phi = np.linalg.solve(system[:k, :k], c[1:k + 1])
            except np.linalg.LinAlgError:
                phi = np.full(k, np.nan)
        out[k] = phi[-1]
    return out
