"""Augmented Dickey-Fuller test with constant and linear trend (NumPy).

The regression is dy_t on a constant, t, y_{t-1} and dy_{t-1} .. dy_{t-p}
(Said and Dickey, 1984). The lag p minimises AIC with every candidate fitted
on the same observations, then the chosen lag is refitted on all usable ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# MacKinnon (1994) p-value approximation for one series with constant and trend:
# polynomial coefficients (constant first) below and above TAU_STAR, and the
# statistics beyond which the p-value is taken as 0 or 1.
TAU_SMALL_P = [3.2512, 1.6047, 0.049588]
TAU_LARGE_P = [2.5261, 0.61654, -0.37956, -0.060285]
TAU_STAR = -2.89
TAU_MIN = -16.18
TAU_MAX = 0.7

# MacKinnon (2010) finite-sample critical values for one series with constant
# and trend at 1%, 5% and 10%: b0 + b1 / T + b2 / T^2 + b3 / T^3.
CRIT_COEFS = {
    "1%": [-3.95877, -9.0531, -28.428, -134.155],
    "5%": [-3.41049, -4.3904, -9.036, -45.374],
    "10%": [-3.12705, -2.5856, -3.925, -22.380],
}


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def p_value(stat: float) -> float:
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coefs = TAU_SMALL_P if stat <= TAU_STAR else TAU_LARGE_P
    return normal_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def critical_values(nobs: int) -> dict[str, float]:
    return {k: sum(c / nobs ** i for i, c in enumerate(v)) for k, v in CRIT_COEFS.items()}


@dataclass
class AdfResult:
    statistic: float
    p_value: float
    crit_1: float
    crit_5: float
    crit_10: float
    used_lag: int
    nobs: int


def _design(x: np.ndarray, dx: np.ndarray, lag: int, nobs: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows for the last ``nobs`` differences: [y_{t-1}, dy lags 1..lag, 1, t]."""
    m = len(dx)
    cols = [x[m - nobs: m]]
    cols += [dx[m - nobs - j: m - j] for j in range(1, lag + 1)]
    cols += [np.ones(nobs), np.arange(1, nobs + 1, dtype=float)]
    return np.column_stack(cols), dx[m - nobs:]


def _ols(X: np.ndarray, y: np.ndarray):
    coef, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ coef
    return coef, float(resid @ resid), int(rank)


def _aic(ssr: float, nobs: int, k: int) -> float:
    llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
    return -2.0 * llf + 2.0 * k


def adf_ct(values: np.ndarray) -> AdfResult | None:
    """The test on a gap-free series; None when it cannot be fitted."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 3)
    if maxlag < 0 or not np.all(np.isfinite(x)):
        return None
    dx = np.diff(x)
    common = len(dx) - maxlag
    best = None
    for lag in range(maxlag + 1):
        X, y = _design(x, dx, lag, common)
        _, ssr, rank = _ols(X, y)
        if rank < X.shape[1] or not ssr > 0:
            continue
        score = (_aic(ssr, common, X.shape[1]), lag)
        best = score if best is None or score < best else best
    if best is None:
        return None
    lag = best[1]
    nobs = len(dx) - lag
    X, y = _design(x, dx, lag, nobs)
    coef, ssr, rank = _ols(X, y)
    dof = nobs - X.shape[1]
    if rank < X.shape[1] or dof <= 0 or not ssr > 0:
        return None
    cov = np.linalg.inv(X.T @ X) * (ssr / dof)
    stat = float(coef[0] / math.sqrt(cov[0, 0]))
    crit = critical_values(nobs)
    return AdfResult(stat, p_value(stat), crit["1%"], crit["5%"], crit["10%"], lag, nobs)
