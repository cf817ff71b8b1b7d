"""Seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and
Terpenning, 1990) for one daily series, in NumPy.

Smoothers evaluate every point (no jumps) with local linear fits and tricube
weights; the robust form runs 2 inner passes inside 15 outer passes that
re-weight points by their bisquare residual weight. Each LOESS pass is a set
of windowed array operations, chunked to bound memory, rather than a Python
loop over points.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np

CHUNK_CELLS = 2_000_000


def odd_at_least(x: float) -> int:
    v = int(math.ceil(x))
    return v + (v % 2 == 0)


def default_trend_span(period: int, seasonal: int = 7) -> int:
    return odd_at_least(1.5 * period / (1.0 - 1.5 / seasonal))


def default_low_pass_span(period: int) -> int:
    return odd_at_least(period + 1)


def _tricube(r: np.ndarray, h) -> np.ndarray:
    """Tricube weight of distance r within half-width h (1 very near, 0 at h)."""
    t = r / np.where(np.asarray(h) > 0, h, 1.0)
    t = 1.0 - t * t * t
    w = t * t * t
    return np.where(r <= 0.999 * np.asarray(h), np.where(r <= 0.001 * np.asarray(h), 1.0, w), 0.0)


def _fit(y: np.ndarray, rw: np.ndarray | None, xs: np.ndarray, nleft: np.ndarray, width: int,
         n: int, span: int, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Local fits at positions ``xs`` (1-based) over windows starting at ``nleft``.

    ``y`` and ``rw`` are (batch, n). Returns (values, ok), each (batch, len(xs)).
    """
    batch = y.shape[0]
    out = np.empty((batch, len(xs)))
    ok_all = np.empty((batch, len(xs)), dtype=bool)
    step = max(1, CHUNK_CELLS // max(width * batch, 1))
    offsets = np.arange(width)
    for lo in range(0, len(xs), step):
        sl = slice(lo, lo + step)
        x0, left = xs[sl], nleft[sl]
        pos = left[:, None] + offsets[None, :]
        right = left + width - 1
        h = np.maximum(x0 - left, right - x0).astype(float)
        if span > n:
            h = h + (span - n) // 2
        r = np.abs(pos - x0[:, None])
        hh = h[:, None]
        w = _tricube(r, hh)
        w = w[None, :, :] * rw[:, pos - 1] if rw is not None else np.repeat(w[None], batch, axis=0)
        a = w.sum(axis=2)
        ok = a > 0
        w /= np.where(ok, a, 1.0)[:, :, None]
        if degree > 0:
            p = pos[None, :, :].astype(float)
            centre = (w * p).sum(axis=2)
            dev = p - centre[:, :, None]
            c = (w * dev * dev).sum(axis=2)
            adjust = (np.sqrt(c) > 0.001 * (n - 1)) & (h[None, :] > 0)
            b = np.where(adjust, (x0[None, :] - centre) / np.where(c > 0, c, 1.0), 0.0)
            w = w * (b[:, :, None] * dev + 1.0)
        out[:, sl] = (w * y[:, pos - 1]).sum(axis=2)
        ok_all[:, sl] = ok
    return out, ok_all


def loess(y: np.ndarray, span: int, degree: int = 1, rw: np.ndarray | None = None) -> np.ndarray:
    """LOESS at every point of each row of ``y`` (batch, n); a point whose
    weights all vanish keeps its value."""
    batch, n = y.shape
    if n < 2:
        return y.copy()
    idx = np.arange(1, n + 1)
    if span >= n:
        vals, ok = _fit(y, rw, idx.astype(float), np.ones(n, dtype=int), n, n, span, degree)
        return np.where(ok, vals, y)
    half = (span + 1) // 2
    nleft = np.minimum(np.maximum(idx - half, 0), n - span) + 1
    if span % 2 == 0 or batch != 1:
        vals, ok = _fit(y, rw, idx.astype(float), nleft, span, n, span, degree)
        return np.where(ok, vals, y)
    out = np.empty(n)
    w = None if rw is None else rw[0]
    if half > 1:
        out[: half - 1], out[n - half + 1:] = _edges(y[0], w, span, n, degree)
    out[half - 1: n - half + 1] = _centred(y[0], w, span, n, degree)
    return out[None, :]


@functools.lru_cache(maxsize=64)
def _edge_kernel(span: int) -> np.ndarray:
    """Tricube weights of the first window [1, span] for the points 1..half-1
    that sit left of its centre, one column each. They do not depend on the series' length."""
    xs = np.arange(1, (span + 1) // 2, dtype=float)
    pos = np.arange(1, span + 1, dtype=float)
    h = np.maximum(xs - 1, span - xs)
    return _tricube(np.abs(pos[None, :] - xs[:, None]), h[:, None]).T.copy()


def _line(s0, s1, s2, t0, t1, x, n: int, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Local linear fits at ``x`` from weighted sums: of the weights (s0), times
    position (s1) and its square (s2), of the values (t0), times position (t1)."""
    ok = s0 > 0
    safe = np.where(ok, s0, 1.0)
    value = t0 / safe
    if degree > 0:
        a = s1 / safe
        c = s2 / safe - a * a
        adjust = np.sqrt(np.maximum(c, 0.0)) > 0.001 * (n - 1)
        b = np.where(adjust, (x - a) / np.where(c > 0, c, 1.0), 0.0)
        value = (t0 + b * (t1 - a * t0)) / safe
    return value, ok


@functools.lru_cache(maxsize=64)
def _edge_sums(span: int) -> np.ndarray:
    """The weighted sums of ``_edges`` that do not depend on the values, where all points count alike."""
    pos = np.arange(1, span + 1, dtype=float)
    return np.stack([np.ones(span), pos, pos * pos]) @ _edge_kernel(span)


def _edges(y: np.ndarray, rw: np.ndarray | None, span: int, n: int, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """LOESS at the points left of the first window's centre and right of the
    last one's. Those of one end use the same window, so all weighted sums are
    one matrix product, the right end being read backwards."""
    pos = np.arange(1, span + 1, dtype=float)
    ys = np.stack([y[:span], y[:n - span - 1: -1] if n > span else y[::-1]])
    kernel = _edge_kernel(span)
    if rw is None:
        s0, s1, s2 = _edge_sums(span)[:, None, :]
        t0, t1 = (np.stack([ys, ys * pos]).reshape(4, span) @ kernel).reshape(2, 2, -1)
    else:
        w = np.stack([rw[:span], rw[:n - span - 1: -1] if n > span else rw[::-1]])
        wp, wy = w * pos, w * ys
        s0, s1, s2, t0, t1 = (np.stack([w, wp, wp * pos, wy, wy * pos]).reshape(10, span) @ kernel).reshape(5, 2, -1)
    value, ok = _line(s0, s1, s2, t0, t1, pos[: kernel.shape[1]], n, degree)
    left, right = np.where(ok, value, ys[:, : kernel.shape[1]])
    return left, right[::-1]


@functools.lru_cache(maxsize=64)
def _centred_kernel(span: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The tricube kernel of an odd span times 1, distance and its square, and
    the transforms of these three for series padded to ``size``."""
    h = (span - 1) // 2
    u = np.arange(-h, h + 1, dtype=float)
    kernels = _tricube(np.abs(u), float(h)) * np.stack([np.ones(span), u, u * u])
    return kernels, np.fft.rfft(kernels[:, ::-1], size)


def _size(n: int) -> int:
    """The least 2^a, 3 * 2^a or 5 * 2^a from ``n`` on: quick to transform."""
    return min(k << max(0, (-(-n // k) - 1).bit_length()) for k in (1, 3, 5))


def _centred(y: np.ndarray, rw: np.ndarray | None, span: int, n: int, degree: int) -> np.ndarray:
    """LOESS at the points whose window is centred (odd span): there the
    tricube kernel is the same for every point, so each weighted sum of the
    local linear fit is one correlation of the data with a fixed kernel."""
    h = (span - 1) // 2
    size = _size(n)
    kernels, transforms = _centred_kernel(span, size)
    if rw is None:  # a symmetric window of equal points: its line has the weighted mean at the centre
        sums = (np.fft.irfft(np.fft.rfft(y, size) * transforms[0], size)[span - 1: n] if span > 64
                else np.correlate(y, kernels[0], mode="valid"))
        return sums / kernels[0].sum()
    w, sums = rw, None
    if span > 64:  # long kernels by Fourier transform
        both = np.fft.rfft(np.stack([w, w * y]), size)
        sums = np.fft.irfft(both[[0, 0, 0, 1, 1]] * transforms[[0, 1, 2, 0, 1]], size)[:, span - 1: n]
        if sums[0].min() < 1e-3:  # hardly any weight left: rounding would show
            sums = None
    if sums is None:
        sums = [np.correlate(x, kernels[k], mode="valid") for x, k in ((w, 0), (w, 1), (w, 2), (w * y, 0), (w * y, 1))]
    value, ok = _line(*sums, 0.0, n, degree)
    return np.where(ok, value, y[h: n - h])


@functools.lru_cache(maxsize=64)
def _cycle_kernel(k: int, span: int) -> np.ndarray:
    """Weights of the values 1..k for the points 0..k+1, times 1, distance and its
    square: (k, 3 * (k + 2)). Both ends lie one step outside of their windows."""
    xs, pos, width = np.arange(k + 2), np.arange(1, k + 1), min(span, k)
    left = np.clip(xs - (span + 1) // 2, 0, k - width) + 1
    h = np.maximum(xs - left, left + width - 1 - xs) + (max(span - k, 0) // 2)
    u = (pos[None, :] - xs[:, None]).astype(float)
    inside = (pos >= left[:, None]) & (pos < left[:, None] + width)
    kernel = np.where(inside, _tricube(np.abs(u), h[:, None].astype(float)), 0.0)
    return np.concatenate([kernel, kernel * u, kernel * u * u]).T.copy()


def _smooth_cycles(y: np.ndarray, rw: np.ndarray | None, span: int, degree: int) -> np.ndarray:
    """LOESS of each row of ``y`` (batch, k) at the points 0..k+1; a point whose
    weights all vanish keeps its value, outside the series the nearest one."""
    k = y.shape[1]
    w = np.ones(y.shape) if rw is None else rw
    if k <= 4 * span:
        kernel = _cycle_kernel(k, span)
        s, t = w @ kernel, (w * y) @ kernel[:, : 2 * (k + 2)]
        sums = [*np.split(s, 3, axis=1), *np.split(t, 2, axis=1)]
    else:  # the ends as in a short series; between them every window is alike
        short, half = 2 * span, (span + 1) // 2
        kernel = _cycle_kernel(short, span)
        middle = kernel[:, half::short + 2][:span].copy()
        sums = []
        for x, parts in ((w, 3), (w * y, 2)):
            ends = [(e @ kernel[:, : parts * (short + 2)]).reshape(len(y), parts, -1) for e in (x[:, :short], x[:, k - short:])]
            inner = np.lib.stride_tricks.sliding_window_view(x, span, axis=1) @ middle[:, :parts]
            sums += list(np.concatenate([ends[0][:, :, :half], inner.transpose(0, 2, 1), ends[1][:, :, short + 2 - half:]], axis=2)
                         .transpose(1, 0, 2))
    value, ok = _line(*sums, 0.0, k, degree)
    out = np.where(ok[:, 1:-1], value[:, 1:-1], y)
    return np.concatenate([np.where(ok[:, :1], value[:, :1], out[:, :1]), out,
                           np.where(ok[:, -1:], value[:, -1:], out[:, -1:])], axis=1)


def _subseries(values: np.ndarray, period: int, span: int, degree: int,
               rw: np.ndarray | None) -> np.ndarray:
    """Smooth each cycle-subseries and extend it by one cycle at both ends;
    returns a series of length n + 2 * period."""
    n = len(values)
    full, rest = divmod(n, period)
    cycles = [None if x is None else np.concatenate([x, np.zeros(period - rest)]).reshape(full + 1, period) for x in (values, rw)]
    out = np.empty((full + 3, period))
    for lo, hi, k in ((0, rest, full + 1), (rest, period, full)):  # the first days of a cycle occur once more
        if lo < hi:
            part = [None if x is None else np.ascontiguousarray(x[:k, lo:hi].T) for x in cycles]
            out[: k + 2, lo:hi] = _smooth_cycles(*part, span, degree).T
    return out.ravel()[: n + 2 * period]


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(x)])
    return (c[length:] - c[:-length]) / length


def _low_pass(ext: np.ndarray, period: int) -> np.ndarray:
    return _moving_average(_moving_average(_moving_average(ext, period), period), 3)


def robustness_weights(y: np.ndarray, fit: np.ndarray) -> np.ndarray:
    r = np.abs(y - fit)
    cmad = 6.0 * np.median(r)
    c9, c1 = 0.999 * cmad, 0.001 * cmad
    safe = cmad if cmad > 0 else 1.0
    return np.where(r <= c1, 1.0, np.where(r <= c9, (1.0 - (r / safe) ** 2) ** 2, 0.0))


@dataclass
class Decomposition:
    trend: np.ndarray
    seasonal: np.ndarray
    resid: np.ndarray
    weights: np.ndarray


def stl(y: np.ndarray, period: int, seasonal: int = 7, trend: int | None = None,
        low_pass: int | None = None, degree: int = 1, robust: bool = True,
        inner: int | None = None, outer: int | None = None) -> Decomposition:
    """Decompose ``y`` into trend, seasonal and residual parts for ``period``."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if period < 2 or n < 2 * period:
        raise ValueError("series shorter than two periods")
    if not np.all(np.isfinite(y)):
        raise ValueError("series has missing values")
    nt = trend or default_trend_span(period, seasonal)
    nl = low_pass or default_low_pass_span(period)
    inner = inner if inner is not None else (2 if robust else 5)
    outer = outer if outer is not None else (15 if robust else 0)
    rw = np.ones(n)
    tr = np.zeros(n)
    season = np.zeros(n)
    use_rw = False
    passes = 0
    while True:
        for _ in range(inner):
            ext = _subseries(y - tr, period, seasonal, degree, rw if use_rw else None)
            lp = loess(_low_pass(ext, period)[None, :], nl, degree)[0]
            season = ext[period: period + n] - lp
            tr = loess((y - season)[None, :], nt, degree, rw[None, :] if use_rw else None)[0]
        passes += 1
        if passes > outer:
            break
        rw = robustness_weights(y, tr + season)
        use_rw = True
    if outer <= 0:
        rw = np.ones(n)
    return Decomposition(tr, season, y - tr - season, rw)


def two_stage(y: np.ndarray, yearly: int = 365, weekly: int = 7) -> tuple[str, dict[str, np.ndarray]]:
    """Yearly STL, then weekly STL on its residual. Series under two years skip
    the yearly stage; under two weeks nothing is decomposed."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * weekly or not np.all(np.isfinite(y)):
        return "too_short", {}
    if n >= 2 * yearly:
        first = stl(y, yearly)
        second = stl(first.resid, weekly)
        return "ok", {"trend": first.trend + second.trend, "yearly": first.seasonal,
                      "weekly": second.seasonal, "resid": second.resid}
    second = stl(y, weekly)
    return "no_yearly", {"trend": second.trend, "yearly": np.zeros(n), "weekly": second.seasonal,
                         "resid": second.resid}
