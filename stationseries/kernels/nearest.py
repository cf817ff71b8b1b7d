"""The mean of the nearest known values around many places on a sphere (NumPy).

Places are sorted into cubic cells. Around each place the search begins in a small
radius and doubles it only for the days that found too few values, so that its
work follows the number of places, not that of their pairs.
"""

from __future__ import annotations

import numpy as np

CELLS = 2_000_000  # values looked at together
CROWD = 8          # places in a cell at the first radius, on average, at most
SHIFTS = np.array([(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])


def nearest_means(places: np.ndarray, values: np.ndarray, wanted: np.ndarray, count: int,
                  reach: float) -> tuple[np.ndarray, np.ndarray]:
    """How many values were found for each place and day, and their mean.

    ``places`` (n, 3) lie on the unit sphere; ``values`` (n, days) are NaN where
    unknown. For each ``wanted`` day of a place, the ``count`` nearest other places
    within ``reach`` (an angle in radians) that have a value on that day count; at
    equal distance the first ones do."""
    found, means = np.zeros(values.shape, dtype=np.int32), np.full(values.shape, np.nan)
    placed, known = np.isfinite(places).all(axis=1), np.isfinite(values)
    todo = wanted & placed[:, None]
    furthest = 2 * np.sin(min(reach, np.pi) / 2) * (1 + 1e-12)
    radius = furthest
    some = np.flatnonzero(placed & known.any(axis=1))
    while len(some) > CROWD * len(np.unique(np.floor(places[some] / radius), axis=0)) and radius > 1e-6:
        radius /= 2
    while todo.any():
        days = np.flatnonzero(todo.any(axis=0))
        sources = np.flatnonzero(placed & known[:, days].any(axis=1))
        last = radius >= furthest
        for asking, near in _neighbourhoods(places, np.flatnonzero(todo.any(axis=1)), sources, radius):
            step = max(1, CELLS // (max(len(near), 1) * len(days)))
            for lo in range(0, len(asking), step):
                ask = asking[lo:lo + step]
                chord = np.sqrt(((places[ask][:, None] - places[near][None]) ** 2).sum(axis=2))
                angle = np.round(2 * np.arcsin(np.minimum(chord / 2, 1)), 13)  # equal distances stay equal
                outside = (angle > reach) | (chord > radius) | (ask[:, None] == near[None])
                order = np.argsort(np.where(outside, np.inf, angle), axis=1, kind="stable")
                order = order[:, :int((~outside).sum(axis=1).max(initial=0))]
                ranked = near[order]
                here = known[ranked[:, :, None], days] & ~np.take_along_axis(outside, order, axis=1)[:, :, None]
                here &= np.cumsum(here, axis=1, dtype=np.int32) <= count
                n = here.sum(axis=1)
                total = np.where(here, values[ranked[:, :, None], days], 0.0).sum(axis=1, dtype=np.longdouble)
                done = todo[np.ix_(ask, days)] & ((n == count) | last)
                i, j = np.nonzero(done)
                found[ask[i], days[j]] = n[i, j]
                means[ask[i], days[j]] = np.where(n[i, j] > 0, total[i, j] / np.maximum(n[i, j], 1), np.nan)
                todo[ask[i], days[j]] = False
        if last:
            break
        radius = min(2 * radius, furthest)
    return found, means


def _neighbourhoods(places: np.ndarray, asking: np.ndarray, sources: np.ndarray, radius: float):
    """For each cell of side ``radius``, its places among ``asking`` and, in their
    order, the ``sources`` in the cell and those around it."""
    def cells(of: np.ndarray) -> dict[tuple, np.ndarray]:
        keys, inverse = np.unique(np.floor(places[of] / radius).astype(np.int64), axis=0, return_inverse=True)
        parts = np.split(of[np.argsort(inverse.ravel(), kind="stable")], np.cumsum(np.bincount(inverse.ravel()))[:-1])
        return dict(zip(map(tuple, keys.tolist()), parts))

    filled = cells(sources) if len(sources) else {}
    for cell, members in (cells(asking) if len(asking) else {}).items():
        around = [filled[key] for key in map(tuple, (SHIFTS + cell).tolist()) if key in filled]
        yield members, np.sort(np.concatenate(around)) if around else np.zeros(0, dtype=np.int64)
