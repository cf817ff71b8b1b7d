"""Numeric kernels checked against independent computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stationseries.kernels import adf, spline, stl


def test_spline_reproduces_a_cubic():
    x = np.array([0.0, 1.0, 3.0, 4.0, 7.0, 9.0, 10.0])
    def f(t):
        return 2 * t ** 3 - 5 * t ** 2 + t - 4
    s = spline.not_a_knot_slopes(x, f(x))
    t = np.linspace(0, 10, 41)
    assert np.allclose(spline.evaluate(x, f(x), s, t), f(t))


def test_spline_fill_leaves_known_and_outer_values():
    t = np.arange(10)
    v = np.array([np.nan, 1.0, np.nan, 3.0, 4.0, np.nan, 6.0, np.nan, 8.0, np.nan])
    out = spline.fill_gaps(t, v)
    assert np.isnan(out[0]) and np.isnan(out[-1])
    assert np.allclose(out[1:9], np.arange(1, 9))
    few = np.array([1.0, np.nan, 2.0, np.nan, 3.0])
    assert np.array_equal(spline.fill_gaps(np.arange(5), few), few, equal_nan=True)


def test_adf_statistic_matches_separate_regression():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=400)) * 0.1 + np.sin(np.arange(400) / 5.0)
    res = adf.adf_ct(y)
    p = res.used_lag
    dy = np.diff(y)
    rows = range(p, len(dy))
    X = np.array([[1.0, t + 1, y[t]] + [dy[t - j] for j in range(1, p + 1)] for t in rows])
    z = dy[p:]
    beta = np.linalg.solve(X.T @ X, X.T @ z)
    e = z - X @ beta
    s2 = e @ e / (len(z) - X.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[2, 2])
    assert res.nobs == len(z)
    assert abs(res.statistic - beta[2] / se) < 1e-8


def test_adf_p_values_and_critical_values():
    assert abs(adf.p_value(-3.8226) - 0.0155) < 5e-4
    assert adf.p_value(-5.2144) < 2e-4
    assert adf.p_value(5.0) == 1.0 and adf.p_value(-30.0) == 0.0
    crit = adf.critical_values(10 ** 9)
    assert abs(crit["5%"] + 3.41) < 0.01
    assert adf.adf_ct(np.arange(4.0)) is None


def test_adf_rejects_for_white_noise_and_not_for_a_walk():
    rng = np.random.default_rng(4)
    assert adf.adf_ct(rng.normal(size=500)).p_value < 0.01
    walks = [adf.adf_ct(np.cumsum(rng.normal(size=500))).p_value for _ in range(20)]
    assert np.mean(np.array(walks) < 0.05) < 0.3


def test_stl_components_sum_and_recover_a_planted_season():
    rng = np.random.default_rng(0)
    t = np.arange(140)
    season = 3 * np.sin(2 * np.pi * t / 7)
    y = 0.05 * t + season + rng.normal(0, 0.2, len(t))
    d = stl.stl(y, 7)
    assert np.allclose(d.trend + d.seasonal + d.resid, y)
    assert np.corrcoef(d.seasonal, season)[0, 1] > 0.98
    with pytest.raises(ValueError):
        stl.stl(y[:10], 7)


def test_stl_fast_loess_equals_direct_fit():
    rng = np.random.default_rng(5)
    n, span = 300, 41
    y = rng.normal(size=(1, n))
    rw = rng.uniform(0, 1, size=(1, n))
    half = (span + 1) // 2
    idx = np.arange(1, n + 1)
    nleft = np.minimum(np.maximum(idx - half, 0), n - span) + 1
    direct, ok = stl._fit(y, rw, idx.astype(float), nleft, span, n, span, 1)
    assert np.allclose(np.where(ok, direct, y), stl.loess(y, span, 1, rw))


def test_stl_spans():
    assert stl.default_trend_span(365) == 697 and stl.default_trend_span(7) == 15
    assert stl.default_low_pass_span(365) == 367 and stl.default_low_pass_span(7) == 9


def test_two_stage_statuses():
    rng = np.random.default_rng(1)
    assert stl.two_stage(rng.normal(size=10))[0] == "too_short"
    status, parts = stl.two_stage(rng.normal(size=100))
    assert status == "no_yearly" and np.all(parts["yearly"] == 0)
    y = rng.normal(size=800)
    status, parts = stl.two_stage(y)
    assert status == "ok"
    assert np.allclose(parts["trend"] + parts["yearly"] + parts["weekly"] + parts["resid"], y)


def test_constant_series_has_no_correlations():
    from stationseries.kernels.correlation import acf, pacf_yule_walker

    values = np.full(30, 20.1)
    assert acf(values, 5) is None
    assert pacf_yule_walker(values, 5) is None


def test_partial_correlations_equal_direct_solves():
    from stationseries.kernels.correlation import autocovariance_sums, pacf_yule_walker

    rng = np.random.default_rng(11)
    days = np.arange(740)
    # Two short years of a strong season: high lags are far from positive definite.
    for x in (12 * np.sin(2 * np.pi * days / 365.25) + rng.normal(0, 1, 740), rng.normal(0, 1, 900).cumsum()):
        c = autocovariance_sums(x, 365) / (len(x) - np.arange(366))
        got = pacf_yule_walker(x, 365)
        for k in (1, 2, 7, 90, 200, 300, 330, 364, 365):
            system = c[np.abs(np.arange(k)[:, None] - np.arange(k)[None, :])]
            np.testing.assert_allclose(got[k], np.linalg.solve(system, c[1:k + 1])[-1], rtol=1e-6, atol=1e-9)


def test_nearest_means_match_a_search_of_all_pairs():
    from stationseries.kernels.nearest import nearest_means

    rng = np.random.default_rng(4)
    lat, lon = np.radians(rng.uniform(44, 64, 150)), np.radians(rng.uniform(30, 95, 150))
    lat[::5], lon[::5] = lat[0], lon[0]  # many stations at one place
    places = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    places[7] = np.nan
    values = np.where(rng.random((150, 6)) < [0.5, 0.2, 0.05, 0.01, 0, 1], rng.normal(size=(150, 6)), np.nan)
    reach = 900 / 6371
    found, means = nearest_means(places, values, np.ones(values.shape, dtype=bool), 5, reach)
    angle = np.round(2 * np.arcsin(np.minimum(np.linalg.norm(places[:, None] - places, axis=2) / 2, 1)), 13)
    for i in range(150):
        near = [j for j in np.argsort(angle[i], kind="stable") if j != i and angle[i, j] <= reach]
        for day in range(6):
            want = [values[j, day] for j in near if np.isfinite(values[j, day])][:5]
            assert found[i, day] == len(want)
            assert np.isnan(means[i, day]) if not want else means[i, day] == pytest.approx(np.mean(want))


def test_cycles_are_smoothed_as_by_separate_local_fits():
    rng = np.random.default_rng(7)
    for k in (3, 7, 20, 60):
        y, rw = rng.normal(size=(4, k)), rng.uniform(0.1, 1, (4, k))
        for weights in (None, rw):
            assert np.allclose(stl._smooth_cycles(y, weights, 7, 1)[:, 1:-1], stl.loess(y, 7, 1, weights))
    y, rw = rng.normal(size=2000), rng.uniform(0.1, 1, 2000)
    x, left = np.array([1.0, 90, 1000, 1990]), np.array([1, 1, 801, 1602])
    fit, _ = stl._fit(y[None], rw[None], x, left, 399, 2000, 399, 1)
    assert np.allclose(stl.loess(y[None], 399, 1, rw[None])[0, x.astype(int) - 1], fit[0])
