"""Jobs without a DuckDB statement, checked against brute-force recomputations
from their own inputs with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from stationseries.plans import analysis, forecasting, series


def _pdf(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["station", "date"]).reset_index(drop=True)


def test_clip_residual_iqr_brute_force(spark, sf001):
    stl = _pdf(analysis.stl_decompose(spark, sf001, 365))
    got = _pdf(analysis.clip_residual_iqr(spark, sf001))
    for station, g in stl.groupby("station"):
        r = g["value"] - (g["trend"] + g["seasonal"])
        q1, q3 = np.nanpercentile(r.dropna(), [25, 75]) if r.notna().any() else (np.nan, np.nan)
        lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        want = np.where(r.notna(), g["trend"] + g["seasonal"] + r.clip(lo, hi), g["value"])
        have = got[got.station == station]["value"].to_numpy()
        assert np.allclose(have, want, equal_nan=True)


def test_component_strength_brute_force(spark, sf001):
    stl = _pdf(analysis.stl_decompose(spark, sf001, 365))
    got = {r.station: r for r in analysis.component_strength(spark, sf001).collect()}
    for station, g in stl[stl.status == "ok"].groupby("station"):
        vr = np.var(g["resid"])
        r = got[station]
        assert abs(r.strength_trend - (1 - vr / np.var(g["trend"] + g["resid"]))) < 1e-9
        assert abs(r.strength_seasonal - (1 - vr / np.var(g["seasonal"] + g["resid"]))) < 1e-9
        assert abs(r.resid_std - np.std(g["resid"])) < 1e-9


def test_significant_lags_and_orders_brute_force(spark, sf001):
    acf = series.acf(spark, sf001).toPandas()
    pacf = series.pacf(spark, sf001).toPandas()
    sig = series.significant_lags(spark, sf001).toPandas()
    for station, a in acf.groupby("station"):
        bound = 1.96 / np.sqrt(a["n"].iloc[0])
        p = pacf[pacf.station == station]
        want_a = sorted(a[(a.lag >= 1) & (a.acf.abs() > bound)].lag)
        want_p = sorted(p[(p.lag >= 1) & (p.pacf.abs() > bound)].lag)
        s = sig[sig.station == station]
        assert sorted(s[s.kind == "acf"].lag) == want_a
        assert sorted(s[s.kind == "pacf"].lag) == want_p
        orders = {r.station: r for r in analysis.suggest_orders(spark, sf001).collect()}[station]
        assert orders.p == min(3, sum(1 <= k <= 5 for k in want_p))
        assert orders.q == min(3, sum(1 <= k <= 5 for k in want_a))


def test_fill_seasonal_brute_force(spark, sf001):
    dense = _pdf(series.densify_daily(spark, sf001))
    got = _pdf(analysis.fill_seasonal(spark, sf001))
    from stationseries.kernels.stl import two_stage

    for station, g in dense.groupby("station"):
        copy = g["value"].ffill().bfill().to_numpy()
        status, parts = two_stage(copy)
        fit = parts["trend"] + parts["yearly"] + parts["weekly"]
        want = np.where(g["value"].notna(), g["value"], fit)
        have = got[got.station == station]
        assert np.allclose(have["value"].to_numpy(), want)
        assert (have["filled"].to_numpy() == g["value"].isna().to_numpy()).all()


def test_backtest_is_consistent_with_its_predictions(spark, sf001):
    report, days = forecasting.backtest_tables(spark, sf001)
    report = {r.station: r for r in report.collect()}
    days = days.toPandas()
    dense = series.densify_daily(spark, sf001).toPandas()
    for station, d in days.groupby("station"):
        r = report[station]
        assert r.n_train + r.n_test == (dense.station == station).sum()
        e = (d["actual"] - d["predicted"]).dropna()
        if r.status == "ok":
            assert abs(r.rmse - np.sqrt(np.mean(e ** 2))) < 1e-9
            assert abs(r.mae - np.mean(np.abs(e))) < 1e-9


def test_backtest_takes_target_share_and_order(spark, sf001):
    got = {r.station: r for r in forecasting.backtest(spark, sf001, "temp_evening", 0.1, (1, 0, 0, 0, 0, 0, 7)).collect()}
    days = series.densify_daily(spark, sf001).groupBy("station").count().collect()
    for station, n in days:
        assert got[station].n_train + got[station].n_test == n
        assert abs(got[station].n_test - 0.1 * n) <= 1
