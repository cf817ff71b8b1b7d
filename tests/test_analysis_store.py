"""The store of analysis reports against the jobs that its items come from."""

from __future__ import annotations

import pytest

from stationseries.plans import analysis, series


def test_items_equal_their_own_jobs_and_runs_stay(spark, sf001, tmp_path):
    store = f"{tmp_path}/reports"
    rows = analysis.stored_analysis(spark, sf001, store=store).collect()
    items = {(r.station, r.section, r.item): r.value for r in rows}
    assert len(items) == len(rows)
    for r in series.series_moments(spark, sf001).collect():
        assert items[r.station, "statistics", "n"] == r.n
        assert items[r.station, "statistics", "kurtosis"] == pytest.approx(r.kurtosis)
    for r in analysis.adf_test(spark, sf001).collect():
        assert items[r.station, "stationarity", "statistic"] == pytest.approx(r.statistic)
        assert items[r.station, "stationarity", "stationary"] == r.stationary
    orders = {r.station: r for r in analysis.suggest_orders(spark, sf001).collect()}
    for station, r in orders.items():
        assert [items[station, "orders", c] for c in ("p", "d", "q", "sp", "sd", "sq", "s")] == list(r)[1:]
    periods = {(r.station, str(r.period)): r.acf for r in series.seasonal_periods(spark, sf001).collect()}
    assert {k[::2]: v for k, v in items.items() if k[1] == "periods"} == pytest.approx(periods)
    for r in analysis.component_strength(spark, sf001, 7).collect():
        if orders[r.station].s == 7:
            assert items[r.station, "decomposition_7", "strength_trend"] == pytest.approx(r.strength_trend)
            assert items[r.station, "decomposition_7", "resid_std"] == pytest.approx(r.resid_std)
    analysis.stored_analysis(spark, sf001, store=store)
    assert spark.read.parquet(store).select("run_id").distinct().count() == 2
