"""Daily-series operators, diagnostics and scoring: DuckDB statements and edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stationseries.kernels.correlation import acf as acf_np
from stationseries.kernels.correlation import pacf_yule_walker
from stationseries.operators import diagnostics as diag
from stationseries.operators import series as ops
from stationseries.plans import series as plans

from conftest import assert_same

D0 = dt.date(2014, 1, 1)

SQL_CASES = [
    ("densify_daily", plans.DENSE_SQL),
    ("fill_forward_backward", plans.FILL_FORWARD_BACKWARD_SQL),
    ("interpolate_time", plans.INTERPOLATE_TIME_SQL),
    ("fill_trailing_mean", plans.FILL_TRAILING_MEAN_SQL),
    ("fill_centered_mean", plans.FILL_CENTERED_MEAN_SQL),
    ("fill_monthly_mean", plans.FILL_MONTHLY_MEAN_SQL),
    ("clip_iqr", plans.CLIP_IQR_SQL),
    ("standardize", plans.STANDARDIZE_SQL),
    ("magnitude_log", plans.MAGNITUDE_LOG_SQL),
    ("split_chronological", plans.SPLIT_CHRONOLOGICAL_SQL),
    ("linear_trend", plans.LINEAR_TREND_SQL),
    ("series_moments", plans.SERIES_MOMENTS_SQL),
    ("classical_decompose", plans.CLASSICAL_DECOMPOSE_SQL),
    ("forecast_errors", plans.FORECAST_ERRORS_SQL),
    ("forecast_metrics", plans.FORECAST_METRICS_SQL),
    ("error_extremes", plans.ERROR_EXTREMES_SQL),
    ("trend_comparison", plans.TREND_COMPARISON_SQL),
    ("forecast_band", plans.FORECAST_BAND_SQL),
    ("error_histogram", plans.ERROR_HISTOGRAM_SQL),
    ("acf", plans.ACF_SQL),
    ("seasonal_periods", plans.SEASONAL_PERIODS_SQL),
    ("error_acf", plans.ERROR_ACF_SQL),
    ("split_at_month", plans.SPLIT_AT_MONTH_SQL),
    ("fill_mode", plans.FILL_MODE_SQL),
    ("fill_monthly_mode", plans.FILL_MONTHLY_MODE_SQL),
    ("error_qq", plans.ERROR_QQ_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_series_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), duck, sql)


def _series(spark, values, station="A", start=D0):
    rows = [(station, start + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, date date, value double")


def _values(df, col="value"):
    return [r[col] for r in df.orderBy("station", "date").collect()]


def test_interpolate_time_example(spark):
    s = _series(spark, [None, 1, None, 3, None])
    assert _values(ops.interpolate_time(s)) == [None, 1.0, 2.0, 3.0, 3.0]


def test_interpolate_time_uses_elapsed_days(spark):
    rows = [("A", D0, 0.0), ("A", D0 + dt.timedelta(days=4), 4.0)]
    s = ops.densify_daily(spark.createDataFrame(rows, "station string, date date, value double"))
    assert _values(ops.interpolate_time(s)) == [0.0, 1.0, 2.0, 3.0, 4.0]


def test_trailing_mean_leaves_long_gap_end(spark):
    s = _series(spark, [2] + [None] * 7)
    assert _values(ops.fill_trailing_mean(s)) == [2.0] * 7 + [None]


def test_forward_backward(spark):
    s = _series(spark, [None, 1, None, None, 4, None])
    assert _values(ops.fill_forward_backward(s)) == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_fill_mode_ties_and_all_null(spark):
    rows = [("A", D0 + dt.timedelta(days=i), v, None) for i, v in enumerate([0, 1, None])]
    df = spark.createDataFrame(rows, "station string, date date, f int, g int")
    out = ops.fill_mode(df, ["f", "g"]).orderBy("date").collect()
    assert [r.f for r in out] == [0, 1, 0] and [r.g for r in out] == [0, 0, 0]


def test_densify_marks_present(spark):
    rows = [("A", D0, None), ("A", D0 + dt.timedelta(days=2), 5.0), ("B", D0, 1.0)]
    df = spark.createDataFrame(rows, "station string, date date, value double")
    out = ops.densify_daily(df).orderBy("station", "date").collect()
    assert [(r.station, r.value, r.present) for r in out] == [
        ("A", None, True), ("A", None, False), ("A", 5.0, True), ("B", 1.0, True)]


@pytest.mark.parametrize("n,test_size,train", [(5804, 0.2, 4643), (90, 0.3, 62)])
def test_split_sizes(spark, n, test_size, train):
    s = _series(spark, list(range(n)))
    out = ops.split_chronological(s, test_size)
    assert out.where("split = 'train'").count() == train and out.count() == n


def test_split_at_month_moves_cut_to_next_first(spark):
    s = _series(spark, list(range(100)))  # 2014-01-01 .. 2014-04-10
    out = ops.split_at_month(s, 0.2).orderBy("date").collect()
    first_test = next(r.date for r in out if r.split == "test")
    assert first_test == dt.date(2014, 4, 1)
    assert out[0].warn_short and out[0].warn_share


def test_moments_example(spark):
    r = diag.series_moments(_series(spark, [1, 2, 2, 4, 10, 1])).first()
    assert abs(r.std - 3.4448) < 1e-4 and abs(r.skewness - 1.4280) < 1e-4 and abs(r.kurtosis - 0.4787) < 1e-4
    const = diag.series_moments(_series(spark, [3, 3, 3])).first()
    assert const.skewness is None and const.kurtosis is None


def test_acf_against_direct_sums():
    rng = np.random.default_rng(1)
    x = rng.normal(size=200).cumsum()
    r = acf_np(x, 40)
    d = x - x.mean()
    direct = [np.sum(d[: len(d) - k] * d[k:]) / np.sum(d * d) for k in range(41)]
    assert np.allclose(r, direct)
    assert acf_np(np.ones(10), 5) is None


def test_pacf_against_durbin_levinson():
    rng = np.random.default_rng(2)
    x = rng.normal(size=300).cumsum()
    p = pacf_yule_walker(x, 20)
    d = x - x.mean()
    n = len(d)
    rho = np.array([np.sum(d[: n - k] * d[k:]) / (n - k) for k in range(21)])
    rho = rho / rho[0]
    phi = np.array([rho[1]])
    assert abs(p[1] - rho[1]) < 1e-10
    for k in range(2, 21):
        kk = (rho[k] - phi @ rho[k - 1:0:-1]) / (1 - phi @ rho[1:k])
        phi = np.concatenate([phi - kk * phi[::-1], [kk]])
        assert abs(kk - p[k]) < 1e-8


def test_pacf_matches_sql_within_relative_tolerance(spark, sf001, duck):
    got = {(r.station, r.lag): r.pacf for r in plans.pacf(spark, sf001).collect()}
    cur = duck.execute(plans.PACF_SQL)
    want = {(r[0], r[1]): r[2] for r in cur.fetchall()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (value is None) == (got[key] is None)
        if value is not None:
            assert abs(got[key] - value) <= 1e-5 * max(1.0, abs(value)), key


def test_acf_job_is_per_station(spark):
    s = _series(spark, list(np.sin(np.arange(60) / 3.0)), "A").unionByName(
        _series(spark, [5.0] * 10, "B"))
    rows = diag.acf(s).collect()
    a = sorted((r.lag, r.acf) for r in rows if r.station == "A")
    b = [r for r in rows if r.station == "B"]
    assert len(a) == 60 and a[0] == (0, 1.0)
    assert len(b) == 10 and all(r.acf is None for r in b)


def test_fit_metrics_without_models(spark, sf001, duck):
    assert_same(plans.fit_metrics(spark, sf001, fitted=False), duck, plans.FIT_METRICS_SQL)
