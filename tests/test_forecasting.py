"""Forecasting jobs on small built series: units, isolation of failing stations, tuning."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

D0 = dt.date(2014, 1, 1)


def _frame(spark, series: dict[str, list]):
    rows = [(st, D0 + dt.timedelta(days=i), None if v is None else float(v))
            for st, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, date date, value double")


def _seasonal(n, seed):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 10 + 12 * np.sin(2 * np.pi * t / 365.25) + 2 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, n)


def test_fit_metrics_on_fitted_values(spark, sf001):
    from stationseries.plans import series

    rows = series.fit_metrics(spark, sf001).collect()
    days = {r.station: r.n for r in series.densify_daily(spark, sf001).groupBy("station").count().withColumnRenamed("count", "n").collect()}
    assert rows and all(r.n == days[r.station] for r in rows)
    assert all(r.n > 0 and r.rmse >= 0 and r.max_abs_error >= r.min_abs_error for r in rows)


def test_forecasts_of_collected_series(spark, tmp_path):
    import datetime as dt
    import math

    from stationseries.plans import forecasting

    # Made up: a yearly wave with gaps, a station with few days, and one that never measured.
    day = dt.date(2020, 1, 1)
    wave = lambda d: 10 * math.sin(2 * math.pi * d / 365) + (d * 7919 % 13) / 13 - 20
    rows = [("A", day + dt.timedelta(d), None if d % 17 == 0 else wave(d)) for d in range(900)]
    rows += [("B", day + dt.timedelta(d), 1.0) for d in range(5)] + [("C", day + dt.timedelta(d), None) for d in range(40)]
    rows = spark.createDataFrame(rows, "station string, date date, value double")
    got = forecasting.forecast_series(rows, 30, f"{tmp_path}/models").collect()
    ahead = sorted((r for r in got if r.station == "A"), key=lambda r: r.h)
    assert [r.h for r in ahead] == list(range(1, 31)) and ahead[0].date == day + dt.timedelta(900)
    assert math.sqrt(sum((r.predicted - wave(899 + r.h)) ** 2 for r in ahead) / 30) < 2
    assert {(r.station, r.h, r.status, r.predicted) for r in got if r.station != "A"} == {("B", 0, "too_short", None), ("C", 0, "too_short", None)}
    again = forecasting.forecast_stored(spark.read.parquet(f"{tmp_path}/models"), 30)
    assert {(r.h, r.predicted) for r in again.filter("station = 'A'").collect()} == {(r.h, r.predicted) for r in ahead}


def test_forecasts_are_scored_by_days_ahead(spark):
    from stationseries.plans import forecasting

    # Made up: a yearly wave with gaps, one of which hides a cut-off, and a station with too few days.
    values = {D0 + dt.timedelta(days=i): None if i % 11 == 0 else float(v) for i, v in enumerate(_seasonal(860, 5)) if i not in (679, 700)}
    rows = [("A", d, v) for d, v in values.items()] + [("B", D0 + dt.timedelta(days=i), 1.0) for i in range(454)]
    scored = forecasting.score_ahead(spark.createDataFrame(rows, "station string, date date, value double"), 10).persist()
    got = {(r.cutoff, r.h): r for r in scored.collect()}
    last_day = max(values)
    want = {}
    for back in (90, 180, 270, 360):
        cutoff = last_day - dt.timedelta(days=back)
        known = {d: v for d, v in values.items() if v is not None and d <= cutoff}
        for h in range(1, 11):
            day = cutoff + dt.timedelta(days=h)
            alike = [v for d, v in known.items() if d.month == day.month]
            if values.get(day) is not None and alike:
                want[cutoff, h] = (values[day], known[max(known)], sum(alike) / len(alike))
    assert got.keys() == want.keys() and {r.station for r in got.values()} == {"A"}
    for key, row in want.items():
        assert np.allclose((got[key].actual, got[key].last, got[key].normal), row)
    by_day = {r.h: r for r in forecasting.skill_by_day(scored, 12).collect()}
    assert sorted(by_day) == list(range(1, 13)) and by_day[12].n == 0 and by_day[12].skill is None
    for h in range(1, 11):
        of_day = [r for (_, ahead), r in got.items() if ahead == h]
        errors = [np.sqrt(np.mean([(r[c] - r.actual) ** 2 for r in of_day])) for c in ("model", "last", "normal")]
        assert by_day[h].n == len(of_day)
        assert np.allclose((by_day[h].rmse_model, by_day[h].rmse_last, by_day[h].rmse_normal), errors)
        assert abs(by_day[h].skill - (1 - (errors[0] / errors[2]) ** 2)) < 1e-9
    # A model must not know what comes after its cut-off.
    cutoff = last_day - dt.timedelta(days=90)
    changed = [(s, d, v if d <= cutoff or v is None else v + 30) for s, d, v in rows if s == "A"]
    again = forecasting.score_ahead(spark.createDataFrame(changed, "station string, date date, value double"), 10)
    assert {r.h: r.model for r in again.filter(F.col("cutoff") == F.lit(cutoff)).collect()} == {
        h: r.model for (c, h), r in got.items() if c == cutoff}
