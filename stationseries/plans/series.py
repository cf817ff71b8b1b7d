"""Jobs over each upload station's daily series: densifying, filling,
clamping, transforming, splitting, diagnostics and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vocab import CLOUD_FLAGS, DIRECTION_FLAGS
from ..operators import diagnostics as diag
from ..operators import evaluate as ev
from ..operators import series as ops
from ..operators import uploads as up
from ..session import ship_package
from ..sources.tables import read_uploads
from .uploads import DAILY_SERIES_SQL


def daily(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    return up.daily_series(read_uploads(spark, data_dir), target)


def dense(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    return ops.densify_daily(daily(spark, data_dir, target))


def densify_daily(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    """Every calendar day of each station's span, with null values for gaps."""
    return dense(spark, data_dir, target)


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps filled with the last earlier known value, leading gaps with the first."""
    return ops.fill_forward_backward(dense(spark, data_dir)).select("station", "date", "value")


def interpolate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps interpolated in elapsed days; trailing gaps take the last value."""
    return ops.interpolate_time(dense(spark, data_dir)).select("station", "date", "value")


def fill_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed gaps filled with the mean of the day and the 6 before."""
    return ops.fill_trailing_mean(dense(spark, data_dir, "wind_day_ms")).select("station", "date", "value")


def fill_centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps filled with the mean of known values within 3 days either side."""
    return ops.fill_centered_mean(dense(spark, data_dir)).select("station", "date", "value")


def fill_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed gaps filled with the station's mean for that calendar month."""
    return ops.fill_monthly_mean(dense(spark, data_dir, "wind_day_ms")).select("station", "date", "value")


def dense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole daily rows (CANONICAL names) on every calendar day."""
    rows = up.daily_rows(read_uploads(spark, data_dir))
    return ops.densify_daily(rows, [c for c in rows.columns if c not in ("station", "date")], present=False)


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction flags filled with their most frequent value per station."""
    filled = ops.fill_mode(dense_rows(spark, data_dir), DIRECTION_FLAGS)
    return filled.select("station", "date", *DIRECTION_FLAGS)


def fill_monthly_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud and direction flags filled with their most frequent value per
    station and calendar month."""
    flags = CLOUD_FLAGS + DIRECTION_FLAGS
    filled = ops.fill_mode(dense_rows(spark, data_dir), flags, by_month=True)
    return filled.select("station", "date", *flags)


def clip_iqr(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Values clamped to k interquartile ranges beyond the quartiles."""
    return ops.clip_iqr(daily(spark, data_dir), k).select("station", "date", "value", "clipped")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores per station, with the mean and sample deviation kept."""
    return ops.standardize(daily(spark, data_dir)).select("station", "date", "value", "z", "mean", "std")


def magnitude_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log magnitude with the sign kept apart, and its inverse."""
    return ops.magnitude_log(daily(spark, data_dir)).select("station", "date", "value", "sign", "y", "back")


def split_chronological(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Positional train/test split per station."""
    return ops.split_chronological(dense(spark, data_dir), test_size).select(
        "station", "date", "value", "row_no", "split")


def split_at_month(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Split at the day nearest the first of the month after the positional cut."""
    return ops.split_at_month(dense(spark, data_dir).drop("present"), test_size)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each station's values on row position."""
    return diag.linear_trend(daily(spark, data_dir))


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes, skewness and kurtosis per station."""
    return diag.series_moments(daily(spark, data_dir))


def acf(spark: SparkSession, data_dir: str, nlags: int | None = None) -> DataFrame:
    """Sample autocorrelation per station and lag."""
    ship_package(spark)
    return diag.acf(daily(spark, data_dir), nlags)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yule-Walker partial autocorrelation per station and lag."""
    ship_package(spark)
    return diag.pacf(daily(spark, data_dir))


def significant_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and PACF lags beyond the 95% white-noise bound."""
    ship_package(spark)
    s = daily(spark, data_dir)
    return diag.significant_lags(diag.acf(s), diag.pacf(s))


def seasonal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual periods found as autocorrelation peaks."""
    ship_package(spark)
    return diag.seasonal_periods(diag.acf(daily(spark, data_dir), extra=1))


def classical_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Moving-average trend and zero-centred phase means per station."""
    return diag.classical_decompose(daily(spark, data_dir), period)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions: the value seven days earlier."""
    return ev.lagged_predictions(daily(spark, data_dir), 7)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and error per station and day."""
    return ev.forecast_errors(predictions(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, mean error, error deviation and MAPE per station."""
    return ev.forecast_metrics(predictions(spark, data_dir))


def fit_metrics(spark: SparkSession, data_dir: str, fitted: bool = True) -> DataFrame:
    """Training-fit metrics per station: each seasonal ARIMA model's in-sample
    predictions against the filled training values. Without ``fitted``, each day is
    scored against the value a week earlier, which needs no model."""
    if not fitted:
        return ev.fit_metrics(predictions(spark, data_dir))
    from . import forecasting

    pairs = forecasting.fitted_values(spark, data_dir).select(
        "station", "date", "actual", F.col("fitted").alias("predicted"))
    return ev.fit_metrics(pairs)


def error_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest over- and under-prediction and the worst date per station."""
    return ev.error_extremes(predictions(spark, data_dir))


def trend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trends of actual and predicted values per station."""
    return ev.trend_comparison(predictions(spark, data_dir))


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant-width 95% band around each prediction."""
    return ev.forecast_band(predictions(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error densities in 30 bins with the fitted normal density."""
    return ev.error_histogram(predictions(spark, data_dir))


def error_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot of the errors with its fitted line."""
    return ev.error_qq(predictions(spark, data_dir))


def error_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of the errors at every lag with white-noise bounds."""
    ship_package(spark)
    return diag.error_acf(forecast_errors(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL

DENSE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
span AS (SELECT station, min(date) AS lo, max(date) AS hi FROM s GROUP BY station),
cal AS (SELECT station, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT c.station, c.date, s.value, s.date IS NOT NULL AS present
FROM cal c LEFT JOIN s ON c.station = s.station AND c.date = s.date
"""

_W = "PARTITION BY station ORDER BY date"
_BEFORE = f"OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_AFTER = f"OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"

FILL_FORWARD_BACKWARD_SQL = f"""
WITH d AS ({DENSE_SQL})
SELECT station, date, coalesce(last_value(value IGNORE NULLS) {_BEFORE},
                               first_value(value IGNORE NULLS) {_AFTER}) AS value
FROM d
"""

INTERPOLATE_TIME_SQL = f"""
WITH d AS ({DENSE_SQL}),
n AS (
  SELECT station, date, value,
    last_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) {_BEFORE} AS pd,
    last_value(value IGNORE NULLS) {_BEFORE} AS pv,
    first_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) {_AFTER} AS nd,
    first_value(value IGNORE NULLS) {_AFTER} AS nv
  FROM d
)
SELECT station, date,
  CASE WHEN value IS NOT NULL THEN value
       WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * datediff('day', pd, date) / datediff('day', pd, nd)
       ELSE pv END AS value
FROM n
"""


def _dense_of(target: str) -> str:
    return DENSE_SQL.replace(DAILY_SERIES_SQL, DAILY_SERIES_SQL.replace("temp_day", target))


FILL_TRAILING_MEAN_SQL = f"""
WITH d AS ({_dense_of("wind_day_ms")})
SELECT station, date, coalesce(value, avg(value) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) AS value
FROM d
"""

FILL_CENTERED_MEAN_SQL = f"""
WITH d AS ({DENSE_SQL})
SELECT station, date, coalesce(value, avg(value) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) AS value
FROM d
"""

FILL_MONTHLY_MEAN_SQL = f"""
WITH d AS ({_dense_of("wind_day_ms")})
SELECT station, date, coalesce(value, avg(value) OVER (PARTITION BY station, month(date))) AS value
FROM d
"""

CLIP_IQR_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
q AS (SELECT station, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM s GROUP BY station),
c AS (
  SELECT s.station, s.date, s.value AS v0,
    CASE WHEN s.value IS NOT NULL THEN least(greatest(s.value, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) END AS value
  FROM s JOIN q USING (station)
)
SELECT station, date, value, coalesce(value <> v0, false) AS clipped FROM c
"""

STANDARDIZE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
m AS (SELECT station, avg(value) AS mean, stddev_samp(value) AS std FROM s GROUP BY station)
SELECT station, date, value, CASE WHEN std <> 0 THEN (value - mean) / std END AS z, mean, std
FROM s JOIN m USING (station)
"""

MAGNITUDE_LOG_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT station, date, value, CAST(sign(value) AS DOUBLE) AS sign, ln(1 + (abs(value) + 1)) AS y,
  (exp(ln(1 + (abs(value) + 1))) - 1 - 1) * sign(value) AS back
FROM s
"""

SPLIT_CHRONOLOGICAL_SQL = f"""
WITH d AS ({DENSE_SQL}),
r AS (SELECT *, row_number() OVER ({_W}) AS rn, count(*) OVER (PARTITION BY station) AS n FROM d)
SELECT station, date, value, CAST(rn AS INTEGER) AS row_no,
  CASE WHEN rn <= floor(n * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM r
"""

LINEAR_TREND_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
r AS (SELECT station, value, CAST(row_number() OVER ({_W}) - 1 AS DOUBLE) AS i FROM s WHERE value IS NOT NULL)
SELECT station, count(*) AS n, regr_slope(value, i) AS slope FROM r GROUP BY station
"""

SERIES_MOMENTS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
k AS (SELECT * FROM s WHERE value IS NOT NULL),
m AS (SELECT station, avg(value) AS mean FROM k GROUP BY station),
c AS (
  SELECT k.station, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    max(value) AS max, avg(power(value - m.mean, 2)) AS m2, avg(power(value - m.mean, 3)) AS m3,
    avg(power(value - m.mean, 4)) AS m4
  FROM k JOIN m USING (station) GROUP BY k.station
)
SELECT station, n, mean, std, min, max,
  CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
"""

CLASSICAL_DECOMPOSE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
k AS (SELECT station, date, value, row_number() OVER ({_W}) - 1 AS i, count(*) OVER (PARTITION BY station) AS n
      FROM s WHERE value IS NOT NULL),
t AS (
  SELECT *, CASE WHEN i >= 3 AND i < n - 3 THEN avg(value) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend,
    i % 7 AS phase
  FROM k
),
p AS (SELECT station, phase, avg(value - trend) AS pm FROM t GROUP BY station, phase),
c AS (SELECT station, phase, pm - avg(pm) OVER (PARTITION BY station) AS seasonal FROM p)
SELECT t.station, t.date, t.value, t.trend, c.seasonal, t.value - t.trend - c.seasonal AS resid
FROM t JOIN c USING (station, phase)
"""

PREDICTIONS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT a.station, a.date, a.value AS actual, b.value AS predicted, a.value - b.value AS error
FROM s a JOIN s b ON a.station = b.station AND b.date = a.date - INTERVAL 7 DAY
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
"""

FORECAST_ERRORS_SQL = PREDICTIONS_SQL

_METRICS = """count(*) AS n, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
  avg(error) AS mean_error, stddev_pop(error) AS error_std,
  avg(CASE WHEN actual <> 0 THEN abs(error / actual) END) * 100 AS mape"""

FORECAST_METRICS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL})
SELECT station, {_METRICS} FROM p GROUP BY station
"""

FIT_METRICS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL})
SELECT station, {_METRICS}, max(abs(error)) AS max_abs_error, min(abs(error)) AS min_abs_error
FROM p GROUP BY station
"""

ERROR_EXTREMES_SQL = f"""
WITH p AS ({PREDICTIONS_SQL})
SELECT station, min(error) AS max_over_prediction, max(error) AS max_under_prediction,
  arg_min(date, (-abs(error), date)) AS worst_date, stddev_pop(error) AS error_std
FROM p GROUP BY station
"""

TREND_COMPARISON_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
r AS (SELECT *, CAST(row_number() OVER ({_W}) - 1 AS DOUBLE) AS i FROM p)
SELECT station, regr_slope(actual, i) AS actual_slope, regr_slope(predicted, i) AS predicted_slope,
  regr_slope(predicted, i) - regr_slope(actual, i) AS difference
FROM r GROUP BY station
"""

FORECAST_BAND_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
s AS (SELECT station, stddev_pop(error) AS sd FROM p GROUP BY station)
SELECT station, date, actual, predicted, predicted - 1.96 * sd AS lower, predicted + 1.96 * sd AS upper,
  actual >= predicted - 1.96 * sd AND actual <= predicted + 1.96 * sd AS inside
FROM p JOIN s USING (station)
"""

ERROR_HISTOGRAM_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
st AS (
  SELECT station, count(*) AS n, avg(error) AS mean, stddev_pop(error) AS sd,
    CASE WHEN min(error) = max(error) THEN min(error) - 0.5 ELSE min(error) END AS lo,
    CASE WHEN min(error) = max(error) THEN max(error) + 0.5 ELSE max(error) END AS hi
  FROM p GROUP BY station
),
w AS (SELECT *, (hi - lo) / 30 AS width FROM st),
b AS (
  SELECT p.station, CAST(least(greatest(floor((error - lo) / width) + 1, 1), 30) AS INTEGER) AS bin
  FROM p JOIN w USING (station)
),
c AS (SELECT station, bin, count(*) AS cnt FROM b GROUP BY station, bin),
g AS (SELECT w.*, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM w)
SELECT g.station, g.bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper,
  coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * width) AS density,
  CASE WHEN sd > 0 THEN exp(-0.5 * power((lo + (g.bin - 0.5) * width - mean) / sd, 2)) / (sd * sqrt(2 * pi())) END
    AS normal_density
FROM g LEFT JOIN c ON g.station = c.station AND g.bin = c.bin
"""

_KNOWN = f"""
k AS (
  SELECT station, date, value, row_number() OVER ({_W}) - 1 AS i, count(*) OVER (PARTITION BY station) AS n,
    avg(value) OVER (PARTITION BY station) AS m
  FROM s WHERE value IS NOT NULL
),
den AS (SELECT station, sum((value - m) * (value - m)) AS d, max(n) AS n FROM k GROUP BY station)"""


def _acf_sql(source: str, max_lag: str) -> str:
    return f"""
WITH s AS ({source}),{_KNOWN},
lags AS (SELECT station, CAST(unnest(range(0, {max_lag} + 1)) AS INTEGER) AS lag FROM den),
num AS (
  SELECT l.station, l.lag, sum((a.value - a.m) * (b.value - b.m)) AS sx
  FROM lags l JOIN k a ON a.station = l.station JOIN k b ON b.station = a.station AND b.i = a.i + l.lag
  GROUP BY l.station, l.lag
)
SELECT l.station, l.lag, CASE WHEN den.d > 0 THEN coalesce(num.sx, 0) / den.d END AS acf, den.n
FROM lags l JOIN den USING (station) LEFT JOIN num USING (station, lag)
"""


ACF_SQL = _acf_sql(DAILY_SERIES_SQL, "least(n - 1, 365)")

SEASONAL_PERIODS_SQL = f"""
WITH a AS ({_acf_sql(DAILY_SERIES_SQL, "least(n - 1, 366)")}),
p AS (SELECT *, lag(acf) OVER (PARTITION BY station ORDER BY lag) AS prev,
        lead(acf) OVER (PARTITION BY station ORDER BY lag) AS nxt FROM a)
SELECT station, lag AS period, acf FROM p
WHERE acf > prev AND acf > nxt AND acf >= 1.96 / sqrt(n) AND lag IN (7, 14, 30, 90, 180, 365)
"""

ERROR_ACF_SQL = f"""
WITH a AS ({_acf_sql(f"SELECT station, date, error AS value FROM ({PREDICTIONS_SQL}) e", "n")})
SELECT station, lag, acf, 1.959964 / sqrt(n) AS bound_95, 2.575829 / sqrt(n) AS bound_99
FROM a WHERE lag >= 1
"""

SPLIT_AT_MONTH_SQL = f"""
WITH d AS ({DENSE_SQL}),
r AS (SELECT *, row_number() OVER ({_W}) AS rn, count(*) OVER (PARTITION BY station) AS n,
        min(date) OVER (PARTITION BY station) AS lo, max(date) OVER (PARTITION BY station) AS hi FROM d),
c AS (SELECT station, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS m FROM r
      WHERE rn = floor(n * CAST(0.8 AS DOUBLE)) + 1),
st AS (SELECT r.station, arg_min(r.date, (abs(datediff('day', c.m, r.date)), -datediff('day', c.m, r.date))) AS s0
       FROM r JOIN c USING (station) GROUP BY r.station),
x AS (SELECT r.*, CASE WHEN st.s0 IS NOT NULL AND r.date >= st.s0 THEN 'test' ELSE 'train' END AS split
      FROM r LEFT JOIN st USING (station))
SELECT station, date, value, split, datediff('day', lo, hi) < 730 AS warn_short,
  abs(count_if(split = 'test') OVER (PARTITION BY station) / n - 0.2) > 0.05 AS warn_share
FROM x
"""


def _daily_rows_sql() -> str:
    from ..functions.vocab import ENCODED_MEASURES, ENCODED_TO_CANONICAL
    from .uploads import PARSED_DATE_SQL

    cols = ", ".join(f"r.{e} AS {ENCODED_TO_CANONICAL[e]}" for e in ENCODED_MEASURES)
    row = ", ".join(ENCODED_MEASURES)
    rest = ", ".join(f"{c} IS NOT NULL, -{c}" for c in ENCODED_MEASURES[1:])
    return f"""
SELECT station, date, {cols} FROM (
  SELECT station, date, arg_max(struct_pack({row}), (file_name, temp_day IS NOT NULL, -temp_day, {rest})) AS r
  FROM (SELECT *, {PARSED_DATE_SQL} AS date FROM weekly_uploads) u
  WHERE date IS NOT NULL GROUP BY station, date
)"""


def _mode_fill_sql(flags: list[str], by_month: bool) -> str:
    keys = "station, month(date)" if by_month else "station"
    span = f"""
WITH s AS ({_daily_rows_sql()}),
span AS (SELECT station, min(date) AS lo, max(date) AS hi FROM s GROUP BY station),
cal AS (SELECT station, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
d AS (SELECT cal.station, cal.date, {", ".join(f"s.{f}" for f in flags)}
      FROM cal LEFT JOIN s ON cal.station = s.station AND cal.date = s.date)"""
    modes = []
    for f in flags:
        modes.append(f"""
m_{f} AS (
  SELECT {keys.replace("month(date)", "moy")}, arg_max({f}, (c, -{f})) AS mode_{f}
  FROM (SELECT {keys.replace("month(date)", "month(date) AS moy")}, {f}, count(*) AS c FROM d
        WHERE {f} IS NOT NULL GROUP BY ALL) GROUP BY ALL
)""")
    join_keys = "d.station = m_{f}.station" + (" AND month(d.date) = m_{f}.moy" if by_month else "")
    joins = " ".join(f"LEFT JOIN m_{f} ON {join_keys.format(f=f)}" for f in flags)
    cols = ", ".join(f"CAST(coalesce(d.{f}, m_{f}.mode_{f}, 0) AS INTEGER) AS {f}" for f in flags)
    return f"{span},{','.join(modes)}\nSELECT d.station, d.date, {cols} FROM d {joins}"


FILL_MODE_SQL = _mode_fill_sql(DIRECTION_FLAGS, False)
FILL_MONTHLY_MODE_SQL = _mode_fill_sql(CLOUD_FLAGS + DIRECTION_FLAGS, True)


def _horner_sql(coefs: list[float], x: str) -> str:
    acc = repr(coefs[0])
    for c in coefs[1:]:
        acc = f"({acc}) * ({x}) + {c!r}"
    return acc


def _normal_quantile_sql(p: str) -> str:
    from ..functions import normal as nq

    q = f"({p} - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    central = f"{q} * ({_horner_sql(nq.CENTRAL_NUM, rc)}) / ({_horner_sql(nq.CENTRAL_DEN, rc)})"
    near = f"({_horner_sql(nq.NEAR_NUM, f'{r} - 1.6')}) / ({_horner_sql(nq.NEAR_DEN, f'{r} - 1.6')})"
    far = f"({_horner_sql(nq.FAR_NUM, f'{r} - 5.0')}) / ({_horner_sql(nq.FAR_DEN, f'{r} - 5.0')})"
    tail = f"(CASE WHEN {r} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"CASE WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END")


ERROR_QQ_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
o AS (SELECT station, error AS ordered, row_number() OVER (PARTITION BY station ORDER BY error) AS i,
        count(*) OVER (PARTITION BY station) AS n FROM p),
m AS (SELECT *, CASE WHEN i = n THEN power(0.5, 1.0 / n) WHEN i = 1 THEN 1 - power(0.5, 1.0 / n)
                     ELSE (i - 0.3175) / (n + 0.365) END AS mi FROM o),
q AS (SELECT *, {_normal_quantile_sql("mi")} AS theoretical FROM m),
f AS (SELECT station, regr_slope(ordered, theoretical) AS slope, regr_intercept(ordered, theoretical) AS intercept,
        corr(ordered, theoretical) AS r FROM q GROUP BY station)
SELECT q.station, CAST(i AS INTEGER) AS i, theoretical, ordered, slope, intercept, r FROM q JOIN f USING (station)
"""


# Partial autocorrelation by the Durbin-Levinson recursion over lists; it
# agrees with the kernel's direct solves to about seven significant digits,
# less where the autocovariances are far from positive definite.
PACF_SQL = f"""
WITH RECURSIVE s AS ({DAILY_SERIES_SQL}),{_KNOWN},
lim AS (SELECT station, n, greatest(least(n - 1, 365, n // 2 - 1), 0) AS nl FROM den),
lags AS (SELECT station, CAST(unnest(range(0, nl + 1)) AS INTEGER) AS lag FROM lim),
cov AS (
  SELECT l.station, l.lag, sum((a.value - a.m) * (b.value - b.m)) / (max(lim.n) - l.lag) AS c
  FROM lags l JOIN lim USING (station) JOIN k a ON a.station = l.station
  JOIN k b ON b.station = a.station AND b.i = a.i + l.lag
  GROUP BY l.station, l.lag
),
rho AS (
  SELECT cov.station, list(cov.c / c0.c ORDER BY cov.lag) AS r, max(lim.nl) AS nl, max(c0.c) AS c0
  FROM cov JOIN cov c0 ON c0.station = cov.station AND c0.lag = 0 JOIN lim ON lim.station = cov.station
  GROUP BY cov.station
),
dl(station, k, phi, pk) AS (
  SELECT station, 1, [r[2]], r[2] FROM rho WHERE nl >= 1 AND c0 > 0
  UNION ALL
  SELECT station, k + 1,
    list_concat(list_transform(range(1, k + 1), lambda j: phi[j] - pk2 * phi[k + 1 - j]), [pk2]), pk2
  FROM (
    SELECT dl.station, dl.k, dl.phi,
      (rho.r[dl.k + 2] - list_sum(list_transform(range(1, dl.k + 1), lambda j: dl.phi[j] * rho.r[dl.k + 2 - j])))
      / (1 - list_sum(list_transform(range(1, dl.k + 1), lambda j: dl.phi[j] * rho.r[j + 1]))) AS pk2
    FROM dl JOIN rho ON rho.station = dl.station
    WHERE dl.k < rho.nl
  )
)
SELECT l.station, l.lag,
  CASE WHEN rho.c0 > 0 THEN CASE WHEN l.lag = 0 THEN 1.0 ELSE dl.pk END END AS pacf
FROM lags l LEFT JOIN rho ON rho.station = l.station LEFT JOIN dl ON dl.station = l.station AND dl.k = l.lag
"""
