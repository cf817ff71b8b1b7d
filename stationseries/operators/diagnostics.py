"""Time-series diagnostics per station: trend, moments, autocorrelation,
periodicity, classical decomposition and order suggestions.

Aggregates and windows run natively. Autocorrelation at hundreds of lags uses
an FFT inside a grouped Arrow kernel, one station's daily series per call,
which avoids a rows-by-lags self-join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import station_tasks, task_count
from .common import with_group_stats


def by_date():
    return Window.partitionBy("station").orderBy("date")


PERIODS = [7, 14, 30, 90, 180, 365]
MAX_LAGS = 365


def per_group(df: DataFrame, keys: list[str], func, schema, tasks: int | None = None) -> DataFrame:
    """Run a pandas kernel once per group of ``keys``, spread over a fixed
    number of tasks.

    Rows are shuffled by a bucket column, a hash of the keys, with an explicit
    partition count; the grouping by (bucket, keys) is
    satisfied by that partitioning, so no further shuffle follows. A plain
    repartition by the keys would be dropped when the input is already
    partitioned by them, and adaptive execution may then have folded small
    but CPU-heavy input into a single task.
    """
    n = tasks or station_tasks(df.sparkSession)
    bucketed = df.withColumn("_bucket", F.xxhash64(*keys)).repartition(n, "_bucket")
    return bucketed.groupBy("_bucket", *keys).applyInPandas(func, schema)


def per_station(df: DataFrame, func, schema) -> DataFrame:
    """Run a light pandas kernel once per station (see ``per_group``), in as many
    tasks as the session asks for."""
    return per_group(df, ["station"], func, schema, task_count(df.sparkSession))


def known_values(series: DataFrame, value_col: str = "value") -> DataFrame:
    return series.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))


def linear_trend(series: DataFrame, value_col: str = "value") -> DataFrame:
    """Least-squares slope of known values on their row position 0..n-1."""
    pos = (F.row_number().over(by_date()) - 1).cast("double")
    rows = known_values(series, value_col).withColumn("_pos", pos)
    return rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"),
                                       F.regr_slope(value_col, "_pos").alias("slope"))


def series_moments(series: DataFrame, value_col: str = "value") -> DataFrame:
    """n, mean, sample std, min, max, skewness m3/m2^1.5 and excess kurtosis
    m4/m2^2 - 3 (central moments over n)."""
    v = F.col(value_col)
    out = known_values(series, value_col).groupBy("station").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.var_pop(v).alias("_m2"),
        F.skewness(v).alias("_sk"), F.kurtosis(v).alias("_ku"))
    return out.select("station", "n", "mean", "std", "min", "max",
                      F.when(F.col("_m2") > 0, F.col("_sk")).alias("skewness"),
                      F.when(F.col("_m2") > 0, F.col("_ku")).alias("kurtosis"))


ACF_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("lag", T.IntegerType()),
                           T.StructField("acf", T.DoubleType()), T.StructField("n", T.LongType())])
PACF_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("lag", T.IntegerType()),
                            T.StructField("pacf", T.DoubleType())])


def default_acf_lags(n: int) -> int:
    return max(min(n - 1, MAX_LAGS), 0)


def _acf_kernel(nlags: int | None, extra: int, value_col: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from stationseries.kernels.correlation import acf

        pdf = pdf.sort_values("date")
        x = pdf[value_col].to_numpy(dtype=float)
        n = len(x)
        k = default_acf_lags(n) if nlags is None else nlags
        k = min(k + extra, max(n - 1, 0)) if nlags is None else k
        r = acf(x, k)
        values = [None] * (k + 1) if r is None else [float(v) for v in r]
        return pd.DataFrame({"station": pdf["station"].iloc[0], "lag": np.arange(k + 1, dtype=np.int32),
                             "acf": values, "n": np.int64(n)})
    return run


def acf(series: DataFrame, nlags: int | None = None, extra: int = 0,
        value_col: str = "value") -> DataFrame:
    """Sample autocorrelation at lags 0..nlags (default min(n - 1, 365)) of
    each station's known values in date order; ``extra`` adds lags beyond
    the default (never past n - 1)."""
    rows = known_values(series, value_col).select("station", "date", value_col)
    return per_station(rows, _acf_kernel(nlags, extra, value_col), ACF_SCHEMA)


def _pacf_kernel(value_col: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from stationseries.kernels.correlation import pacf_yule_walker

        pdf = pdf.sort_values("date")
        x = pdf[value_col].to_numpy(dtype=float)
        n = len(x)
        k = max(min(n - 1, MAX_LAGS, n // 2 - 1), 0)
        p = pacf_yule_walker(x, k)
        values = [None] * (k + 1) if p is None else [None if not math.isfinite(v) else float(v) for v in p]
        return pd.DataFrame({"station": pdf["station"].iloc[0], "lag": np.arange(k + 1, dtype=np.int32),
                             "pacf": values})
    return run


def pacf(series: DataFrame, value_col: str = "value") -> DataFrame:
    """Yule-Walker partial autocorrelation at lags 0..min(n-1, 365, n//2-1)."""
    rows = known_values(series, value_col).select("station", "date", value_col)
    return per_station(rows, _pacf_kernel(value_col), PACF_SCHEMA)


def significant_lags(acf_rows: DataFrame, pacf_rows: DataFrame) -> DataFrame:
    """Lags from 1 whose |correlation| exceeds 1.96 / sqrt(n)."""
    counts = acf_rows.select("station", "n").distinct()
    a = acf_rows.select("station", F.lit("acf").alias("kind"), "lag", F.col("acf").alias("value"), "n")
    p = pacf_rows.join(counts, "station").select("station", F.lit("pacf").alias("kind"), "lag",
                                                 F.col("pacf").alias("value"), "n")
    both = a.unionByName(p).withColumn("bound", F.lit(1.96) / F.sqrt("n"))
    return both.where((F.col("lag") >= 1) & (F.abs("value") > F.col("bound"))).select(
        "station", "kind", "lag", "value", "bound")


def seasonal_periods(acf_ext: DataFrame) -> DataFrame:
    """Usual daily periods that are strict local ACF maxima at or above the
    95% bound; ``acf_ext`` reaches one lag past the default."""
    w = Window.partitionBy("station").orderBy("lag")
    peaks = acf_ext.select(
        "station", "lag", "acf", "n",
        F.lag("acf").over(w).alias("_prev"), F.lead("acf").over(w).alias("_next"))
    cond = ((F.col("acf") > F.col("_prev")) & (F.col("acf") > F.col("_next"))
            & (F.col("acf") >= F.lit(1.96) / F.sqrt("n")) & F.col("lag").isin(PERIODS))
    return peaks.where(cond).select("station", F.col("lag").alias("period"), "acf")


def suggest_orders(acf_rows: DataFrame, sig: DataFrame, adf: DataFrame, periods: DataFrame) -> DataFrame:
    """Seasonal ARIMA orders from significant lags, stationarity and periods."""
    stations = acf_rows.select("station").distinct()
    low = sig.where(F.col("lag").between(1, 5)).groupBy("station").agg(
        F.count_if(F.col("kind") == "pacf").alias("_p"), F.count_if(F.col("kind") == "acf").alias("_q"))
    period = periods.groupBy("station").agg(F.min("period").alias("_s"))
    joined = (stations.join(low, "station", "left").join(adf.select("station", "status", "stationary"),
                                                         "station", "left")
              .join(period, "station", "left"))
    has = F.col("_s").isNotNull()
    stationary = (F.col("status") == "ok") & F.coalesce(F.col("stationary"), F.lit(False))
    return joined.select(
        "station",
        F.least(F.lit(3), F.coalesce("_p", F.lit(0))).cast("int").alias("p"),
        F.when(stationary, 0).otherwise(1).cast("int").alias("d"),
        F.least(F.lit(3), F.coalesce("_q", F.lit(0))).cast("int").alias("q"),
        F.when(has, 1).otherwise(0).cast("int").alias("sp"),
        F.when(has, 1).otherwise(0).cast("int").alias("sd"),
        F.when(has, 1).otherwise(0).cast("int").alias("sq"),
        F.coalesce("_s", F.lit(7)).cast("int").alias("s"))


def classical_decompose(series: DataFrame, period: int = 7, value_col: str = "value") -> DataFrame:
    """Additive decomposition on row positions: centred moving-average trend
    (half weights at both ends for an even period; null where the window
    passes an end) and zero-centred mean detrended value per phase."""
    if period < 2:
        raise ValueError("period must be at least 2")
    rows = known_values(series, value_col).select("station", "date", F.col(value_col).alias("value"))
    rows = with_group_stats(rows, ["station"], [F.count(F.lit(1)).alias("_n")])
    rows = rows.withColumn("_i", F.row_number().over(by_date()) - 1)
    half = period // 2
    frame = by_date().rowsBetween(-half, half)
    total = F.sum("value").over(frame)
    if period % 2:
        trend = total / period
    else:
        ends = F.lag("value", half).over(by_date()) + F.lead("value", half).over(by_date())
        trend = (total - 0.5 * ends) / period
    inside = (F.col("_i") >= half) & (F.col("_i") < F.col("_n") - half)
    rows = rows.withColumn("trend", F.when(inside, trend)).withColumn("_phase", F.col("_i") % period)
    phase = (rows.groupBy("station", "_phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm")))
    centre = phase.groupBy("station").agg(F.avg("_pm").alias("_pmean"))
    seasonal = phase.join(centre, "station").select("station", "_phase",
                                                    (F.col("_pm") - F.col("_pmean")).alias("seasonal"))
    out = rows.join(seasonal, ["station", "_phase"], "left")
    return out.select("station", "date", "value", "trend", "seasonal",
                      (F.col("value") - F.col("trend") - F.col("seasonal")).alias("resid"))


ERROR_ACF_SCHEMA = T.StructType([T.StructField("station", T.StringType()),
                                 T.StructField("lag", T.IntegerType()),
                                 T.StructField("acf", T.DoubleType()),
                                 T.StructField("bound_95", T.DoubleType()),
                                 T.StructField("bound_99", T.DoubleType())])


def _error_acf_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    from stationseries.kernels.correlation import acf as acf_np

    pdf = pdf.sort_values("date")
    e = pdf["error"].to_numpy(dtype=float)
    n = len(e)
    r = acf_np(e, n)
    values = [None] * n if r is None else [float(v) for v in r[1:]]
    return pd.DataFrame({"station": pdf["station"].iloc[0], "lag": np.arange(1, n + 1, dtype=np.int32),
                         "acf": values, "bound_95": 1.959964 / math.sqrt(n),
                         "bound_99": 2.575829 / math.sqrt(n)})


def error_acf(errors: DataFrame) -> DataFrame:
    """Autocorrelation of each station's errors at lags 1..n, with the 95% and
    99% white-noise bounds."""
    return per_station(errors.select("station", "date", "error"), _error_acf_kernel, ERROR_ACF_SCHEMA)
