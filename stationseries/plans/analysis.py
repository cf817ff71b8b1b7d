"""Jobs built on the per-station kernels: decompositions, the unit-root test,
spline filling, order suggestions and the full analysis report."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import decompose as dec
from ..operators import diagnostics as diag
from ..session import materialize, ship_package
from ..sources.sinks import new_run_id, shared_root
from .series import daily, dense


def _filled(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    ship_package(spark)
    return dec.gap_filled(dense(spark, data_dir, target))


def stl_decompose(spark: SparkSession, data_dir: str, period: int = 365) -> DataFrame:
    """Robust STL of each station's gap-filled daily series."""
    return dec.stl_decompose(_filled(spark, data_dir), period)


def stl_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly then weekly robust STL per station."""
    return dec.stl_two_stage(_filled(spark, data_dir))


def component_strength(spark: SparkSession, data_dir: str, period: int = 365) -> DataFrame:
    """Trend and seasonal strength of each station's STL decomposition."""
    return dec.component_strength(stl_decompose(spark, data_dir, period), period)


def fill_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperatures filled from trend, yearly and weekly components."""
    ship_package(spark)
    return dec.fill_seasonal(dense(spark, data_dir))


def clip_residual_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the yearly STL clamped, components added back."""
    return dec.clip_residual_iqr(stl_decompose(spark, data_dir, 365))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test with constant and trend per station."""
    ship_package(spark)
    return dec.adf_test(dense(spark, data_dir))


def interpolate_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure gaps filled by a not-a-knot cubic spline."""
    ship_package(spark)
    return dec.interpolate_cubic(dense(spark, data_dir, "pressure_day"))


def suggest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested seasonal ARIMA orders per station."""
    ship_package(spark)
    s = daily(spark, data_dir)
    acf_rows = materialize(diag.acf(s))
    sig = diag.significant_lags(acf_rows, diag.pacf(s))
    periods = diag.seasonal_periods(diag.acf(s, extra=1))
    return diag.suggest_orders(acf_rows, sig, dec.adf_test(dense(spark, data_dir)), periods)


STRENGTH_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("period", T.IntegerType()),
                                T.StructField("strength_trend", T.DoubleType()),
                                T.StructField("strength_seasonal", T.DoubleType()),
                                T.StructField("resid_mean", T.DoubleType()),
                                T.StructField("resid_std", T.DoubleType())])


def _strength_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    from stationseries.kernels.stl import stl

    pdf = pdf.sort_values("date")
    period = int(pdf["period"].iloc[0])
    y = pdf["value"].to_numpy(dtype=float)
    row = {"station": pdf["station"].iloc[0], "period": period}
    if len(y) < 2 * period or not np.all(np.isfinite(y)):
        return pd.DataFrame([dict(row, strength_trend=None, strength_seasonal=None, resid_mean=None,
                                  resid_std=None)])
    d = stl(y, period)
    vr = np.var(d.resid)
    vt, vs = np.var(d.trend + d.resid), np.var(d.seasonal + d.resid)
    return pd.DataFrame([dict(row, strength_trend=1 - vr / vt if vt > 0 else None,
                              strength_seasonal=1 - vr / vs if vs > 0 else None,
                              resid_mean=float(np.mean(d.resid)), resid_std=float(np.std(d.resid)))])


def analyze_series(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    """The analysis report: one row per station with its moments, stationarity,
    counts of significant lags, detected periods, suggested orders, and the
    STL strengths for the primary (smallest) period and every other one found
    (period 7 when none is found)."""
    ship_package(spark)
    s = daily(spark, data_dir, target)
    d = dense(spark, data_dir, target)
    moments = diag.series_moments(s)
    acf_rows = materialize(diag.acf(s))
    sig = materialize(diag.significant_lags(acf_rows, diag.pacf(s)))
    periods = materialize(diag.seasonal_periods(diag.acf(s, extra=1)))
    adf = materialize(dec.adf_test(d))
    orders = diag.suggest_orders(acf_rows, sig, adf, periods)
    filled = dec.gap_filled(d)
    wanted = (acf_rows.select("station").distinct()
              .join(periods.select("station", "period"), "station", "left")
              .select("station", F.coalesce("period", F.lit(7)).cast("int").alias("period")))
    series_periods = filled.join(wanted, "station")
    strengths = diag.per_group(series_periods, ["station", "period"], _strength_kernel, STRENGTH_SCHEMA)
    strength_list = strengths.groupBy("station").agg(
        F.sort_array(F.collect_list(F.struct("period", "strength_trend", "strength_seasonal",
                                             "resid_mean", "resid_std"))).alias("decompositions"))
    counts = sig.groupBy("station").agg(F.count_if(F.col("kind") == "acf").alias("significant_acf_lags"),
                                        F.count_if(F.col("kind") == "pacf").alias("significant_pacf_lags"))
    found = periods.groupBy("station").agg(F.sort_array(F.collect_list("period")).alias("periods"))
    report = (moments.join(adf.select("station", F.col("status").alias("adf_status"), "statistic",
                                      "p_value", "stationary", "used_lag", "slope"), "station", "left")
              .join(counts, "station", "left").join(found, "station", "left")
              .join(orders, "station", "left").join(strength_list, "station", "left"))
    return report.select(
        "station", "n", "mean", "std", "min", "max", "skewness", "kurtosis", "adf_status",
        F.col("statistic").alias("adf_statistic"), F.col("p_value").alias("adf_p_value"), "stationary",
        "used_lag", F.col("slope").alias("trend_slope"),
        F.coalesce("significant_acf_lags", F.lit(0)).alias("significant_acf_lags"),
        F.coalesce("significant_pacf_lags", F.lit(0)).alias("significant_pacf_lags"),
        F.coalesce("periods", F.array().cast("array<int>")).alias("periods"),
        "p", "d", "q", "sp", "sd", "sq", "s", "decompositions")


def analysis_items(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    """The analysis report in long form: station, section, item and value. What
    cannot be computed has no value; a station without values has its rows too."""
    series = daily(spark, data_dir, target)
    report = series.select("station").distinct().join(analyze_series(spark, data_dir, target), "station", "left")
    periods = diag.seasonal_periods(diag.acf(series, extra=1)).select(
        "station", F.lit("periods").alias("section"), F.col("period").cast("string").alias("item"), F.col("acf").alias("value"))

    def item(section: str, name: str, value) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(name).alias("item"), value.cast("double").alias("value"))

    def zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    items = [item("statistics", "n", zero("n"))]
    items += [item("statistics", c, F.col(c)) for c in ("mean", "std", "min", "max", "skewness", "kurtosis")]
    items += [item("stationarity", name, F.col(c)) for name, c in (
        ("statistic", "adf_statistic"), ("p_value", "adf_p_value"), ("stationary", "stationary"))]
    items += [item("autocorrelation", f"significant_{k}", zero(f"significant_{k}_lags")) for k in ("acf", "pacf")]
    items += [item("orders", c, F.col(c)) for c in ("p", "d", "q", "sp", "sd", "sq", "s")]
    parts = report.select("station", F.explode_outer("decompositions").alias("part")).select(
        "station", F.concat(F.lit("decomposition_"), F.coalesce("part.period", F.lit(7)).cast("string")).alias("section"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(f"part.{c}").alias("value")) for c in (
            "strength_trend", "strength_seasonal", "resid_std")])))
    return report.select("station", F.inline(F.array(*items))).unionByName(periods).unionByName(parts)


def stored_analysis(spark: SparkSession, data_dir: str, target: str = "temp_day", store: str | None = None) -> DataFrame:
    """Analyse each upload station's series, add the report to the store of
    reports under a run identifier of its own, and return it as read back."""
    run_id = new_run_id()
    store = store or f"{shared_root(spark)}/stationseries/reports"
    items = analysis_items(spark, data_dir, target).withColumn("run_id", F.lit(run_id))
    items.write.mode("append").partitionBy("run_id").parquet(store)
    return read_report(spark, store, run_id)


def read_report(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """One run's report from the store."""
    rows = spark.read.schema("station string, section string, item string, value double, run_id string").parquet(store)
    return rows.filter(F.col("run_id") == run_id).drop("run_id")
