"""Kernel-backed per-station operators: STL decompositions, the ADF test and
cubic-spline gap filling.

Each runs one grouped Arrow kernel per station over its daily series. The
series is densified and de-duplicated first, so a kernel call holds at most
one row per calendar day of the station, however many raw rows lie behind it.
A station whose series cannot be processed gets a status row and does not
fail the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import series as ser
from .common import with_group_stats
from .diagnostics import linear_trend, per_group, per_station


def gap_filled_expr(c: str) -> Column:
    """Interpolated in time, then filled forward and backward."""
    # After interpolation only leading gaps remain, and a backward fill
    # closes them; both come from the same pair of running windows.
    return F.coalesce(ser.interpolate_time_expr(c), ser.next_known(c))


def gap_filled(dense: DataFrame, value_col: str = "value") -> DataFrame:
    """The series without gaps: the input of the decompositions."""
    return dense.select("station", "date", gap_filled_expr(value_col).alias(value_col))


STL_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("value", T.DoubleType()), T.StructField("trend", T.DoubleType()),
                           T.StructField("seasonal", T.DoubleType()), T.StructField("resid", T.DoubleType()),
                           T.StructField("status", T.StringType())])


def _stl_kernel(period: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from stationseries.kernels.stl import stl

        pdf = pdf.sort_values("date").reset_index(drop=True)
        y = pdf["value"].to_numpy(dtype=float)
        out = pdf[["station", "date", "value"]].copy()
        if len(y) < 2 * period or not np.all(np.isfinite(y)):
            out["trend"] = out["seasonal"] = out["resid"] = None
            out["status"] = "too_short"
            return out
        d = stl(y, period)
        out["trend"], out["seasonal"], out["resid"] = d.trend, d.seasonal, d.resid
        out["status"] = "ok"
        return out
    return run


def stl_decompose(filled: DataFrame, period: int = 365) -> DataFrame:
    """Robust STL of each station's gap-free daily series for one period."""
    return per_group(filled.select("station", "date", "value"), ["station"], _stl_kernel(period), STL_SCHEMA)


TWO_STAGE_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
                                 T.StructField("value", T.DoubleType()), T.StructField("trend", T.DoubleType()),
                                 T.StructField("yearly", T.DoubleType()), T.StructField("weekly", T.DoubleType()),
                                 T.StructField("resid", T.DoubleType()), T.StructField("status", T.StringType())])


def _two_stage_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    from stationseries.kernels.stl import two_stage

    pdf = pdf.sort_values("date").reset_index(drop=True)
    out = pdf[["station", "date", "value"]].copy()
    status, parts = two_stage(pdf["value"].to_numpy(dtype=float))
    for name in ("trend", "yearly", "weekly", "resid"):
        out[name] = parts[name] if parts else None
    out["status"] = status
    return out


def stl_two_stage(filled: DataFrame) -> DataFrame:
    """Yearly STL, then weekly STL on its residual, per station."""
    return per_group(filled.select("station", "date", "value"), ["station"], _two_stage_kernel, TWO_STAGE_SCHEMA)


def component_strength(stl_rows: DataFrame, period: int) -> DataFrame:
    """Strength of trend and season (population variances, not floored) and
    the residuals' mean and population deviation, per station."""
    ok = stl_rows.where(F.col("status") == "ok")
    r = F.col("resid")
    out = ok.groupBy("station").agg(
        F.var_pop(r).alias("_vr"), F.var_pop(F.col("trend") + r).alias("_vt"),
        F.var_pop(F.col("seasonal") + r).alias("_vs"), F.avg(r).alias("resid_mean"),
        F.stddev_pop(r).alias("resid_std"))
    return out.select("station", F.lit(period).alias("period"),
                      (1 - F.try_divide(F.col("_vr"), F.col("_vt"))).alias("strength_trend"),
                      (1 - F.try_divide(F.col("_vr"), F.col("_vs"))).alias("strength_seasonal"),
                      "resid_mean", "resid_std")


def fill_seasonal(dense: DataFrame) -> DataFrame:
    """Fill missing days with trend + yearly + weekly of a two-stage STL of a
    forward/backward-filled copy; known values stay."""
    copy = ser.fill_forward_backward(dense.select("station", "date", "value"))
    parts = stl_two_stage(copy).select("station", "date",
                                       (F.col("trend") + F.col("yearly") + F.col("weekly")).alias("_fit"))
    out = dense.select("station", "date", "value").join(parts, ["station", "date"], "left")
    return out.select("station", "date", F.coalesce("value", "_fit").alias("value"),
                      (F.col("value").isNull() & F.col("_fit").isNotNull()).alias("filled"))


def clip_residual_iqr(stl_rows: DataFrame, k: float = 3.0) -> DataFrame:
    """Clamp residuals from a decomposition to k interquartile ranges beyond
    their quartiles, then add the components back."""
    base = F.col("trend") + F.col("seasonal")
    rows = stl_rows.withColumn("_r", F.col("value") - base)
    rows = with_group_stats(rows, ["station"], [F.percentile("_r", [0.25, 0.75]).alias("_q")])
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    clamped = ser.clamp(F.col("_r"), q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr)
    value = F.when(F.col("_r").isNotNull(), base + clamped).otherwise(F.col("value"))
    return rows.select("station", "date", value.alias("value"),
                       F.coalesce(value != F.col("value"), F.lit(False)).alias("clipped"))


ADF_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("status", T.StringType()),
                           T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
                           T.StructField("crit_1", T.DoubleType()), T.StructField("crit_5", T.DoubleType()),
                           T.StructField("crit_10", T.DoubleType()), T.StructField("used_lag", T.IntegerType()),
                           T.StructField("nobs", T.IntegerType()), T.StructField("stationary", T.BooleanType())])


def _adf_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    from stationseries.kernels.adf import adf_ct

    pdf = pdf.sort_values("date")
    values = pdf["value"].to_numpy(dtype=float)
    values = values[np.isfinite(values)]
    res = adf_ct(values) if len(values) else None
    row = {"station": pdf["station"].iloc[0]}
    if res is None:
        row.update(status="too_short", statistic=None, p_value=None, crit_1=None, crit_5=None,
                   crit_10=None, used_lag=None, nobs=None, stationary=None)
    else:
        row.update(status="ok", statistic=res.statistic, p_value=res.p_value, crit_1=res.crit_1,
                   crit_5=res.crit_5, crit_10=res.crit_10, used_lag=res.used_lag, nobs=res.nobs,
                   stationary=bool(res.p_value < 0.05))
    frame = pd.DataFrame([row])
    for c in ("used_lag", "nobs"):
        frame[c] = frame[c].astype("Int32")
    return frame


def adf_test(dense: DataFrame) -> DataFrame:
    """ADF test with constant and trend on each station's interpolated series
    (remaining nulls dropped), with the linear-trend slope of those values. A
    station without values is too short to test."""
    values = ser.interpolate_time(dense.select("station", "date", "value"))
    tests = per_station(values, _adf_kernel, ADF_SCHEMA)
    slopes = linear_trend(values).select("station", "slope")
    slope = F.when(F.col("status") == "ok", F.col("slope")).alias("slope")
    return tests.join(slopes, "station", "left").select(*tests.columns, slope)


SPLINE_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
                              T.StructField("value", T.DoubleType())])


def _spline_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    from stationseries.kernels.spline import fill_gaps

    pdf = pdf.sort_values("date").reset_index(drop=True)
    days = (pd.to_datetime(pdf["date"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy()
    values = pdf["value"].to_numpy(dtype=float)
    out = pdf[["station", "date"]].copy()
    out["value"] = fill_gaps(days, values)
    return out


def interpolate_cubic(dense: DataFrame) -> DataFrame:
    """Interior gaps filled by a not-a-knot cubic spline through known days."""
    return per_station(dense.select("station", "date", "value"), _spline_kernel, SPLINE_SCHEMA)
